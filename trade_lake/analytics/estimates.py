"""Approximate aggregates from fixed-size sketches, for when exact results are not worth the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    substring,
    xxhash64,
)

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in, official_month
from trade_lake.functions.measures import null_unless, window_sum
from trade_lake.sources.trade import Trade

SKETCH_TABLE = "agg_distintos_por_mes"

# Key columns for each distinct count.
DISTINCT_COUNT_KEYS = {
    "declarations": ("despacho_cifrado",),
    "items": model.ITEM_KEY,
    "brands": ("marca_item",),
}

# 2 ** 15 buckets give a standard error of 0.6% in 32 KiB.
SKETCH_BITS = 15

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def build_monthly_sketches(trade: Trade, year: int) -> DataFrame:
    """Count lines and build a HyperLogLog sketch for each distinct count key, per official month."""
    lines = trade.lines("oficializacion", *model.ITEM_KEY, "marca_item").where(
        is_official_date_in(year)
    )
    sketches = []
    for name, key_cols in DISTINCT_COUNT_KEYS.items():
        # Hash the key because a sketch accepts only one column and ignores empty strings.
        is_key_complete = expr(
            " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
        )
        sketches.append(
            hll_sketch_agg(
                null_unless(is_key_complete, xxhash64(*key_cols)), SKETCH_BITS
            ).alias(name)
        )
    return lines.groupBy(official_month()).agg(count("*").alias("lines"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, and per year by merging the monthly sketches."""
    period_sketches = sketches.withColumn(
        "period", explode(array("anio_mes", substring("anio_mes", 1, 4)))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("lines").alias("lines"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_KEYS
        ],
    )


def estimate_fob_quantiles(trade: Trade, year: int) -> DataFrame:
    """Estimate the median and upper quantiles of item FOB per office and operation."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        col("fob_dolar").cast("double"), fractions, QUANTILE_ACCURACY
    )
    return (
        trade.items("aduana", "operacion", "fob_dolar", year=year)
        .where("fob_dolar > 0")
        .groupBy("aduana", "operacion")
        .agg(
            count("*").alias("items"),
            *[quantiles[i].alias(f"p{p}_usd") for i, p in enumerate(PERCENTILES)],
        )
    )


def find_frequent_brands(trade: Trade, support_denominator: int = 200) -> DataFrame:
    """Find sub-item brands that appear on at least 1 / `support_denominator` of branded lines.

    The first pass uses a fixed number of counters to find a superset of the frequent brands.
    The second pass counts each candidate and collapses all other brands into a single group.
    """
    brands = trade.lines("sub_item_marca").toDF("brand").dropna()
    # At most 2 * `support_denominator` rows.
    candidates = brands.freqItems(["brand"], 1 / (2 * support_denominator)).select(
        explode("brand_freqItems").alias("marca")
    )
    return (
        brands.join(broadcast(candidates), col("brand") == col("marca"), "left")
        .groupBy("marca")
        .agg(count("*").alias("estimated_lines"))
        .withColumn("total_lines", window_sum("estimated_lines"))
        .where(
            isnotnull("marca")
            & (col("estimated_lines") * support_denominator >= col("total_lines"))
        )
    )
