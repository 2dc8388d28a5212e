"""Recompute key metrics directly from the raw lines to validate staging and the star schema.

The logic intentionally differs from the warehouse load. Lines are filtered by date first, items are
identified by their unparsed keys, and deduplication keeps each item's first occurrence in the year's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
)

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in, official_month
from trade_lake.functions.measures import (
    null_unless,
    ratio,
    percent_of_total,
    sum_counts,
    total,
    sum_or_zero,
)
from trade_lake.functions.parsing import amount, amount_or_null, typed_field
from trade_lake.operators.picking import first_per_key
from trade_lake.operators.ranking import top_n_per_panel
from trade_lake.operators.shaping import create_labels_df, union_by_name
from trade_lake.sources.trade import Trade

ALL_OPERATIONS = "ALL"
SCOPES = (ALL_OPERATIONS, model.IMPORT, model.EXPORT)

# Grouping column and row limit for each ranking.
PANEL_FIELDS = {"country": "pais_origen", "product": "posicion", "office": "aduana"}
PANEL_LENGTHS = {"country": 10, "product": 5, "office": 5}

# Sum unrounded amounts as decimals so that summation order cannot affect ties.
_UNROUNDED_DECIMAL = "decimal(29,15)"


def _filter_lines_by_period(
    raw: DataFrame, year: int, first_month: int, last_month: int
) -> DataFrame:
    """Return lines from any of the year's files whose official date is within the given month range."""
    year_lines_df = raw.where(
        col("archivo").startswith(f"{year}_") & col("archivo").endswith(".csv")
    )
    parsed_df = year_lines_df.withColumn(
        "oficializacion", typed_field("oficializacion")
    )
    return parsed_df.where(
        is_official_date_in(year, first_month, last_month)
    ).withColumn("met", struct("archivo", "line_id"))


def _first_seen_per_item(
    lines_df: DataFrame, group_col: str, fields: Sequence[str]
) -> DataFrame:
    return first_per_key(
        lines_df, [*model.ITEM_KEY, group_col], col("met"), fields, lines=count("*")
    )


def _items_per_scope(
    raw: DataFrame, year: int, month: int, fields: Sequence[str]
) -> DataFrame:
    operation = col("operacion")
    scopes = array(
        lit(ALL_OPERATIONS),
        null_unless(operation.isin(model.IMPORT, model.EXPORT), operation),
    )
    scoped_df = (
        _filter_lines_by_period(raw, year, month, month)
        .withColumn("scope", explode(scopes))
        .where("scope IS NOT NULL")
    )
    return _first_seen_per_item(scoped_df, "scope", fields)


def _float_sum(column: Column | str) -> Column:
    return coalesce(F.sum(column).cast("double"), lit(0.0))


def month_totals(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Compute a month's line and item counts, FOB and VAT in USD for all operations, imports and exports."""
    items_df = _items_per_scope(raw, year, month, ["fob_dolar", "iva", "cotizacion"])
    vat, exchange_rate = (
        amount_or_null(col(field), "double") for field in ("iva", "cotizacion")
    )
    return (
        union_by_name([items_df, create_labels_df(raw.sparkSession, "scope", SCOPES)])
        .groupBy("scope")
        .agg(
            sum_counts("lines").alias("lines"),
            count("lines").alias("items"),
            _float_sum(amount_or_null(col("fob_dolar"), _UNROUNDED_DECIMAL)).alias(
                "fob_total"
            ),
            _float_sum(try_divide(vat, exchange_rate)).alias("iva_usd"),
        )
    )


def month_rankings(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Return a month's top origins, tariff codes and offices by FOB for all operations, imports and exports."""
    items_df = _items_per_scope(
        raw, year, month, [*PANEL_FIELDS.values(), "fob_dolar", "mercaderia", "met"]
    )
    fob = amount(col("fob_dolar"), _UNROUNDED_DECIMAL).alias("fob")
    panel_cols = [
        typed_field(field).alias(panel) for panel, field in PANEL_FIELDS.items()
    ]
    unpivoted_df = items_df.select(
        "scope", "met", fob, typed_field("mercaderia").alias("mercaderia"), *panel_cols
    ).unpivot(
        ["scope", "met", "fob", "mercaderia"], list(PANEL_FIELDS), "panel", "name"
    )
    has_description = expr("panel = 'product' AND mercaderia IS NOT NULL")
    totals_df = (
        unpivoted_df.where("name IS NOT NULL")
        .groupBy("scope", "panel", "name")
        .agg(
            min_by("mercaderia", null_unless(has_description, "met")).alias(
                "description"
            ),
            F.sum("fob").alias("fob"),
        )
    )
    top_df = top_n_per_panel(
        totals_df, PANEL_LENGTHS, desc("fob"), "name", within=["scope"]
    ).select(
        "scope",
        "panel",
        "position",
        "name",
        "description",
        col("fob").cast("double").alias("fob_total"),
        null_unless(
            col("panel") == "office", percent_of_total("fob", "scope", "panel")
        ).alias("share_pct"),
    )
    return top_df.orderBy("scope", "panel", "position")


def reconcile(star: Trade, raw: DataFrame, year: int) -> DataFrame:
    """Compare the star schema's monthly totals with totals recomputed from the raw lines.

    A mismatch indicates either a load error or items whose lines have conflicting values.
    """
    gold_totals_df = (
        star.items("oficializacion", "fob_dolar", "iva_usd", year=year)
        .groupBy(official_month())
        .agg(
            count("*").alias("gold_items"),
            total("fob_dolar").alias("gold_fob"),
            total("iva_usd").alias("gold_vat"),
        )
    )
    amount_fields = ["fob_dolar", "iva", "cotizacion"]
    raw_totals_df = (
        _first_seen_per_item(
            _filter_lines_by_period(raw, year, 1, 12).select("*", official_month()),
            "anio_mes",
            amount_fields,
        )
        .withColumns({field: typed_field(field) for field in amount_fields})
        .groupBy("anio_mes")
        .agg(
            count("*").alias("raw_items"),
            total("fob_dolar").alias("raw_fob"),
            F.sum(ratio("iva", "cotizacion")).alias("raw_vat"),
        )
    )
    months_df = create_labels_df(
        raw.sparkSession,
        "anio_mes",
        [f"{year:04d}-{month:02d}" for month in range(1, 13)],
    )
    return (
        union_by_name([months_df, gold_totals_df, raw_totals_df])
        .groupBy("anio_mes")
        .agg(
            sum_counts("gold_items").alias("gold_items"),
            sum_counts("raw_items").alias("raw_items"),
            (sum_counts("gold_items") - sum_counts("raw_items")).alias(
                "item_difference"
            ),
            sum_or_zero("gold_fob").alias("gold_fob"),
            sum_or_zero("raw_fob").alias("raw_fob"),
            (sum_or_zero("gold_fob") - sum_or_zero("raw_fob")).alias("fob_difference"),
            sum_or_zero("gold_vat").alias("gold_vat"),
            _float_sum("raw_vat").alias("raw_vat"),
        )
        .withColumn("matches", expr("item_difference = 0 AND fob_difference = 0"))
        .orderBy("anio_mes")
    )
