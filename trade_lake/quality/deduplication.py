"""Measure the overcounting caused by summing item amounts, which repeat on every line, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in
from trade_lake.functions.measures import ratio, total
from trade_lake.operators.ranking import top_n
from trade_lake.operators.shaping import unpivot_row, combine_single_row_frames
from trade_lake.sources.trade import Trade


def worst_items(trade: Trade, count: int = 5) -> DataFrame:
    """Return the items with the most lines and the factor by which a naive sum inflates their FOB."""
    lines = trade.lines(*model.ITEM_KEY, "fob_dolar").toDF(
        "despacho_id", "item_nro", "fob"
    )
    items = lines.groupBy("despacho_id", "item_nro").agg(
        F.count("*").alias("cantidad_subitems"),
        F.max("fob").alias("fob_real"),
        total("fob").alias("fob_inflado"),
    )
    sort_order = [
        desc("cantidad_subitems"),
        asc_nulls_last("despacho_id"),
        asc_nulls_last("item_nro"),
    ]
    factor = when(col("fob_real") > 0, ratio("fob_inflado", "fob_real")).otherwise(0.0)
    return top_n(items, count, *sort_order).withColumn("factor", factor)


def impact(trade: Trade, year: int) -> DataFrame:
    """Compare the year's row count, FOB and USD VAT with and without item-level deduplication."""

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        aggregations = {
            "rows": F.count("*").cast(model.TOTAL_TYPE),
            "fob": total("fob_dolar"),
            "vat": total("iva_usd"),
        }
        return df.agg(
            *[expr.alias(f"{prefix}_{metric}") for metric, expr in aggregations.items()]
        )

    totals = combine_single_row_frames(
        aggregate_totals(
            trade.lines("oficializacion", "fob_dolar", "iva_usd").where(
                is_official_date_in(year)
            ),
            "lines",
        ),
        aggregate_totals(trade.items("fob_dolar", "iva_usd", year=year), "items"),
    )
    metrics = {
        metric: [f"lines_{metric}", f"items_{metric}"]
        for metric in ("rows", "fob", "vat")
    }
    comparison = totals.select(
        unpivot_row("metric", ["without_dedup", "with_dedup"], metrics)
    )
    return comparison.withColumn("factor", ratio("without_dedup", "with_dedup"))
