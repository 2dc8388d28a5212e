"""The annual dashboard's six panels and the aggregate cube that backs its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, grouping_id, isnotnull, lit, when

from trade_lake.functions.dates import official_month, year_month
from trade_lake.functions.measures import (
    item_and_fob_aggregates,
    null_unless,
    percent_of_total,
    total,
    sum_or_zero,
)
from trade_lake.functions.text import truncate_label
from trade_lake.operators.ranking import top_n_per_panel
from trade_lake.operators.shaping import create_labels_df, unpivot_row, union_by_name
from trade_lake.sources.trade import Trade

CUBE = "agg_tablero"
FILTERS = ("anio_mes", "operacion", "aduana", "pais_origen")

PANEL_LENGTHS = {
    "fob": 1,
    "vat": 1,
    "month": 12,
    "country": 10,
    "product": 5,
    "office": 5,
}
HEADLINE_PANELS = ["fob", "vat"]
PRODUCT_LABEL_WIDTH = 40


def panels(trade: Trade, year: int) -> DataFrame:
    """Compute all six panels in one pass over the items, as rows of (panel, position, label, value, share)."""
    panel = col("panel")
    items_df = trade.items(
        "oficializacion",
        "pais_origen",
        "posicion",
        "aduana",
        "fob_dolar",
        "iva_usd",
        year=year,
    )
    cols_by_panel = {
        "fob": [lit(None), "fob_dolar"],
        "vat": [lit(None), "iva_usd"],
        "month": [year_month("oficializacion"), "fob_dolar"],
        "country": ["pais_origen", "fob_dolar"],
        "product": ["posicion", "fob_dolar"],
        "office": ["aduana", "fob_dolar"],
    }
    totals_df = _sum_per_name(
        items_df.select(unpivot_row("panel", ["name", "value_usd"], cols_by_panel))
    )

    descriptions_df = trade.products("mercaderia").selectExpr(
        "'product' AS panel", "posicion AS name", "mercaderia"
    )
    enriched_df = totals_df.join(descriptions_df, ["panel", "name"], "left").withColumn(
        "name", expr("if(panel = 'product', mercaderia, name)")
    )
    panels_df = union_by_name(
        [enriched_df, create_labels_df(items_df.sparkSession, "panel", HEADLINE_PANELS)]
    )
    candidates_df = _sum_per_name(
        panels_df.where(isnotnull("name") | panel.isin(HEADLINE_PANELS))
    )

    name = col("name")
    top_df = top_n_per_panel(
        candidates_df, PANEL_LENGTHS, desc("value_usd"), "name"
    ).select(
        "panel",
        expr("if(panel = 'month', CAST(right(name, 2) AS int), position) AS position"),
        when(panel == "product", truncate_label(name, PRODUCT_LABEL_WIDTH))
        .otherwise(name)
        .alias("label"),
        "value_usd",
        null_unless(panel == "office", percent_of_total("value_usd", "panel")).alias(
            "share_pct"
        ),
    )
    return top_df.orderBy("panel", "position")


def _sum_per_name(df: DataFrame) -> DataFrame:
    return df.groupBy("panel", "name").agg(total("value_usd").alias("value_usd"))


def cube(trade: Trade, year: int) -> DataFrame:
    """Aggregate item counts, FOB and VAT for every combination of the filter columns.

    `rolled_up` is the grouping ID: one bit per rolled-up column, which distinguishes subtotals from real nulls.
    Items are pre-aggregated so that only the aggregated rows are expanded into the 16 grouping sets.
    """
    items_df = trade.items(
        "oficializacion",
        "operacion",
        "aduana",
        "pais_origen",
        "fob_dolar",
        "iva_usd",
        year=year,
    )
    pre_agg_df = (
        items_df.select("*", official_month())
        .groupBy(*FILTERS)
        .agg(*item_and_fob_aggregates(), total("iva_usd").alias("vat"))
    )
    cube_df = pre_agg_df.cube(*FILTERS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("items").alias("items"),
        total("fob_usd").alias("fob_usd"),
        sum_or_zero("vat").alias("vat_usd"),
    )
    return cube_df.select("rolled_up", *FILTERS, "items", "fob_usd", "vat_usd")
