"""Top countries, products, offices and sections by FOB. Ties are broken by name in ascending order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from trade_lake.functions.measures import percent_of_total, total
from trade_lake.functions.text import truncate_label
from trade_lake.operators.ranking import top_n
from trade_lake.operators.shaping import with_totals
from trade_lake.sources.trade import Trade

LABEL_WIDTH = 45


def _sum_fob_by(df: DataFrame, group_col: str, alias: str | None = None) -> DataFrame:
    grouped = df.where(isnotnull(group_col)).groupBy(
        col(group_col).alias(alias or group_col)
    )
    return grouped.agg(total("fob_dolar").alias("fob_total"))


def top_countries(trade: Trade, year: int, count: int = 10) -> DataFrame:
    """Return the year's top origin countries by FOB."""
    countries_df = _sum_fob_by(
        trade.items("pais_origen", "fob_dolar", year=year), "pais_origen", "pais_nombre"
    )
    return top_n(countries_df, count, desc("fob_total"), "pais_nombre")


def office_share(trade: Trade, year: int, count: int = 5) -> DataFrame:
    """Return the year's top customs offices by FOB. Shares are relative to the returned offices only."""
    offices_df = _sum_fob_by(
        trade.items("aduana", "fob_dolar", year=year), "aduana", "aduana_nombre"
    )
    return top_n(offices_df, count, desc("fob_total"), "aduana_nombre").withColumn(
        "share_pct", percent_of_total("fob_total")
    )


def top_products(trade: Trade, year: int, count: int = 5) -> DataFrame:
    """Return the year's top products by FOB, combining tariff codes that share a product description."""
    tariff_totals_df = trade.per_product(
        trade.items("posicion", "fob_dolar", year=year), ["fob_dolar"], "mercaderia"
    )
    top_df = top_n(
        _sum_fob_by(tariff_totals_df, "mercaderia"),
        count,
        desc("fob_total"),
        "mercaderia",
    )
    return top_df.select(
        "position",
        "mercaderia",
        truncate_label(top_df.mercaderia, LABEL_WIDTH).alias("label"),
        "fob_total",
    )


def top_sections(trade: Trade, count: int = 8) -> DataFrame:
    """Return the top product sections by FOB across all dates, with the grand total of all sections."""
    tariff_totals_df = trade.per_product(
        trade.items("posicion", "fob_dolar"), ["fob_dolar"], "rubro"
    )
    sections_df = with_totals(
        _sum_fob_by(tariff_totals_df, "rubro"), grand_total=total("fob_total")
    )
    top_df = top_n(sections_df, count, desc("fob_total"), "rubro")
    label = truncate_label(top_df.rubro, LABEL_WIDTH).alias("label")
    return top_df.select("position", "rubro", label, "fob_total", "grand_total")
