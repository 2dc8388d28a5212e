"""Annual headline metrics across all operations, deduplicated by item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month, trunc

from trade_lake.functions.dates import month_name, year_month
from trade_lake.functions.measures import total
from trade_lake.sources.trade import Trade


def fob_total(trade: Trade, year: int) -> DataFrame:
    """Return the year's total FOB value in USD."""
    return trade.items("fob_dolar", year=year).agg(
        total("fob_dolar").alias("total_fob")
    )


def vat_total(trade: Trade, year: int) -> DataFrame:
    """Return the year's total VAT in USD, with each item converted at its own exchange rate and rounded to cents."""
    return trade.items("iva_usd", year=year).agg(
        total("iva_usd").alias("total_iva_usd")
    )


def fob_by_month(trade: Trade, year: int) -> DataFrame:
    """Return total FOB per official month, omitting months with no items."""
    items_df = trade.items("oficializacion", "fob_dolar", year=year)
    monthly_df = items_df.groupBy(trunc("oficializacion", "month").alias("start")).agg(
        total("fob_dolar").alias("fob_total")
    )
    return monthly_df.orderBy("start").select(
        F.year("start").alias("anio"),
        month("start").alias("mes_numero"),
        month_name("start").alias("mes_nombre"),
        year_month("start").alias("anio_mes"),
        "fob_total",
    )
