"""Annual trade breakdowns by operation, tax, trade agreement and control channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, desc, when

from trade_lake import model
from trade_lake.functions.dates import clearance_days
from trade_lake.functions.labels import agreement_label, channel_name
from trade_lake.functions.measures import (
    null_unless,
    window_sum,
    percent,
    ratio,
    percent_of_total,
    total,
)
from trade_lake.operators.shaping import with_totals
from trade_lake.sources.trade import Trade

# Import tax labels mapped to their fields: duty, VAT, excise and advance income tax.
TAXES = {"Derecho": "derecho", "IVA": "iva", "ISC": "isc", "Renta": "renta"}

OTHER_AGREEMENTS = "Otros acuerdos"


def import_export(trade: Trade, year: int) -> DataFrame:
    """Return the item count and FOB for each operation type, with its share of each total."""
    operations_df = (
        trade.items("operacion", "fob_dolar", year=year)
        .where("operacion IS NOT NULL")
        .groupBy("operacion")
        .agg(count("*").alias("items"), total("fob_dolar").alias("fob_total"))
    )
    return (
        with_totals(operations_df, all_items=F.sum("items"), all_fob=F.sum("fob_total"))
        .withColumns(
            {
                "items_pct": percent("items", "all_items"),
                "fob_pct": percent("fob_total", "all_fob"),
            }
        )
        .drop("all_items", "all_fob")
        .orderBy(desc("items"), "operacion")
    )


def tax_composition(trade: Trade, year: int) -> DataFrame:
    """Return import revenue per tax in USD. Unlike the headline VAT total, this does not round per item."""
    return (
        trade.imports("cotizacion", *TAXES.values(), year=year)
        .where("cotizacion > 0")
        .agg(
            *[
                F.sum(ratio(field, "cotizacion")).alias(tax)
                for tax, field in TAXES.items()
            ]
        )
        .unpivot([], list(TAXES), "tributo", "monto_usd")
        .where("monto_usd > 0")
        .withColumns(
            {
                "share_pct": percent_of_total("monto_usd"),
                "total_usd": window_sum("monto_usd"),
            }
        )
    )


def agreement_shares(trade: Trade, year: int, smallest_pct: int = 1) -> DataFrame:
    """Return each agreement's share of import and of export FOB, grouping those below `smallest_pct` together."""
    agreements_df = (
        trade.items("operacion", "acuerdo", "fob_dolar", year=year)
        .where(col("operacion").isin(model.IMPORT, model.EXPORT))
        .groupBy("operacion", agreement_label("acuerdo").alias("acuerdo"))
        .agg(total("fob_dolar").alias("fob"))
    )
    is_import = col("operacion") == model.IMPORT
    total_exprs = {
        "imports": total(null_unless(is_import, "fob")),
        "exports": total(null_unless(~is_import, "fob")),
    }
    operation_total = when(is_import, col("imports")).otherwise(col("exports"))
    agreements_df = (
        with_totals(agreements_df, **total_exprs)
        .withColumn("whole", operation_total)
        .where("whole > 0")
    )
    is_other = col("fob") * 100 < col("whole") * smallest_pct
    label = when(is_other, OTHER_AGREEMENTS).otherwise(col("acuerdo"))
    return (
        agreements_df.withColumns({"is_other": is_other, "acuerdo": label})
        .groupBy("operacion", "acuerdo", "is_other")
        .agg(
            total("fob").alias("fob_total"),
            percent(total("fob"), F.max("whole")).alias("pct"),
        )
        .where("fob_total > 0")
        .orderBy("operacion", "is_other", desc("fob_total"), "acuerdo")
    )


def get_cleared_items(trade: Trade, year: int, *fields: str) -> DataFrame:
    """Return the year's items that took at least one day to clear, with the clearance time in `days`."""
    items_df = trade.items(*model.DATE_FIELDS, *fields, year=year)
    return items_df.select(*fields, clearance_days().alias("days")).where("days > 0")


def channel_clearance(trade: Trade, year: int) -> DataFrame:
    """Return item counts and clearance time statistics per control channel."""
    channels_df = (
        get_cleared_items(trade, year, "canal")
        .groupBy("canal", channel_name(col("canal")).alias("nombre"))
        .agg(
            count("*").alias("cantidad"),
            avg("days").alias("dias_promedio"),
            F.min("days").alias("dias_min"),
            F.max("days").alias("dias_max"),
        )
    )
    # Use decimal division, since floating-point error could round an exact half the wrong way.
    exact_pct = (col("cantidad") * 100).cast("decimal(18,0)") / col("all_items").cast(
        "decimal(18,0)"
    )
    pct = bround(exact_pct, 1).cast("decimal(4,1)").alias("pct")
    shares_df = with_totals(channels_df, all_items=F.sum("cantidad")).select(
        *channels_df.columns, pct
    )
    return shares_df.orderBy("dias_promedio", "canal")
