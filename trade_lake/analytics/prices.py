"""Price and rate analytics: effective duty rates, exchange rates, undervaluation and price indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    month,
    struct,
)

from trade_lake.functions.labels import NO_AGREEMENT, agreement_label
from trade_lake.functions.measures import (
    vat_to_usd,
    null_unless,
    percent,
    ratio,
    sum_counts,
    total,
)
from trade_lake.operators.joins import lookup_join
from trade_lake.operators.picking import first_per_key
from trade_lake.operators.ranking import with_window_columns
from trade_lake.sources.trade import Lines, Trade
from trade_lake.storage import checkpointed


def compute_duty_rates(trade: Lines, year: int) -> DataFrame:
    """Compute duty as a percentage of the tax base per section and agreement, alongside the no-agreement rate."""
    amount_cols = ["imponible_gs", "derecho"]
    taxable_items = trade.imports("posicion", "acuerdo", *amount_cols, year=year).where(
        "imponible_gs > 0"
    )
    rates = checkpointed(
        trade.per_product(taxable_items, amount_cols, "rubro")
        .where("rubro IS NOT NULL")
        .groupBy("rubro", agreement_label("acuerdo").alias("acuerdo"))
        .agg(
            F.sum("items").alias("items"),
            total("imponible_gs").alias("base_local"),
            total("derecho").alias("duty_local"),
        )
        .withColumn("rate_pct", percent("duty_local", "base_local"))
    )
    general_rates = rates.where(col("acuerdo") == NO_AGREEMENT).selectExpr(
        "rubro", "rate_pct AS general_rate_pct"
    )
    return lookup_join(rates, general_rates, ["rubro"], spread_by="acuerdo")


def compute_daily_rates(trade: Trade) -> DataFrame:
    """Compute the modal, min and max exchange rate per official date, and count items with a non-modal or missing rate."""
    items = trade.items("oficializacion", "cotizacion").where(
        "oficializacion IS NOT NULL"
    )
    rate_counts = items.groupBy("oficializacion", _valid_rate().alias("rate")).count()
    valid_rate_count = null_unless(isnotnull("rate"), "count")
    return _compute_modal_rates(
        rate_counts,
        lowest_rate=F.min("rate"),
        highest_rate=F.max("rate"),
        items=F.sum("count"),
        other_rate_items=coalesce(
            F.sum(valid_rate_count) - F.max(valid_rate_count), lit(0)
        ),
        unrated_items=F.sum("count") - sum_counts(valid_rate_count),
    )


def _valid_rate() -> Column:
    return null_unless(col("cotizacion") > 0, "cotizacion")


def _compute_modal_rates(rate_counts: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each day's most frequent rate from item counts per day and `rate`, breaking ties by lowest rate."""
    frequency_sort_key = expr("struct(rate IS NULL, -count, rate)")
    return first_per_key(
        rate_counts, ["oficializacion"], frequency_sort_key, ["rate"], **aggregates
    )


def impute_missing_vat(trade: Trade) -> DataFrame:
    """Impute USD VAT for items without an exchange rate, using the latest modal rate as of their date.

    Rates are forward-filled by date, which reduces the as-of join to an equi-join.
    """
    items = trade.items("line_id", "oficializacion", "iva", "cotizacion").where(
        "oficializacion IS NOT NULL"
    )
    # A single aggregation yields counts per day and rate, plus one row for each item without a rate.
    missing_rate_item = null_unless(
        _valid_rate().isNull(), struct("line_id", "iva")
    ).alias("item")
    rate_counts = checkpointed(
        items.groupBy(
            "oficializacion", _valid_rate().alias("rate"), missing_rate_item
        ).count()
    )

    quote = null_unless(
        isnotnull("rate"), struct(col("oficializacion").alias("rate_date"), "rate")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    latest_quote = last(quote, ignorenulls=True).over(Window.orderBy("oficializacion"))
    daily_quotes = _compute_modal_rates(rate_counts).select(
        "oficializacion", latest_quote.alias("quote")
    )
    return lookup_join(
        rate_counts.where("item IS NOT NULL"),
        daily_quotes,
        ["oficializacion"],
        spread_by="item",
    ).select(
        "item.line_id",
        "oficializacion",
        "item.iva",
        "quote.*",
        vat_to_usd("item.iva", "quote.rate").alias("vat_usd"),
    )


def _filter_priced_imports(trade: Trade, year: int, *extra_cols: str) -> DataFrame:
    imports = trade.imports(
        "posicion", "fob_dolar", "kilo_neto", *extra_cols, year=year
    )
    return imports.where("posicion IS NOT NULL AND fob_dolar > 0 AND kilo_neto > 0")


def find_undervalued_items(
    trade: Trade, year: int, threshold_factor: int = 5, min_peers: int = 10
) -> DataFrame:
    """Find import items whose price per kilo is below 1 / `threshold_factor` of their tariff code's exact median."""
    items = checkpointed(_filter_priced_imports(trade, year, "line_id"))
    items = items.withColumn("usd_per_kg", ratio("fob_dolar", "kilo_neto"))
    medians = (
        with_window_columns(items, ["usd_per_kg", "line_id"], ["posicion"])
        .where(
            (col("group_size") >= min_peers) & expr("number = (group_size + 1) DIV 2")
        )
        .selectExpr(
            "posicion",
            "group_size AS peers",
            "struct(usd_per_kg, fob_dolar, kilo_neto) AS median",
        )
    )
    # Cross-multiply the prices as decimals so that rounding cannot flag an item exactly at the threshold.
    is_undervalued = expr("fob_dolar * median.kilo_neto") * threshold_factor < expr(
        "median.fob_dolar * kilo_neto"
    )
    return (
        lookup_join(items, medians, ["posicion"], spread_by="line_id", how="inner")
        .where(is_undervalued)
        .selectExpr(
            "line_id",
            "posicion",
            "peers",
            "usd_per_kg",
            "median.usd_per_kg AS median_usd_per_kg",
            "median.usd_per_kg * kilo_neto - fob_dolar AS shortfall_usd",
        )
    )


def compute_price_indices(trade: Trade, year: int) -> DataFrame:
    """Compute monthly Laspeyres, Paasche and Fisher indices over tariff codes also present in January, the base period."""
    monthly_totals = (
        _filter_priced_imports(trade, year, "oficializacion")
        .groupBy("posicion", month("oficializacion").alias("mes_numero"))
        .agg(
            F.sum("fob_dolar").cast("double").alias("cost"),
            F.sum("kilo_neto").cast("double").alias("kilos"),
        )
    )
    base_totals = F.max(
        null_unless(col("mes_numero") == 1, struct("cost", "kilos"))
    ).over(Window.partitionBy("posicion"))
    return (
        monthly_totals.withColumn("base", base_totals)
        .where("base IS NOT NULL")
        .groupBy("mes_numero")
        .agg(
            count("*").alias("matched_codes"),
            expr(
                "100 * (sum(cost * (base.kilos / kilos)) / sum(base.cost)) AS laspeyres"
            ),
            expr(
                "100 * (sum(cost) / sum(base.cost * (kilos / base.kilos))) AS paasche"
            ),
        )
        .withColumn("fisher", expr("sqrt(laspeyres * paasche)"))
    )
