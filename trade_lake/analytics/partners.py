"""Partner country analytics: trade balance, growth, freight costs and transit hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in
from trade_lake.functions.measures import (
    growth_percent,
    null_unless,
    coalesce_zero,
    percent,
    ratio,
    total,
    sum_or_zero,
)
from trade_lake.operators.graphs import page_rank
from trade_lake.operators.shaping import union_by_name
from trade_lake.sources.trade import Trade


def compute_trade_balance(trade: Trade, year: int) -> DataFrame:
    """Compute imports, exports and balance per partner country (origin for imports, destination for exports)."""
    is_import, is_export = (
        col("operacion") == operation for operation in (model.IMPORT, model.EXPORT)
    )
    partner = when(is_import, col("pais_origen")).when(
        is_export, col("pais_procedenciadestino")
    )
    imports, exports = (
        sum_or_zero(null_unless(condition, "fob_dolar"))
        for condition in (is_import, is_export)
    )
    return (
        trade.items("operacion", *model.COUNTRY_FIELDS, "fob_dolar", year=year)
        .withColumn("pais_nombre", partner)
        .where("pais_nombre IS NOT NULL")
        .groupBy("pais_nombre")
        .agg(
            imports.alias("imports_usd"),
            exports.alias("exports_usd"),
            (exports - imports).alias("balance_usd"),
            null_unless(imports > 0, percent(exports, imports)).alias("coverage_pct"),
        )
    )


def compare_year_on_year(
    trade: Trade,
    archive_facts: DataFrame,
    archive_members: DataFrame,
    year: int,
    quarter: int = 4,
) -> DataFrame:
    """Compare a quarter's FOB per origin with the same quarter of the previous year in an archived load.

    The archive has no key constraints, so identical rows are deduplicated and an ID with several names uses the minimum.
    """
    month_range = (quarter * 3 - 2, quarter * 3)
    previous_col = f"fob_{year - 1}"
    current_col = f"fob_{year}"
    countries = archive_members.where(col("dim_name") == model.COUNTRY.name)
    country_names = countries.groupBy(col("member_id").alias("pais_key")).agg(
        F.min("clave").alias("pais_nombre")
    )
    previous_totals = (
        archive_facts.where(
            col("es_primer_subitem") & is_official_date_in(year - 1, *month_range)
        )
        .distinct()
        .groupBy("pais_key")
        .agg(total("fob_usd").alias(previous_col))
        .join(country_names, "pais_key")
    )
    items = trade.items("oficializacion", "pais_origen", "fob_dolar", year=year).where(
        is_official_date_in(year, *month_range)
    )
    return (
        union_by_name(
            [
                previous_totals,
                items.selectExpr(
                    "pais_origen AS pais_nombre", f"fob_dolar AS {current_col}"
                ),
            ]
        )
        .where("pais_nombre IS NOT NULL")
        .groupBy("pais_nombre")
        .agg(
            sum_or_zero(previous_col).alias(previous_col),
            sum_or_zero(current_col).alias(current_col),
        )
        .withColumn("growth_pct", growth_percent(current_col, previous_col))
    )


def compute_freight_by_route(trade: Trade, year: int) -> DataFrame:
    """Compute freight per kilo and freight plus insurance as a share of FOB, by transport mode and shipment country."""
    measures = {
        name: model.FACT_MEASURES[name]
        for name in ("kilo_bruto", "fob_usd", "flete_usd", "seguro_usd")
    }
    return (
        trade.imports(
            "medio_transporte", "pais_procedenciadestino", *measures.values(), year=year
        )
        .where("kilo_bruto > 0 AND fob_dolar > 0")
        .groupBy(
            "medio_transporte", col("pais_procedenciadestino").alias("pais_nombre")
        )
        .agg(
            count("*").alias("items"),
            *[total(field).alias(name) for name, field in measures.items()],
        )
        .withColumn("flete_per_kg", ratio("flete_usd", "kilo_bruto"))
        .withColumn("cost_pct", percent(expr("flete_usd + seguro_usd"), "fob_usd"))
    )


def rank_transit_hubs(trade: Trade, year: int) -> DataFrame:
    """Run PageRank on edges from origin to shipment country, weighted by import FOB and excluding self-loops."""
    edges = (
        trade.imports(*model.COUNTRY_FIELDS, "fob_dolar", year=year)
        .toDF("source", "target", "fob")
        .where("fob > 0 AND source <> target")
        .groupBy("source", "target")
        .agg(total("fob").alias("weight"))
    )
    return page_rank(edges).select(
        col("node").alias("pais_nombre"),
        coalesce_zero("inflow").alias("inflow_usd"),
        coalesce_zero("outflow").alias("outflow_usd"),
        "score",
    )
