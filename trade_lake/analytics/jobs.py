"""Analytics jobs that run on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trade_lake.analytics import (
    brands,
    declarations,
    estimates,
    offices,
    partners,
    prices,
    products,
)
from trade_lake.model import DEFAULT_YEAR
from trade_lake.sources.tables import (
    ARCHIVE_FACTS,
    ARCHIVE_MEMBERS,
    DESTINATIONS,
    read_input,
    read_trade,
)
from trade_lake.sources.warehouse import Warehouse


def trade_balance_by_country(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute exports, imports and trade balance per partner country."""
    return partners.compute_trade_balance(read_trade(spark, data_dir), year)


def year_on_year_by_country(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare fourth-quarter FOB per origin with the same quarter of the previous year in the archived load."""
    archive_dfs = [
        read_input(spark, data_dir, table) for table in (ARCHIVE_FACTS, ARCHIVE_MEMBERS)
    ]
    return partners.compare_year_on_year(
        read_trade(spark, data_dir), *archive_dfs, year
    )


def freight_cost_by_route(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute import freight and insurance costs by transport mode and country of shipment."""
    return partners.compute_freight_by_route(read_trade(spark, data_dir), year)


def transit_hub_rank(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank countries as transit hubs for goods originating elsewhere."""
    return partners.rank_transit_hubs(read_trade(spark, data_dir), year)


def tariff_hierarchy_totals(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Roll up import value from tariff code to section, with each node's share of its parent."""
    return products.rollup_hierarchy(read_trade(spark, data_dir), year)


def monthly_growth_by_section(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute monthly FOB per section, with growth, a three-month moving average and a running total."""
    return products.compute_monthly_growth(read_trade(spark, data_dir), year)


def top_products_per_country(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the top three tariff codes by import value for each origin."""
    return products.get_top_products_per_country(read_trade(spark, data_dir), year)


def import_concentration(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Classify imported tariff codes by value and measure their concentration by origin."""
    return products.compute_concentration(read_trade(spark, data_dir), year)


def products_declared_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tariff code pairs that co-occur in multiple declarations, with their lift."""
    return products.find_cooccurring_codes(read_trade(spark, data_dir))


def duty_rate_by_agreement(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the effective duty rate per section and trade agreement."""
    return prices.compute_duty_rates(read_trade(spark, data_dir), year)


def daily_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's modal exchange rate and count items with a different or missing rate."""
    return prices.compute_daily_rates(read_trade(spark, data_dir))


def vat_rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute USD VAT for items without an exchange rate, using the modal rate as of their date."""
    return prices.impute_missing_vat(read_trade(spark, data_dir))


def undervalued_imports(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find import items declared far below their tariff code's median price per kilo."""
    return prices.find_undervalued_items(read_trade(spark, data_dir), year)


def import_price_index(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute monthly import price indices with January as the base period."""
    return prices.compute_price_indices(read_trade(spark, data_dir), year)


def brand_value_ranking(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank all imported brands by the value of their sub-items."""
    return brands.rank_by_value(read_trade(spark, data_dir), year)


def brand_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each brand's spelling variants and propose a canonical spelling for the brand dimension."""
    return brands.cluster_spellings(read_trade(spark, data_dir))


def declaration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per declaration with its counts, FOB, taxes and main tariff code."""
    return declarations.summarise_declarations(read_trade(spark, data_dir))


def destination_code_summary(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate the year's trade by destination code, with descriptions from the dictionary."""
    dictionary = read_input(spark, data_dir, DESTINATIONS)
    return declarations.aggregate_by_destination(
        read_trade(spark, data_dir), dictionary, year
    )


def declaration_sample(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save a deterministic 5% sample of complete declarations, stratified by office."""
    sample = Warehouse(spark, warehouse_dir).save(
        declarations.SAMPLE_TABLE, declarations.sample(read_trade(spark, data_dir))
    )
    return sample.select(
        "line_id", "despacho_cifrado", "stratum", "stratum_declarations"
    )


def clearance_percentiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute exact median and tail clearance times per office and control channel."""
    return offices.clearance_percentiles(read_trade(spark, data_dir), year)


def open_declarations_daily(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count declarations opened, cleared and still open per office and day."""
    return offices.compute_daily_backlog(read_trade(spark, data_dir), year)


def approx_monthly_distincts(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct declaration, item and brand counts."""
    sketches = estimates.build_monthly_sketches(read_trade(spark, data_dir), year)
    return estimates.estimate_distinct_counts(
        Warehouse(spark, warehouse_dir).save(estimates.SKETCH_TABLE, sketches)
    )


def approx_fob_quantiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate quantiles of item FOB per office and operation."""
    return estimates.estimate_fob_quantiles(read_trade(spark, data_dir), year)


def approx_frequent_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that appear on a large share of sub-item lines."""
    return estimates.find_frequent_brands(read_trade(spark, data_dir))
