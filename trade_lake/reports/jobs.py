"""Job entry points that run the standard reports on the raw lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trade_lake.model import DEFAULT_YEAR
from trade_lake.plans.export import publish_star
from trade_lake.plans.fact import load_star
from trade_lake.reports import composition, dashboard, headline, packaging, rankings
from trade_lake.sources.star import Star
from trade_lake.sources.tables import read_repartitioned, read_trade
from trade_lake.sources.trade import Lines
from trade_lake.sources.warehouse import Warehouse


def report_fob_total(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the year's total FOB value in USD."""
    return headline.fob_total(read_trade(spark, data_dir), year)


def report_vat_total(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the year's total VAT in USD."""
    return headline.vat_total(read_trade(spark, data_dir), year)


def report_fob_by_month(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return total FOB per month."""
    return headline.fob_by_month(read_trade(spark, data_dir), year)


def report_top_countries(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the top ten origin countries by FOB."""
    return rankings.top_countries(read_trade(spark, data_dir), year)


def report_top_products(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the top five products by FOB."""
    return rankings.top_products(read_trade(spark, data_dir), year)


def report_office_share(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the top five customs offices, each with its share of their combined FOB."""
    return rankings.office_share(read_trade(spark, data_dir), year)


def report_top_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight product sections by FOB across all loaded data."""
    return rankings.top_sections(read_trade(spark, data_dir))


def report_dashboard(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute all six panels of the annual dashboard."""
    return dashboard.panels(read_trade(spark, data_dir), year)


def report_dashboard_from_export(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build and export the star schema, then compute the dashboard from the exported files, as BI tools do."""
    star = load_star(Warehouse(spark), Lines(read_repartitioned(spark, data_dir)))
    export_dir = f"{star.warehouse.root}/export"
    publish_star(star.warehouse, export_dir)
    return dashboard.panels(Star.published(spark, export_dir), year)


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Save the totals for every combination of the dashboard's filters."""
    return Warehouse(spark, warehouse_dir).save(
        dashboard.CUBE, dashboard.cube(read_trade(spark, data_dir), year)
    )


def report_import_export(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return item counts and FOB for imports, exports and other operations."""
    return composition.import_export(read_trade(spark, data_dir), year)


def report_tax_composition(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Break down import revenue into duty, VAT, excise and advance income tax."""
    return composition.tax_composition(read_trade(spark, data_dir), year)


def report_agreement_shares(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trade agreement's share of import and of export FOB."""
    return composition.agreement_shares(read_trade(spark, data_dir), year)


def report_channel_clearance(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return item counts and clearance time statistics per control channel."""
    return composition.channel_clearance(read_trade(spark, data_dir), year)


def report_packaging_by_section(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return packaging weight, packaging ratio and freight per kilogram for each product section."""
    return packaging.by_section(read_trade(spark, data_dir), year)


def report_packaging_highlights(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the twelve highest packaging ratios, the mean ratio and the top section by packaging weight."""
    return packaging.highlights(read_trade(spark, data_dir), year)
