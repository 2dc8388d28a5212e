"""Load jobs that run on the input tables in a data directory.

Each job writes to the warehouse at `warehouse_dir` (by default a new one in the shared scratch area) and
returns results read back from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trade_lake import model
from trade_lake.model import Dimension
from trade_lake.plans import (
    amended_star,
    amendments,
    backfill,
    dimensions,
    incremental,
    olap,
    schema,
    staging,
)
from trade_lake.plans.export import export_star
from trade_lake.plans.fact import load_star, readable_fact
from trade_lake.plans.refresh import Load
from trade_lake.sources import tables
from trade_lake.sources.monthly_csv import Delivery
from trade_lake.sources.star import Star
from trade_lake.sources.tables import (
    read_dictionary,
    read_input,
    read_repartitioned,
    read_trade,
)
from trade_lake.sources.trade import Lines
from trade_lake.sources.warehouse import Warehouse


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly CSV records into a single table of string columns."""
    return (
        Delivery(read_repartitioned(spark, data_dir, tables.RAW_RECORDS))
        .lines()
        .drop("line_id")
    )


def bronze_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's header errors and the records a load would skip or pad."""
    return Delivery(read_repartitioned(spark, data_dir, tables.RAW_RECORDS)).check()


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the monthly CSV files and return a summary of each table's contents."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_repartitioned(spark, data_dir, tables.RAW_RECORDS)
    load = Load(
        warehouse,
        lambda: Delivery(records).lines(),
        lambda: read_dictionary(spark, data_dir),
    )
    load.run()
    return load.last_audit.contents


def warehouse_schema_reset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recreate all tables empty and report how well each column's type fits the source values."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = [read_repartitioned(spark, data_dir), read_dictionary(spark, data_dir)]
    schema.reset_schema(warehouse)
    return schema.describe_schema(
        warehouse, *[source for source in sources if source is not None]
    )


def silver_staging_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and cast all lines and load them into the staging table."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging.load_staging(warehouse, read_repartitioned(spark, data_dir))
    return warehouse.read(model.STAGING).drop("long_amounts")


def destinations_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the destination code lookup table, if present."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging.load_dictionary(warehouse, read_dictionary(spark, data_dir))
    return warehouse.read_or_empty(model.DICTIONARY)


def dim_simple_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seven dimensions whose only attribute is a name."""
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions.load_dimensions(
        warehouse, read_trade(spark, data_dir), model.SINGLE_COLUMN_DIMENSIONS
    )
    members = warehouse.members(model.SINGLE_COLUMN_DIMENSIONS)
    return members.selectExpr(
        "dim_name", "clave AS valor", "CAST(member_id AS int) AS member_id"
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions.load_dimensions(warehouse, read_trade(spark, data_dir), [dimension])
    return warehouse.read(dimension).selectExpr(
        dimension.natural_key, f"* EXCEPT ({dimension.natural_key})"
    )


def dim_agreement_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the trade agreement dimension, normalising case variants of the no-agreement label to one member."""
    return _load_dimension(spark, data_dir, warehouse_dir, model.AGREEMENT)


def dim_operation_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the operation dimension with its import and export flags."""
    return _load_dimension(spark, data_dir, warehouse_dir, model.OPERATION)


def dim_country_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the country dimension from the origin and provenance/destination columns."""
    return _load_dimension(spark, data_dir, warehouse_dir, model.COUNTRY)


def dim_product_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, using the line with the longest goods description for each tariff code."""
    return _load_dimension(spark, data_dir, warehouse_dir, model.PRODUCT)


def dim_date_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension from all official and clearance dates."""
    return _load_dimension(spark, data_dir, warehouse_dir, model.DATE).select(
        *model.DATE.columns
    )


def dimension_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert offices, brands, products and countries into an archived load's members, preserving surrogate keys."""
    archive_members = read_input(spark, data_dir, tables.ARCHIVE_MEMBERS)
    target_dimensions = (model.OFFICE, model.BRAND, model.PRODUCT, model.COUNTRY)
    return dimensions.upsert_members(
        Warehouse(spark, warehouse_dir),
        archive_members,
        read_trade(spark, data_dir),
        target_dimensions,
    )


def _build_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Star:
    return load_star(
        Warehouse(spark, warehouse_dir), Lines(read_repartitioned(spark, data_dir))
    )


def _build_staged_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Star:
    """Return the star schema, loading it and its staging table from `data_dir` unless the fact table exists."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.has(model.FACT):
        return Star(warehouse)
    staging.load_staging(warehouse, read_repartitioned(spark, data_dir))
    star = load_star(warehouse, staging.staged_lines(warehouse.read(model.STAGING)))
    olap.refresh_summaries(warehouse)
    return star


def fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the dimension and fact tables and return the fact rows with foreign keys resolved."""
    return readable_fact(_build_star(spark, data_dir, warehouse_dir))


def gold_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Build the star schema and export its 13 tables, overwriting any previous export."""
    star = _build_star(spark, data_dir, warehouse_dir)
    return export_star(star.warehouse, export_dir)


def olap_item_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema and create a view over it with one row per item."""
    return olap.create_item_view(_build_star(spark, data_dir, warehouse_dir))


def olap_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the monthly totals of FOB, VAT and items."""
    return olap.load_monthly_revenue(
        Warehouse(spark, warehouse_dir), olap.item_view(read_trade(spark, data_dir))
    )


def olap_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five origin countries in the item view, across all years."""
    return olap.top_origins(olap.item_view(read_trade(spark, data_dir)))


def monthly_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the monthly files not yet in the fact table, one at a time."""
    warehouse = Warehouse(spark, warehouse_dir)
    incremental.add_files(warehouse, Lines(read_repartitioned(spark, data_dir)))
    return incremental.get_added_files(warehouse)


def monthly_file_withdrawal(
    spark: SparkSession, data_dir: str, file_name: str = "2025_MARZO.csv"
) -> DataFrame:
    """Dry-run a file withdrawal on a scratch copy of the star schema and return the outcome per affected item."""
    star = _build_staged_star(spark, data_dir)
    return incremental.withdraw_file(star.warehouse, file_name)


def amendment_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each amended sub-item into the staged lines."""
    inputs = [
        staging.staged(read_repartitioned(spark, data_dir, table))
        for table in (tables.RAW_LINES, tables.AMENDMENTS)
    ]
    merged = amendments.merge_amendments(Warehouse(spark, warehouse_dir), *inputs)
    return staging.staged_lines(merged).lines(
        "source",
        "source_id",
        "action",
        *model.SUBITEM_KEY,
        *model.DATE_FIELDS,
        "canal",
        "fob_dolar",
        "iva",
    )


def amended_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the amendments to the stored star schema and return the updated fact table."""
    star = _build_staged_star(spark, data_dir, warehouse_dir)
    amended_star.amend_star(
        star.warehouse, read_input(spark, data_dir, tables.AMENDMENTS)
    )
    return amended_star.amended_fact(star)


def archive_fact_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the stored star schema from the archived load and return the added rows."""
    star = _build_staged_star(spark, data_dir, warehouse_dir)
    archive_inputs = [
        read_input(spark, data_dir, table)
        for table in (tables.ARCHIVE_FACTS, tables.ARCHIVE_MEMBERS)
    ]
    backfill.backfill(star.warehouse, *archive_inputs)
    return backfill.backfilled_rows(star)


def amendment_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how the amendments change monthly item counts and FOB, and update the stored totals."""
    amendment_lines = Lines(read_input(spark, data_dir, tables.AMENDMENTS))
    return amendments.restate_months(
        Warehouse(spark, warehouse_dir), read_trade(spark, data_dir), amendment_lines
    )


def amendment_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save every version of each amended sub-item with its validity period."""
    amendment_lines = Lines(read_input(spark, data_dir, tables.AMENDMENTS))
    return amendments.load_history(Warehouse(spark, warehouse_dir), amendment_lines)
