"""Test the full refresh: output, individual steps, stop and resume, export and audit."""

from __future__ import annotations

import pytest
from tests.samples import FEBRUARY, make_line, rows_of, write_input_tables
from tests.settings import session_settings
from trade_lake import model
from trade_lake.plans import jobs
from trade_lake.plans.dimensions import EXTENDED_MEMBERS
from trade_lake.sources.tables import (
    ARCHIVE_MEMBERS,
    REPARTITION_SETTING,
    read_input,
    read_repartitioned,
    read_trade,
)
from trade_lake.sources.warehouse import Warehouse

LINES = [
    make_line(1, "a", 1, 2, fob_dolar=10),
    make_line(2, "b", fob_dolar=5, aduana="PASO", oficializacion=None),
    make_line(3, "a", 1, 1, fob_dolar=10, archivo=FEBRUARY),
]
EXPECTED_MONTHLY_TOTALS = [(None, 1, 1, 5, 0), ("2025-01", 2, 1, 10, 0)]


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_schema_reset_creates_empty_tables_readable_as_plain_parquet(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        lines=[
            make_line(1, fob_dolar="1,5"),
            make_line(2, fob_dolar="S/D"),
            make_line(3),
        ],
    )
    warehouse = Warehouse(spark)
    jobs.silver_staging_load(spark, data_dir, warehouse.root)
    columns_df = jobs.warehouse_schema_reset(spark, data_dir, warehouse.root)

    for table in model.BASE_TABLES:
        stored_df = spark.read.parquet(warehouse.path(table)).drop(
            *table.partition_columns
        )
        assert stored_df.isEmpty()
        assert dict(stored_df.dtypes) == table.columns
        primary_key_columns = {
            field.name
            for field in stored_df.schema
            if field.metadata.get("primary_key")
        }
        assert primary_key_columns == {table.primary_key} - {None}
    assert columns_df.count() == sum(len(table.columns) for table in model.BASE_TABLES)
    assert columns_df.where("is_primary_key").count() == 14
    fob_df = columns_df.where("column_name = 'fob_usd'")
    assert rows_of(fob_df, "data_type", "field", "source_values", "unfit_values") == [
        (model.MONEY_TYPE, "fob_dolar", 2, 1)
    ]


def test_missing_input_fails_before_dropping_tables(
    spark, small_dir, empty_dir, tmp_path
):
    jobs.destinations_load(spark, small_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(FileNotFoundError):
        jobs.warehouse_full_refresh(spark, empty_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_destinations_load_overwrites_table_only_when_input_exists(
    spark, small_dir, tmp_path
):
    data_dirs = [small_dir, small_dir, str(tmp_path / "nothing")]
    assert [
        jobs.destinations_load(spark, data_dir, str(tmp_path)).count()
        for data_dir in data_dirs
    ] == [83, 83, 83]


def test_export_preserves_schema_of_empty_fact_table(spark, empty_dir, tmp_path):
    jobs.gold_export(spark, empty_dir, export_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / model.FACT.name)).columns == list(
        model.PUBLISHED_FACT.columns
    )


def test_dimension_upsert_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse(spark)
    first_df, second_df = (
        jobs.dimension_upsert(spark, awkward_dir, warehouse.root) for _ in range(2)
    )
    assert rows_of(second_df, "dim_name", "clave", "stored_id") == rows_of(
        first_df, "dim_name", "clave", "member_id"
    )
    archive_df = read_input(spark, awkward_dir, ARCHIVE_MEMBERS)
    new_members_df = first_df.where("status = 'new'").select(*archive_df.columns)
    assert rows_of(warehouse.read(EXTENDED_MEMBERS)) == rows_of(
        archive_df.union(new_members_df)
    )


def test_repartitioning_preserves_rows(spark, medium_dir):
    with session_settings(spark, {REPARTITION_SETTING: "true"}):
        repartitioned_df = read_repartitioned(spark, medium_dir)
    assert rows_of(repartitioned_df, "line_id") == rows_of(
        read_trade(spark, medium_dir).lines("line_id")
    )
