"""Helpers for comparing a job's output with the result of its reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trade_lake.plain_sql import build_job_sql

LOAD_TIME_COLUMN = "fecha_carga"

# If the reference SQL omits this column, its values only need to be unique and non-null.
SURROGATE_KEY_COLUMN = "id_fact"


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_agrees_with_sql(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    actual = job(spark, data_dir).drop(LOAD_TIME_COLUMN).toArrow()
    expected = run_sql(build_job_sql(job), data_dir)
    if (
        SURROGATE_KEY_COLUMN in actual.column_names
        and SURROGATE_KEY_COLUMN not in expected.column_names
    ):
        assert len(actual[SURROGATE_KEY_COLUMN].drop_null().unique()) == len(actual)
        actual = actual.drop_columns(SURROGATE_KEY_COLUMN)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a small tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            differences = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _is_close(a, b)
            }
            assert not differences, f"{differences} in {actual_row}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*[table[name].to_pylist() for name in columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
