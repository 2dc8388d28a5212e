"""Deduplication to one row per key.

These use aggregations rather than windows: each task partially aggregates before the shuffle, so
even a hot key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def deduplicate_names(*names: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(names))


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` from the row with the lowest `order_by` per key, plus `aggregates`. Null keys are equal."""
    return _select_row_per_key(min_by, rows, keys, order_by, columns, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` from the row with the highest `order_by` per key, plus `aggregates`. Null keys are equal."""
    return _select_row_per_key(max_by, rows, keys, order_by, columns, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), order_by).alias("_picked")
    aggregated_df = rows.groupBy(*keys).agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated_df.selectExpr(*keys, "_picked.*", *aggregates)
