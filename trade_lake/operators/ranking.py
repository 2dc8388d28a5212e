"""Ranks, row numbers and running totals that avoid moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    negative,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from trade_lake.operators.joins import join_null_safe
from trade_lake.storage import checkpointed

ColumnNames = Sequence[str]
SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: ColumnNames, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `position`.

    Spark applies a constant limit on a row number both before and after the shuffle, so a
    large group shuffles at most `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def top_n_per_panel(
    df: DataFrame,
    limits: Mapping[str, int],
    *order_by: Column | str,
    within: ColumnNames = (),
) -> DataFrame:
    """Return the top rows of each panel. `limits` maps each `panel` value to the number of rows to keep."""
    panel_limit = coalesce(
        *[when(col("panel") == panel, limit) for panel, limit in limits.items()]
    )
    return top_n_per_group(
        df, [*within, "panel"], max(limits.values()), *order_by
    ).where(col("position") <= panel_limit)


def with_window_columns(
    df: DataFrame,
    order_by: SortOrder,
    within: ColumnNames = (),
    *,
    sums: ColumnNames = (),
    neighbours: ColumnNames = (),
) -> DataFrame:
    """Apply window functions to groups of any size. `order_by` must be ascending and unique within a group.

    Adds `number`, which runs from 1 to `group_size`; for each of `sums`, `running_<name>` (including the current
    row) and the group's `total_<name>`; for each of `neighbours`, `previous_<name>` and `next_<name>`.

    Rows are range-partitioned into slices of roughly equal size, so a large group spans many tasks. Windows
    are evaluated within each slice, then corrected across slice boundaries using per-slice summary rows.
    """
    sliced_df = _range_partition(df, [*within, *order_by])
    offsets_df = _compute_slice_offsets(sliced_df, order_by, within, sums, neighbours)
    return _apply_slice_windows(
        _repartition_by_slice(sliced_df), offsets_df, order_by, within, sums, neighbours
    ).drop("_slice")


def with_rank(df: DataFrame, value_column: str, key_column: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows with a greater `value_column`. `key_column` must be unique."""
    order_by = [negative(value_column), key_column]
    sliced_df = _range_partition(df, order_by)
    numbered_df = _apply_slice_windows(
        _repartition_by_slice(sliced_df),
        _compute_slice_offsets(sliced_df, order_by),
        order_by,
    ).withColumnRenamed("number", "_overall")
    tie_numbered_df = _apply_slice_windows(
        numbered_df,
        _compute_slice_offsets(sliced_df, order_by, [value_column]),
        order_by,
        [value_column],
    )
    return tie_numbered_df.select(*df.columns, expr("_overall - number + 1 AS rank"))


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable when the result is read twice.
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    # A window's default hash partitioning would assign several slices to some tasks.
    return sliced_df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), "_slice")


def _apply_slice_windows(
    df: DataFrame,
    offsets_df: DataFrame,
    order_by: SortOrder,
    within: ColumnNames = (),
    sums: ColumnNames = (),
    neighbours: ColumnNames = (),
) -> DataFrame:
    """Evaluate window functions within each slice and apply the cross-slice offsets in `offsets_df`."""
    slice_window = Window.partitionBy(*within, "_slice")
    ordered_window = slice_window.orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_offset(name: str) -> Column:
        return coalesce(f"_carry.{name}", lit(0))

    local_row_number = row_number().over(ordered_window)
    local_count = count("*").over(slice_window)
    window_columns = {
        "number": local_row_number + get_offset("rows_before"),
        "group_size": local_count + get_offset("other_rows"),
    }
    for name in sums:
        window_columns[f"running_{name}"] = F.sum(name).over(
            running_window
        ) + get_offset(f"{name}_before")
        window_columns[f"total_{name}"] = F.sum(name).over(slice_window) + get_offset(
            f"other_{name}"
        )
    for name in neighbours:
        lag_value = lag(name).over(ordered_window)
        lead_value = lead(name).over(ordered_window)
        window_columns[f"previous_{name}"] = when(
            local_row_number > 1, lag_value
        ).otherwise(col(f"_carry.previous_{name}"))
        window_columns[f"next_{name}"] = when(
            local_row_number < local_count, lead_value
        ).otherwise(col(f"_carry.next_{name}"))

    # Safe to broadcast: only a slice's first and last groups can span slices, so at most two rows per partition.
    return (
        join_null_safe(df, broadcast(offsets_df), [*within, "_slice"], "left")
        .withColumns(window_columns)
        .drop("_carry")
    )


def _compute_slice_offsets(
    df: DataFrame,
    order_by: SortOrder,
    within: ColumnNames = (),
    sums: ColumnNames = (),
    neighbours: ColumnNames = (),
) -> DataFrame:
    """Compute per-slice count and sum offsets and boundary lag/lead values for groups that span slices."""
    slice_stats_df = df.groupBy(*within, "_slice").agg(
        count("*").alias("rows"),
        *[F.sum(name).alias(name) for name in sums],
        *[
            min_by(name, struct(*order_by)).alias(f"first_{name}")
            for name in neighbours
        ],
        *[max_by(name, struct(*order_by)).alias(f"last_{name}") for name in neighbours],
    )
    group_window = Window.partitionBy(*within)
    ordered_window = group_window.orderBy("_slice")
    offset_columns = []
    for name in ("rows", *sums):
        offset_columns.append(
            (F.sum(name).over(ordered_window) - col(name)).alias(f"{name}_before")
        )
        offset_columns.append(
            (F.sum(name).over(group_window) - col(name)).alias(f"other_{name}")
        )
    for name in neighbours:
        offset_columns.append(
            lag(f"last_{name}").over(ordered_window).alias(f"previous_{name}")
        )
        offset_columns.append(
            lead(f"first_{name}").over(ordered_window).alias(f"next_{name}")
        )
    return slice_stats_df.select(
        *within, "_slice", struct(*offset_columns).alias("_carry")
    ).where("_carry.other_rows > 0")
