"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from trade_lake import storage
from trade_lake.functions.measures import as_column
from trade_lake.functions.text import string_array_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, using a union and an aggregation to avoid a join."""
    union_df = union_by_name(dfs)
    return union_df.selectExpr(*[f"max({name}) AS {name}" for name in union_df.columns])


def with_totals(summary_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global `aggregates` to every row, using a scalar subquery to avoid a single-partition window."""
    checkpointed_df = storage.checkpointed(summary_df)
    totals = checkpointed_df.agg(
        struct(*[expr.alias(name) for name, expr in aggregates.items()])
    ).scalar()
    return checkpointed_df.select("*", totals.alias("_totals")).select(
        *checkpointed_df.columns, "_totals.*"
    )


def create_labels_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame of fixed labels, for results that need a row even when there is no data."""
    return spark.range(1, numPartitions=1).select(
        explode(string_array_literal(values)).alias(column)
    )


def unpivot_row(
    label_column: str,
    value_columns: Sequence[str],
    values_by_label: Mapping[str, Sequence[Column | str]],
) -> Column:
    """Unpivot a row into one row per mapping entry, with the key in `label_column` and values in `value_columns`."""
    structs = [
        struct(
            lit(label).alias(label_column),
            *[
                as_column(value).alias(name)
                for name, value in zip(value_columns, values)
            ],
        )
        for label, values in values_by_label.items()
    ]
    return inline(array(*structs))


def fill_missing_periods(
    df: DataFrame, group_column: str, period_column: str, periods: Column
) -> DataFrame:
    """Return one row per group and element of the `periods` array, with null values for missing periods.

    `df` must have at most one row per group and period, so the number of periods bounds each collected list.
    """
    values = struct(
        *[name for name in df.columns if name not in (group_column, period_column)]
    )
    collected_df = df.groupBy(group_column).agg(
        map_from_entries(collect_list(struct(period_column, values))).alias("_values")
    )
    exploded_df = collected_df.select("*", explode(periods).alias(period_column))
    return exploded_df.withColumn(
        "_values", try_element_at("_values", period_column)
    ).select(group_column, period_column, "_values.*")
