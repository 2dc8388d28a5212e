"""Lookup joins that handle tables of any size and skewed join keys.

A lookup table is broadcast only after its size has been measured from its data. Larger tables are
shuffled, with hot keys salted so that no single task receives all rows for a hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trade_lake import storage
from trade_lake.operators.shaping import union_by_name

# The session config key for the broadcast threshold, in uncompressed bytes, and its default.
BROADCAST_LIMIT_SETTING = "spark.trade_lake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-row and per-column overhead in a broadcast hash table, excluding variable-length data.
ROW_OVERHEAD_BYTES, COLUMN_BYTES = 48, 16

# Maximum number of frequent keys returned by the top-k sketch.
MAX_HOT_KEYS = 5000

# Salt buckets are this many times smaller than a partition, so a task is not overloaded when
# several buckets hash to the same shuffle partition.
SALTS_PER_PARTITION = 64

# Enough id ranges per partition to balance the tasks, but few enough to avoid small output files.
ID_RANGES_PER_PARTITION = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and in-memory size in bytes, measured rather than estimated."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    def select(self, *expressions: str) -> SizedFrame:
        """Select or rename columns, keeping the original count and size."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str) -> SizedFrame:
        """Filter rows, keeping the original count and size as upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def materialise_with_size(
    df: DataFrame, materialise: Callable[[DataFrame], DataFrame] = storage.checkpointed
) -> SizedFrame:
    """Materialise a DataFrame and measure its row count and size."""
    materialised_df = materialise(df)
    [(count, size)] = materialised_df.agg(
        F.count("*"), F.sum(_row_size(materialised_df))
    ).collect()
    return SizedFrame(materialised_df, count, size or 0)


def measure_sizes(dfs: Sequence[DataFrame]) -> list[SizedFrame]:
    """Measure already materialised DataFrames in a single job."""
    if not dfs:
        return []
    sizes_df = union_by_name(
        df.select(lit(index).alias("number"), _row_size(df).alias("size"))
        for index, df in enumerate(dfs)
    )
    totals = {
        row[0]: row[1:]
        for row in sizes_df.groupBy("number").agg(F.count("*"), F.sum("size")).collect()
    }
    return [SizedFrame(df, *totals.get(index, (0, 0))) for index, df in enumerate(dfs)]


def _row_size(df: DataFrame) -> Column:
    variable_length_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    length_exprs = [
        f"coalesce(octet_length(CAST({name} AS string)), 0)"
        for name in variable_length_columns
    ]
    return expr(
        " + ".join(
            [f"{ROW_OVERHEAD_BYTES + COLUMN_BYTES * len(df.columns)}L", *length_exprs]
        )
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with unique keys, using null-safe equality.

    `spread_by` distinguishes rows with the same key. It provides the salt if the table is too large to broadcast.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedFrame) else materialise_with_size(lookup)
    )
    return lookup_join_all(df, [(sized_lookup, keys)], spread_by=spread_by, how=how)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[SizedFrame, Sequence[str]]],
    *,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Apply a lookup join for each (table, join keys) pair. All join keys must be columns of `df`."""
    joined_df = df
    for lookup, keys in sorted(lookups, key=lambda pair: pair[0].size):
        if lookup.fits_broadcast:
            joined_df = join_null_safe(joined_df, broadcast(lookup.rows), keys, how)
        else:
            joined_df = _salted_join(
                joined_df,
                lookup.rows,
                keys,
                _compute_salt_counts(df, keys),
                spread_by,
                how,
            )
    return joined_df


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, but skip materialising and measuring a lookup table that is known to be large.

    `df` is evaluated an extra time to detect hot keys, unless `keys_df` provides the same keys more cheaply.
    """
    return _salted_join(
        df,
        lookup_df,
        keys,
        _compute_salt_counts(df if keys_df is None else keys_df, keys),
        spread_by,
        how,
    )


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: a power of two that grows with the key's share of the rows."""
    key_hash = f"xxhash64({', '.join(keys)})"
    row_count, frequent_hashes = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
    ).first()
    total_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in frequent_hashes:
        if num_buckets := count * total_buckets // row_count:
            hashes_by_salt_count[2 ** num_buckets.bit_length()].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_count: Column,
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_count).cast("int")
    )
    replicated_df = cast_lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_on_id(
    df: DataFrame, lookup_df: DataFrame, id_column: str, about: int
) -> DataFrame:
    """Left-join two DataFrames on a unique id, co-locating contiguous id ranges.

    `about` is the approximate number of ids. A plain join would scatter each source file across all tasks,
    so a write partitioned by file would need another shuffle or produce a small file per task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_size = about // (ID_RANGES_PER_PARTITION * num_partitions) + 1
    partition_id = expr(f"pmod(hash({id_column} DIV {range_size}), {num_partitions})")
    left_df, right_df = (
        side_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        for side_df in (df, lookup_df)
    )
    return left_df.join(right_df.hint("merge"), [id_column, "_task"], "left").drop(
        "_task"
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())
