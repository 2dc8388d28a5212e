"""Deterministically shuffle a table into shards with equal row counts, using only built-in functions.

Rows are numbered in key order. A Feistel network permutes the row numbers, and the permuted position
determines the shard (remainder) and slot (quotient). The layout therefore depends only on the keys and
the seed, not on how the input is stored or partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.operators.joins import (
    SizedFrame,
    lookup_join,
    get_shuffle_partitions,
    materialise_with_size,
)

FEISTEL_ROUNDS = 6


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map an index in `[0, count)` to its position in a pseudo-random permutation of that range.

    The Feistel network's domain size is the smallest perfect square that covers the range. Out-of-range
    results are permuted again (cycle walking; Black and Rogaway, 2002). A walk visits each out-of-range
    value at most once, so the number of such values is an exact bound on its length.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1
    max_walk_steps = radix * radix - count

    def make_state(high: Column, low: Column) -> Column:
        return struct(high.alias("high"), low.alias("low"))

    def apply_round(state: Column, round_idx: Column) -> Column:
        round_hash = pmod(
            xxhash64(lit(seed).cast("long"), round_idx, state["low"]), lit(radix)
        )
        return make_state(state["low"], (state["high"] + round_hash) % radix)

    def apply_feistel(value: Column) -> Column:
        initial_state = make_state(
            call_function("div", value, lit(radix)), value % radix
        )
        rounds = lit(list(range(FEISTEL_ROUNDS)))
        return aggregate(
            rounds,
            initial_state,
            apply_round,
            lambda state: state["high"] * radix + state["low"],
        )

    def cycle_walk(value: Column) -> Column:
        steps = array_repeat(
            lit(True), when(value < count, 0).otherwise(max_walk_steps)
        )
        return aggregate(
            steps,
            value,
            lambda acc, _: when(acc < count, acc).otherwise(apply_feistel(acc)),
        )

    return transform(array(apply_feistel(index.cast("long"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it. Shard sizes differ by at most one row.

    Every row gets a unique slot. Rows with null or duplicate keys are numbered last, ordered by key and
    content. Existing columns with either name are overwritten. Empty input produces empty output.
    """
    return _assign_shards_with_count(df, num_shards, key, seed)[0]


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as `shard=N/*.parquet`, and return the written data.

    Reading a shard's files in name order yields its rows in slot order. Each task writes an equal-sized
    range of slots, so a low shard count does not limit write parallelism.
    """
    spark = df.sparkSession
    sharded_df, row_count = _assign_shards_with_count(df, num_shards, key, seed)
    num_partitions = get_shuffle_partitions(spark)
    num_slots = math.ceil(row_count / num_shards)
    partition_id = expr(
        f"CAST((shard * {num_slots}L + slot) DIV {num_slots * num_shards // num_partitions + 1} AS int)"
    )
    sorted_df = sharded_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(path)


def _assign_shards_with_count(
    df: DataFrame, num_shards: int, key: str, seed: int
) -> tuple[DataFrame, int]:
    """Return the rows with shard and slot, and the row count. For rows with a unique key, only the key is sorted."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = frames.pack_columns(df, key=col(key))
    key_counts = storage.checkpointed(packed.groupBy("key").count())
    is_unique = expr("count = 1 AND key IS NOT NULL")
    unique_keys = _add_row_numbers(key_counts.where(is_unique).select("key"), 0, "key")
    numbered = frames.join_on_unique_key(packed, unique_keys, "key")
    row_count = unique_keys.count

    non_unique_keys = materialise_with_size(key_counts.where(~is_unique).select("key"))
    if non_unique_keys.count:
        content_hash = sha2(to_json(frames.ROW_STRUCT_COLUMN), 256)
        non_unique_df = lookup_join(
            packed, non_unique_keys, ["key"], spread_by=content_hash, how="semi"
        )
        # Identical rows are interchangeable, so an arbitrary ID can break ties and distribute them across tasks.
        non_unique_df = non_unique_df.withColumns(
            {"content": content_hash, "copy": monotonically_increasing_id()}
        )
        remaining = _add_row_numbers(
            storage.checkpointed(non_unique_df), row_count, "key", "content", "copy"
        )
        numbered = numbered.unionByName(remaining.rows.drop("content", "copy"))
        row_count = row_count + remaining.count

    permuted = numbered.withColumn(
        "position", permute_index(col("number"), row_count, seed)
    )
    shard = expr(f"CAST(position % {num_shards} AS int)")
    slot = expr(f"position DIV {num_shards}")
    return frames.unpack_columns(permuted, shard=shard, slot=slot), row_count


def _add_row_numbers(df: DataFrame, start: int, *order_by: str) -> SizedFrame:
    """Add a global row `number` from `start` in the given order, by offsetting per-partition row numbers."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"range": spark_partition_id(), "tick": monotonically_increasing_id()}
    indexed_df = storage.checkpointed(sorted_df.withColumns(id_cols))
    sizes = indexed_df.groupBy("range").agg(
        F.count("*").alias("size"), F.min("tick").alias("first_tick")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("range")) - col("size")
    # Safe to broadcast: one row per shuffle partition.
    offsets = broadcast(
        sizes.select(
            "range", (preceding_rows + start - col("first_tick")).alias("offset")
        )
    )
    return materialise_with_size(
        indexed_df.join(offsets, "range").select(
            *df.columns, expr("tick + offset AS number")
        )
    )
