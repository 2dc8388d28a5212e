"""Tests for index permutation and for assigning every row to exactly one shard slot."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    make_documents_df_with_ids,
    read_texts_by_id,
)
from tests.samples import rows_of
from trade_lake.llm import jobs
from trade_lake.llm.sharding import assign_shards, permute_index, write_shards


def expected_shard_slots(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1025, 50_000])
def test_permute_index_is_bijective_for_any_count(spark, count):
    assert rows_of(
        spark.range(count).select(permute_index(col("id"), count, seed=1))
    ) == [(n,) for n in range(count)]


def test_permutations_are_uncorrelated_with_input_and_across_seeds(spark):
    count = 10**11 + 7
    permuted_rows = (
        spark.range(3000)
        .select("id", *[permute_index(col("id"), count, seed) for seed in (1, 2)])
        .collect()
    )
    assert np.abs(np.corrcoef(np.array(permuted_rows).T) - np.eye(3)).max() < 0.06
    assert 0.99 * count < np.max(permuted_rows) < count


def test_sample_documents_have_expected_sizes_and_shard_slots(spark, medium_dir):
    texts = read_texts_by_id(medium_dir)
    sharded_df = jobs.shuffled_shards(spark, medium_dir)
    assert rows_of(sharded_df, "doc_id", "size") == sorted(
        (doc_id, len(text.encode()) + 16) for doc_id, text in texts.items()
    )
    assert rows_of(sharded_df, "shard", "slot") == expected_shard_slots(len(texts), 40)


def test_sharding_of_edge_case_rows_is_independent_of_partitioning(spark, any_size):
    rows = [(n, "x") for n in range(-20, 60)] + [
        (None, "a"),
        (None, None),
        (5, "y"),
        (70, "z" * 10**6),
    ]
    rows += [(7, "")] * 40
    docs = make_documents_df_with_ids(spark, rows).withColumns(
        {"shard": lit("old"), "number": lit(1), "key": lit(2)}
    )
    sharded_df = assign_shards(docs, 7)
    assert rows_of(sharded_df, "shard", "slot") == expected_shard_slots(len(rows), 7)
    assert rows_of(sharded_df.drop("shard", "slot")) == rows_of(docs.drop("shard"))
    assert rows_of(assign_shards(docs.repartition(5), 7)) == rows_of(sharded_df)


def test_writes_rows_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, map(str, range(500))), str(tmp_path / "shards"), 2
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(250))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, []), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )
