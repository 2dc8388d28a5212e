"""Tests for approximate nearest neighbour search, using brute-force search as the reference."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.samples import rows_of
from trade_lake.llm import jobs, neighbours
from trade_lake.llm.neighbours import Codebooks, build_index, search


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def compute_recall(results, vectors):
    """Return recall@20 with every 20th vector as a query, asserting that the scores and ranks are correct."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        query_results = [row[1:] for row in results if row[0] == query_id]
        ids = sorted(
            (vec_id for _, vec_id, _ in query_results),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert query_results == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in zip(range(1, 21), ids, strict=True)
        ]
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    results = rows_of(jobs.nearest_neighbours(spark, large_dir))
    assert compute_recall(results, np.array(embeddings["embedding"].to_pylist())) > 0.93


def test_recall_on_skewed_clusters_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRIES_PER_TILE", 300)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 15))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.2, (3000, 15)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_rows=1500)
    assert index.cell_sizes.sum() == 3000 and index.visited_share < 0.6
    assert (
        compute_recall(
            rows_of(search(index, vectors_df.where("vec_id % 20 = 0"))), vectors
        )
        > 0.93
    )


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(9, 3)), rng.normal(size=(9, 4)))
    query = rng.normal(size=7)
    row_distances, column_distances = codebooks.distances(query)
    expected = sorted(
        product(range(9), repeat=2),
        key=lambda cell: row_distances[cell[0]] + column_distances[cell[1]],
    )
    assert list(codebooks.traverse(query)) == expected


def test_handles_invalid_vectors_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [-4.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark,
        [
            *rows,
            *[(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)],
        ],
    )
    vectors_df = vectors_df.withColumns({"row": lit("mine"), "score": lit(1)})
    neighbours_df = search(build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"))
    assert rows_of(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        search(
            build_index(table(spark, rows)), table(spark, [(0, [1.0, 2.0, 3.0])])
        ).collect()
        == []
    )
