"""Approximate nearest neighbours by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, so the index is a grid with one cell per pair of
centroids. The distance from a query to a cell (the negated inner product) is the sum of its distances to the
two centroids. A heap yields the cells in distance order, and their entries are reranked using the original vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.llm.arrays import make_list_array, find_run_starts
from trade_lake.operators.ranking import top_n_per_group

# Caps the codebook size, which also limits the cell size table to 8 MB.
MAX_CENTROIDS = 1024
K_MEANS_ITERATIONS = 12
CALIBRATION_QUERIES = 256

# Approximate limits on the entries and queries per tile, and the number of queries scored per batch.
ENTRIES_PER_TILE = 8192
QUERIES_PER_TILE = 8192
QUERIES_AT_ONCE = 128


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two halves of a vector: `first` indexes the grid's rows and `second` its columns."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(first_half, self.first), _find_nearest_centroids(
            second_half, self.second
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_idx = self.first.shape[1]
        return -self.first @ query[:split_idx], -self.second @ query[split_idx:]

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield cells by increasing distance. The heap holds only the next cell of each row reached so far."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row], columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index of stored `entries` (vec_id, embedding, row, column), with cell sizes and the fraction to probe."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    visited_share: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, with embeddings cast to double precision.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite component.
    For duplicate ids the maximum vector is used. Other columns are ignored.
    """
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, value -> abs(value) < double('infinity'))"
    valid_vectors = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value <> 0)"
    )
    return frames.deduplicate_by_id(valid_vectors, "vec_id", "embedding")


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 16_384,
    recall: float = 0.97,
    neighbours: int = 20,
    seed: int = 0,
) -> MultiIndex:
    """Index the rows that pass `filter_valid_vectors`. Shorter vectors are treated as zero-padded to the longest.

    The codebooks are trained on at most `sample_rows` rows. A brute-force search on the same sample estimates
    the fraction of entries a query must probe to reach the target `recall` of its true top `neighbours`.
    Clustered vectors need a small fraction; uniformly distributed ones need more than half.
    """
    valid_vectors = filter_valid_vectors(vectors)
    num_vectors, dimensions = valid_vectors.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 2)"
    ).first()
    sampled_embeddings = (
        frames.take_bounded_sample(valid_vectors, "vec_id", sample_rows, num_vectors)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = (
        _to_matrix(sampled_embeddings, dimensions)
        if num_vectors
        else np.zeros((1, dimensions))
    )
    rng = np.random.default_rng(seed)
    num_centroids = min(
        max(round(2 * num_vectors**0.25), 1), len(sample), MAX_CENTROIDS
    )
    codebooks = Codebooks(
        *[
            _fit_k_means(half, num_centroids, rng)
            for half in np.hsplit(sample, [dimensions // 2])
        ]
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column = codebooks.cells(_to_matrix(batch["embedding"], dimensions))
            yield batch.append_column("row", pa.array(row)).append_column(
                "column", pa.array(column)
            )

    entries = storage.store(
        valid_vectors.mapInArrow(
            quantise, "vec_id long, embedding array<double>, row int, column int"
        )
    )
    cell_counts = entries.groupBy("row", "column").count().toArrow()
    cell_sizes = np.zeros((num_centroids, num_centroids), np.int64)
    cell_sizes[cell_counts["row"].to_numpy(), cell_counts["column"].to_numpy()] = (
        cell_counts["count"].to_numpy()
    )
    return MultiIndex(
        codebooks,
        entries,
        cell_sizes,
        _calibrate_probe_fraction(recall, neighbours, sample, codebooks),
    )


def search(index: MultiIndex, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """Return the approximate nearest neighbours of each valid query as (query_id, rank, vec_id, score).

    The score is the inner product, summed sequentially in double precision; ties go to the smaller id. The
    entry with the query's own id is excluded. A query gets fewer rows only if the index has too few entries.
    """
    queries = storage.checkpointed(filter_valid_vectors(queries))
    codebooks = index.codebooks
    sizes = index.cell_sizes
    min_candidates = max(math.ceil(index.visited_share * sizes.sum()), neighbours + 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = sizes.tolist()
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                yield _select_probe_cells(
                    batch.slice(start, QUERIES_AT_ONCE),
                    codebooks,
                    cell_sizes,
                    min_candidates,
                )

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(probes, entries.sort_by("column"), codebooks, neighbours)

    # A tile pairs one partition of a grid row with one block of queries. Larger rows get more partitions.
    num_parts = lit(
        [size // ENTRIES_PER_TILE + 1 for size in sizes.sum(axis=1).tolist()]
    )[col("row")]
    num_blocks = lit(queries.count() // QUERIES_PER_TILE + 1)
    probes = queries.mapInArrow(
        probe, "vec_id long, embedding array<double>, row int, columns array<int>"
    )
    probes = probes.withColumn("part", explode(sequence(lit(0), num_parts - 1)))
    probes = probes.withColumn("block", pmod(F.hash("vec_id"), num_blocks))
    entries = index.entries.withColumn("part", pmod(F.hash("vec_id"), num_parts))
    entries = entries.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))

    tiles = probes.groupBy("row", "part", "block").cogroup(
        entries.groupBy("row", "part", "block")
    )
    candidates = tiles.applyInArrow(rerank, "query_id long, vec_id long, score double")
    nearest = top_n_per_group(
        candidates, ["query_id"], neighbours, desc("score"), "vec_id"
    )
    return nearest.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimensions`. Extra components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(points, len(points) // MAX_CENTROIDS + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    ).astype(np.int32)


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=num_centroids)
        sums = np.column_stack(
            [
                np.bincount(assignments, component, num_centroids)
                for component in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_probe_fraction(
    recall: float, neighbours: int, sample: np.ndarray, codebooks: Codebooks
) -> float:
    """Estimate the fraction of the sample to probe to reach the target `recall`, using sample vectors as queries."""
    if len(sample) <= neighbours + 1:
        return 1.0
    rows, columns = codebooks.cells(sample)
    probed_counts = []
    for query_idx, query in enumerate(sample[:CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[query_idx] = -np.inf
        row_distances, column_distances = codebooks.distances(query)
        distances = row_distances[rows] + column_distances[columns]
        true_neighbours = np.argpartition(scores, -neighbours)[-neighbours:]
        probed_counts.append(
            np.sort(distances).searchsorted(distances[true_neighbours], "right")
        )
    return float(np.quantile(probed_counts, recall)) / len(sample)


def _select_probe_cells(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_sizes: list[list[int]],
    min_candidates: int,
) -> pa.RecordBatch:
    """Return the `columns` to probe per query and grid row, stopping once a query has `min_candidates` entries."""
    cells = []
    for query_idx, query in enumerate(
        _to_matrix(queries["embedding"], codebooks.dimensions)
    ):
        num_candidates, query_cells = 0, []
        for row, column in codebooks.traverse(query):
            if size := cell_sizes[row][column]:
                query_cells.append((query_idx, row, column))
                num_candidates += size
            if num_candidates >= min_candidates:
                break
        cells.append(np.array(sorted(query_cells), np.int32).reshape(-1, 3))
    query_indices, rows, columns = np.concatenate(cells).T
    starts = find_run_starts(query_indices, rows)
    probes = queries.take(query_indices[starts]).append_column(
        "row", pa.array(rows[starts])
    )
    return probes.append_column(
        "columns", make_list_array(columns, np.append(starts, len(columns)))
    )


def _rerank(
    probes: pa.Table, entries: pa.Table, codebooks: Codebooks, neighbours: int
) -> pa.Table:
    """Return each query's top-scoring entries from its probed cells in one tile. `entries` must be sorted by column."""
    ids = entries["vec_id"].to_numpy()
    columns = entries["column"].to_numpy()
    vectors = _to_matrix(entries["embedding"].combine_chunks(), codebooks.dimensions)
    cell_ranges = list(pairwise([*find_run_starts(columns), len(columns)]))
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in (
        probes.combine_chunks().to_batches(QUERIES_AT_ONCE) if len(ids) else ()
    ):
        query_ids, queries = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], codebooks.dimensions
        )
        is_probed = np.zeros((len(queries), len(codebooks.second)), bool)
        probe_query_idx = np.repeat(
            np.arange(len(queries)), batch["columns"].value_lengths()
        )
        is_probed[probe_query_idx, batch["columns"].flatten().to_numpy()] = True

        scores = np.full((len(queries), len(ids)), -np.inf)
        for start, end in cell_ranges:
            cell_query_idx = np.flatnonzero(is_probed[:, columns[start]])
            scores[cell_query_idx, start:end] = (
                queries[cell_query_idx] @ vectors[start:end].T
            )
        scores[query_ids[:, None] == ids] = -np.inf

        # Matmul rounding varies by position, so rescore entries within tolerance of the top k with a sequential sum.
        tolerance = (
            1e-15
            * codebooks.dimensions
            * (np.abs(queries) @ np.abs(vectors).max(axis=0))
        )
        cutoff_idx = max(len(ids) - neighbours, 0)
        threshold = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
        query_idx, entry_idx = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            q[query_idx] * v[entry_idx] for q, v in zip(queries.T, vectors.T)
        )
        order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
        top_k = order[
            np.arange(len(order)) - query_idx.searchsorted(query_idx) < neighbours
        ]
        results.append(
            (query_ids[query_idx[top_k]], ids[entry_idx[top_k]], exact_scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
