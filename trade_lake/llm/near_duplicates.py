"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

1. Compute a signature for every text and collapse exact duplicates to one representative.
2. Split each signature into chunks. By the pigeonhole principle, two signatures within the distance limit
   must nearly match in some chunk, so each chunk is indexed once for every way of masking its allowed
   mismatches (Norouzi, Punjani and Fleet, 2012). Such a pair therefore always shares a bucket.
3. Merge overlapping buckets into neighbourhoods and compare these in tiles of bounded size: first by
   signature, then on the full shingle sets. Each tile returns a spanning forest rather than all its pairs.
4. If a neighbourhood is too large for one tile, compare it in overlapping blocks first. Only members left
   outside its largest component are then compared with all others, and only if enough of their shingles
   occur in other documents. A very large group of near-duplicates, or of texts with the same boilerplate,
   therefore takes linear time without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    rebatch_by_bytes,
    concat_ranges,
    splitmix64_finalise,
)
from trade_lake.llm.words import Windows, Words, whitespace_delimited_alphabet
from trade_lake.operators.graphs import connected_components
from trade_lake.operators.joins import SizedFrame, lookup_join, materialise_with_size

# Target bytes of text per block. Each text's weight is clamped to between 1/512 and 1/4 of a block.
BLOCK_BYTES = 1 << 21
MOST_TEXTS_PER_BLOCK = 512
FEWEST_TEXTS_PER_BLOCK = 4

# One in this many members is replicated to a second block, to connect duplicate groups that span blocks.
BLOCK_OVERLAP_STRIDE = 8

SHINGLES_PER_MATMUL = 4096

_TILE_KEY = ("hood", "left", "right")
_TILE_COLUMNS = (*_TILE_KEY, "block", "doc_id", "component", "signature")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and index parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. A signature has `chunks` * `chunk_length` MinHash values of `bits` bits each, and the Hamming
    distance between two signatures is the number of values that differ. With the defaults, a pair at exactly
    75% exceeds `max_distance` with probability 1.3e-6, and a pair at 80% with probability 2e-9. A lower
    `percent` needs more `chunk_errors`; longer chunks give smaller buckets and need more `chunks`.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 20
    chunk_length: int = 4
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_length or not 1 <= self.bits <= 16:
            raise ValueError(
                "A chunk must be longer than its allowed errors, and a value has 1 to 16 bits."
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees some chunk has at most `chunk_errors` mismatches."""
        return self.chunks * (self.chunk_errors + 1) - 1


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate (doc_id, text) rows, returning (doc_id, n_shingles, component_id, kept).

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. `component_id` is the smallest id in the connected component, and that document is the one kept.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id are dropped, and
    for duplicate ids the maximum text is used. Other columns are ignored. Empty input gives an empty result.
    """
    frames.limit_arrow_batch_size(docs)
    texts = frames.get_texts_by_id(docs)
    sketch_schema = "doc_id long, n_shingles long, bytes long, digest binary, signature array<short>"
    with storage.scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        sketches = storage.store(
            texts.mapInArrow(partial(_compute_signatures, similarity), sketch_schema),
            f"{scratch_dir}/sketches",
        )
        by_digest = sketches.where("n_shingles > 0").groupBy(
            "digest", "bytes", "signature"
        )
        distinct_docs = by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        distinct_docs = storage.store(distinct_docs, f"{scratch_dir}/distinct")
        components = _find_components(distinct_docs, texts, similarity, scratch_dir)

        representatives = distinct_docs.where("copies > 1").selectExpr(
            "digest", "doc_id AS first_copy"
        )
        nodes = lookup_join(sketches, representatives, ["digest"], spread_by="doc_id")
        nodes = nodes.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_copy, doc_id) AS node"
        )
        grouped = lookup_join(nodes, components, ["node"], spread_by="doc_id")
        grouped = grouped.selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, node) AS component_id"
        )
        return storage.store(grouped.withColumn("kept", expr("doc_id = component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group from `find_duplicate_groups`. Rows with a null id cannot be compared and are kept."""
    duplicate_ids = materialise_with_size(
        find_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    packed = frames.pack_columns(frames.deduplicate_by_id(docs), doc_id=col("doc_id"))
    return frames.unpack_columns(
        frames.join_on_unique_key(packed, duplicate_ids, "doc_id", "anti")
    )


def build_index_entries(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Expand each (doc_id, signature) row into one `bucket` per chunk and combination of masked positions."""
    chunk_length = similarity.chunk_length
    chunks = signatures.selectExpr(
        "doc_id", "signature", f"explode(sequence(0, {similarity.chunks - 1})) AS chunk"
    )
    buckets = [
        xxhash64(
            "chunk",
            lit(mask_id),
            *[expr(f"signature[chunk * {chunk_length} + {pos}]") for pos in positions],
        )
        for mask_id, positions in enumerate(
            combinations(range(chunk_length), chunk_length - similarity.chunk_errors)
        )
    ]
    return chunks.select(explode(array(*buckets)).alias("bucket"), "doc_id")


def _build_neighbourhoods(entries: DataFrame, scratch_dir: str) -> DataFrame:
    """Return (hood, doc_id) rows such that all documents sharing a bucket have a neighbourhood in common.

    Near-duplicates share most of their buckets, so each bucket is labelled with the smallest id that shares any
    bucket with its own smallest member. Buckets with the same label are merged and compared only once.
    """
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("least"), count("*").alias("size"))
        .where("size > 1")
    )
    collisions = lookup_join(
        entries,
        shared_buckets.drop("size"),
        ["bucket"],
        spread_by="doc_id",
        how="inner",
    )
    collisions = storage.store(
        collisions.select("least", "doc_id").distinct(), f"{scratch_dir}/met"
    )
    labels = (
        collisions.groupBy("doc_id")
        .agg(F.min("least").alias("hood"))
        .withColumnRenamed("doc_id", "least")
    )
    return (
        lookup_join(collisions, labels, ["least"], spread_by="doc_id")
        .select("hood", "doc_id")
        .distinct()
    )


def _find_components(
    distinct_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch_dir: str,
) -> SizedFrame:
    """Map each distinct text that has a match (`node`) to the `smallest` node in its connected component."""
    load_expr = f"least(greatest(bytes / {BLOCK_BYTES}, 1 / {MOST_TEXTS_PER_BLOCK}), 1 / {FEWEST_TEXTS_PER_BLOCK}) AS load"
    members = _build_neighbourhoods(
        build_index_entries(distinct_docs, similarity), scratch_dir
    )
    members = members.join(
        distinct_docs.selectExpr("doc_id", "signature", load_expr), "doc_id"
    )
    members = storage.store(members, f"{scratch_dir}/members")
    candidates = frames.join_on_unique_key(
        texts,
        materialise_with_size(members.select("doc_id").distinct()),
        "doc_id",
        "semi",
    )
    candidates = storage.store(candidates, f"{scratch_dir}/candidates")

    large_neighbourhoods = materialise_with_size(
        members.groupBy("hood")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .where("blocks > 1")
    )
    edges = storage.store(
        _find_verified_edges(
            _build_diagonal_tiles(members, large_neighbourhoods), candidates, similarity
        ),
        f"{scratch_dir}/links",
    )
    components = connected_components(edges)
    if large_neighbourhoods.count:
        multi_block_members = lookup_join(
            members, large_neighbourhoods, ["hood"], spread_by="doc_id", how="semi"
        )
        isolated_docs = _find_isolated_docs(
            candidates.join(multi_block_members, "doc_id", "semi"), similarity
        )
        tiles = _remaining_tiles(
            multi_block_members.join(isolated_docs, "doc_id", "anti"), components
        )
        extra_edges = storage.store(
            _find_verified_edges(tiles, candidates, similarity),
            f"{scratch_dir}/further-links",
        )
        if not extra_edges.isEmpty():
            components = connected_components(
                components.toDF("a", "b").union(extra_edges)
            )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return materialise_with_size(
        lookup_join(components, min_nodes, ["component"], spread_by="node").drop(
            "component"
        )
    )


def _build_diagonal_tiles(
    members: DataFrame, large_neighbourhoods: SizedFrame
) -> DataFrame:
    """Build tiles that compare each block of a neighbourhood with itself. Most neighbourhoods fit in one block."""
    primary_block, alternate_block = (
        expr(f"pmod(xxhash64(hood, doc_id, {salt}), coalesce(blocks, 1))")
        for salt in range(2)
    )
    overlap_block = when(
        pmod(xxhash64("doc_id"), lit(BLOCK_OVERLAP_STRIDE)) == 0, alternate_block
    ).otherwise(primary_block)
    assigned = lookup_join(members, large_neighbourhoods, ["hood"], spread_by="doc_id")
    assigned = assigned.withColumn(
        "block", explode(array_distinct(array(primary_block, overlap_block)))
    )
    return assigned.withColumns(
        {"left": col("block"), "right": col("block"), "component": col("doc_id")}
    )


def _find_isolated_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find documents with too many unshared shingles to reach the similarity threshold with any other in `texts`."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, windows in _shingle_batches(batches, similarity):
            shingle_sets = [
                np.unique(hashes)
                for hashes in np.split(
                    windows.hashes.view(np.int64), windows.bounds[1:-1]
                )
            ]
            sizes = [len(hashes) for hashes in shingle_sets]
            doc_columns = {
                "doc_id": np.repeat(batch["doc_id"].cast(pa.int64()), sizes),
                "size": np.repeat(sizes, sizes),
            }
            yield pa.record_batch(
                {"shingle": np.concatenate(shingle_sets), **doc_columns}
            )

    by_shingle = texts.mapInArrow(
        explode_shingles, "shingle long, doc_id long, size long"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = by_shingle.where("holders = 1").groupBy("doc_id", "size").count()
    return unshared_counts.where(
        f"100 * (size - count) < {similarity.percent} * size"
    ).select("doc_id")


def _remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a neighbourhood's largest component with the whole neighbourhood."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = storage.checkpointed(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    component_loads = labelled.groupBy("hood", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("hood").agg(
        expr("max_by(component, struct(load, component)) AS core"),
        expr("ceil(max(load)) AS core_blocks"),
        expr("ceil(sum(load) - max(load)) AS stray_blocks"),
    )
    assigned = lookup_join(
        labelled,
        layouts.where("stray_blocks > 0"),
        ["hood"],
        spread_by="doc_id",
        how="inner",
    ).selectExpr(
        "*",
        "if(component = core, stray_blocks + pmod(hash(doc_id), core_blocks), pmod(hash(doc_id), stray_blocks)) block",
        "explode(sequence(0, stray_blocks + if(component = core, 0, core_blocks) - 1)) AS other",
    )
    return assigned.withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return Jaccard-verified edges (a, b). A text is shuffled only to tiles where it is in a candidate pair."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_find_candidate_pairs(tile, similarity)))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, similarity)
        common_counts = _count_common_shingles(
            tile["text"].to_pylist(), similarity.shingle_words
        )
        intersection = common_counts[left, right]
        sizes = common_counts.diagonal()
        is_similar = 100 * intersection >= similarity.percent * (
            sizes[left] + sizes[right] - intersection
        )
        ids = tile["doc_id"].to_numpy()
        roots = ids[
            _find_component_roots(len(ids), left[is_similar], right[is_similar])
        ]
        return pa.table({"a": roots, "b": ids}).filter(roots != ids)

    tiles = tiles.select(*_TILE_COLUMNS)
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(filter_candidates, tiles.schema)
    with_texts = candidates.join(
        texts.selectExpr("doc_id", "CAST(text AS binary) AS text"), "doc_id"
    )
    return with_texts.groupBy(*_TILE_KEY).applyInArrow(
        verify_candidates, "a long, b long"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, list[str], Windows]]:
    alphabet = whitespace_delimited_alphabet()
    for batch in rebatch_by_bytes(batches):
        texts = batch["text"].to_pylist()
        words = Words.of(texts, alphabet)
        yield batch, texts, words.windows(
            np.minimum(words.counts, similarity.shingle_words)
        )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = splitmix64_finalise(
        np.arange(1, similarity.length + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    for batch, texts, shingles in _shingle_batches(batches, similarity):
        has_shingles = np.diff(shingles.bounds) > 0
        hashes, starts = (
            shingles.hashes.astype(np.uint32),
            shingles.bounds[:-1][has_shingles],
        )
        min_hashes = np.zeros((len(texts), similarity.length), np.uint32)
        min_hashes[has_shingles] = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        )
        signatures = (min_hashes & np.uint32((1 << similarity.bits) - 1)).astype(
            np.int16
        )
        encoded = [text.encode() for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_shingles": [
                    _count_distinct(shingles.hashes[start:end])
                    for start, end in pairwise(shingles.bounds)
                ],
                "bytes": [len(text) for text in encoded],
                "digest": [sha256(text).digest() for text in encoded],
                "signature": make_list_array(
                    signatures.ravel(), np.arange(len(texts) + 1) * similarity.length
                ),
            }
        )


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return len(sorted_values) - int(
        np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _find_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of (left block, right block) pairs that are within `max_distance` and not yet connected."""
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    distances = (signatures[left, None] != signatures[right]).sum(
        axis=2, dtype=np.int16
    )
    left_idx, right_idx = np.nonzero(
        (distances <= similarity.max_distance)
        & (components[left, None] != components[right])
    )
    return left[left_idx], right[right_idx]


def _count_common_shingles(texts: list[bytes], width: int) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the shingle sets. Words are dictionary-encoded, not hashed."""
    tokenized = [text.lower().split() for text in texts]
    padded = [words + [b""] * (width - len(words)) for words in tokenized]
    word_ids, vocabulary = pd.factorize(
        np.array([word for words in padded for word in words], dtype=object)
    )
    lengths = np.array([len(words) for words in padded])
    shingle_starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1], lengths - width + 1
    )
    shingles = word_ids[shingle_starts]
    for offset in range(1, width):
        shingles, _ = pd.factorize(
            shingles * len(vocabulary) + word_ids[shingle_starts + offset]
        )

    doc_idx = np.repeat(np.arange(len(texts)), lengths - width + 1)
    shingles, doc_idx = np.divmod(
        np.sort(pd.unique(shingles * len(texts) + doc_idx)), len(texts)
    )
    sizes = np.bincount(doc_idx)
    is_shared = np.bincount(shingles)[shingles] > 1
    (columns, shared_shingles), doc_idx = (
        pd.factorize(shingles[is_shared]),
        doc_idx[is_shared],
    )

    common_counts = np.zeros((len(texts), len(texts)), np.int64)
    for first_column in range(0, len(shared_shingles), SHINGLES_PER_MATMUL):
        start, end = columns.searchsorted(
            [first_column, first_column + SHINGLES_PER_MATMUL]
        )
        incidence = np.zeros(
            (len(texts), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[doc_idx[start:end], columns[start:end] - first_column] = 1
        common_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(common_counts, sizes)
    return common_counts


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given undirected edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        endpoint_roots = roots[src[roots_differ]], roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
