"""Byte-level BPE tokenization for DataFrames, using a tree merge for long texts.

A long text is recursively split in half at character positions, ignoring word boundaries. The leaves are
shuffled across executors and encoded in parallel. Their token ids are then merged pairwise up the tree, with
`Vocabulary.join` re-encoding each boundary, so the result is identical to encoding the text in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
)

from trade_lake.llm import frames
from trade_lake.llm.arrays import rebatch_by_bytes
from trade_lake.llm.byte_pairs import Vocabulary

LEAF_BYTES = 1 << 15

# Larger batches have a higher share of duplicate pre-tokens, which are encoded only once.
ENCODE_BATCH_BYTES = 1 << 21
DECODE_BATCH_SIZE = 256


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: str = "doc_id",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Return each row's `key` and the `token_ids` of its full `text`. Only texts over `leaf_bytes` are shuffled.

    Null text encodes to an empty list. Each input row produces one output row, even if its key is null or duplicated.
    Other columns are dropped. The vocabulary is sent to every task; its size is independent of the data.
    """

    def encode_texts(df: DataFrame) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
                ids = vocabulary.encode(batch["text"].to_pylist())
                yield batch.drop_columns("text").append_column("token_ids", ids)

        return df.mapInArrow(
            encode_batches, f"{df.drop('text').schema.toDDL()}, token_ids array<int>"
        )

    @arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text.as_py(), leaf_bytes) for text in texts],
            pa.list_(pa.string()),
        )

    @arrow_udf("array<int>")
    def merge_leaves(trees: pa.Array) -> pa.Array:
        ids = [
            merge_leaf_tokens([leaf.values.to_numpy() for leaf in tree], vocabulary)
            for tree in trees
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    frames.limit_arrow_batch_size(docs_df)
    texts_df = docs_df.select(
        col(key).alias("key"), frames.sanitise_text().alias("text")
    )
    is_long = octet_length("text") > leaf_bytes
    long_texts_df = texts_df.where(is_long).withColumns(
        {"digest": sha2("text", 256), "leaves": split_texts("text")}
    )
    leaves_df = long_texts_df.selectExpr(
        "key", "digest", "posexplode(leaves) AS (leaf, text)"
    )
    # This shuffle distributes the leaves across executors and deduplicates identical rows before encoding.
    leaves_df = leaves_df.groupBy(*leaves_df.columns).agg(count("*").alias("copies"))
    ordered_token_ids = sort_array(collect_list(struct("leaf", "token_ids")))[
        "token_ids"
    ]
    trees_df = (
        encode_texts(leaves_df)
        .groupBy("key", "digest", "copies")
        .agg(ordered_token_ids.alias("leaves"))
    )
    merged_df = trees_df.select(
        "key", "copies", merge_leaves("leaves").alias("token_ids")
    )
    exploded_df = merged_df.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    return (
        encode_texts(texts_df.where(~is_long))
        .unionByName(exploded_df)
        .withColumnRenamed("key", key)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into the `text` column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        batches = (
            ids.slice(start, DECODE_BATCH_SIZE)
            for start in range(0, len(ids) or 1, DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [pa.array(vocabulary.decode(batch), pa.string()) for batch in batches]
        )

    frames.limit_arrow_batch_size(df)
    return df.withColumn("text", decode_ids("token_ids"))


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve `text` into ordered leaves, each at most `leaf_bytes` bytes or a single character."""
    if len(text) < 2 or len(text) <= leaf_bytes and len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def merge_leaf_tokens(
    leaves: Sequence[np.ndarray], vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the leaves' token ids pairwise into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return vocabulary.join(
        merge_leaf_tokens(leaves[:middle], vocabulary),
        merge_leaf_tokens(leaves[middle:], vocabulary),
    )
