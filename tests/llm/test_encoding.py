"""Tests for encoding and decoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import os
import struct
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_documents_df_with_ids,
    read_texts_by_id,
)
from tests.samples import rows_of
from trade_lake.llm import jobs
from trade_lake.llm.byte_pairs import DEFAULT_VOCABULARY, Vocabulary
from trade_lake.llm.encoding import merge_leaf_tokens, decode, encode, split_into_leaves

FRAGMENTS = [
    *" \n\t\xa0\x1c\x85\0'!=aé0中😀",
    "'s",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "\r\n",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])
)
EDGE_CASE_TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=150).map(
    lambda parts: "".join(part * repeats for part, repeats in parts)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_TEXTS, st.sampled_from([40, 300, 10**6]))
def test_merged_leaf_tokens_match_full_text_encoding(
    vocabulary, library, text, leaf_bytes
):
    leaves = [
        leaf.values.to_numpy()
        for leaf in vocabulary.encode(split_into_leaves(text, leaf_bytes))
    ]
    assert (
        merge_leaf_tokens(leaves, vocabulary).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_sample_documents_match_reference_tokenizer(spark, medium_dir, library):
    expected = []
    for doc_id, text in sorted(read_texts_by_id(medium_dir).items()):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[sha256(payload).hexdigest() for payload in payloads])
        )
    assert rows_of(jobs.token_digests(spark, medium_dir)) == expected


def test_round_trips_long_unbroken_texts_and_edge_case_rows(spark, vocabulary, library):
    long_text = TextGenerator(1).text(40_000)
    rows = [
        (None, None),
        (None, long_text),
        (None, long_text),
        (1, ""),
        (1, "a" * 30_001),
    ]
    rows += [(2, long_text[:50_000].replace(" ", ""))]
    rows += [(3, "😀中" * 3000), (4, "<|endoftext|>" * 999), (5, "twice"), (5, "twice")]
    docs = make_documents_df_with_ids(spark, rows).withColumns(
        {"token_ids": lit("old"), "leaf": lit(1)}
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert (
        rows_of(decode(encode(docs, vocabulary, leaf_bytes=2000), vocabulary))
        == expected
    )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, vocabulary, library):
    id_sequences = [[47249], [47249, 64], [222, 222], [50256, 60_000, 65], []]
    tokens_df = spark.createDataFrame(
        enumerate([*id_sequences, None, [None, -1, 64]]), "n int, token_ids array<int>"
    )
    expected = [*library.decode_batch(id_sequences, skip_special_tokens=False), "", "a"]
    assert rows_of(decode(tokens_df, vocabulary), "n", "text") == list(
        enumerate(expected)
    )


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
