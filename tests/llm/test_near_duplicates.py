"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as the reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_documents_df_with_ids,
    make_ngrams,
    read_texts_by_id,
)
from tests.samples import rows_of
from tests.settings import CLUSTER_LIKE_CONF, session_settings
from trade_lake.llm import jobs, near_duplicates
from trade_lake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    build_index_entries,
)


def brute_force_duplicate_groups(texts):
    shingles_by_id = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingles_by_id[doc_id] = (
            set(make_ngrams(words, min(len(words), 5))) if words else set()
        )
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and groups[left_id] is not groups[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingles_by_id.items()
    ]


def test_sample_documents_match_brute_force(spark, medium_dir):
    assert rows_of(
        jobs.near_duplicate_groups(spark, medium_dir)
    ) == brute_force_duplicate_groups(read_texts_by_id(medium_dir))


def test_handles_threshold_boundary_and_extreme_text_lengths(spark):
    generator = TextGenerator(1)
    base_words = generator.words(104)
    long_doc_words = generator.words(200_000)
    texts = [
        *(" ".join(base_words), " ".join(base_words[:79]), " ".join(base_words[26:])),
        *(None, "", " \t\n", None),
        *(
            "Uno dos",
            "uNO\v\fDOS ",
            "uno\xa0dos",
            "uno dos tres",
            "É",
            "é",
            "\0",
            "\0\0",
        ),
        *("la " * 5, "LA " * 900, "la " * 4),
        *(" ".join(long_doc_words), " ".join(generator.edited(long_doc_words, 2000))),
    ]
    actual = rows_of(find_duplicate_groups(make_documents_df(spark, texts)))
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert [
        (doc_id, group_id) for doc_id, _, group_id, is_kept in actual if not is_kept
    ] == [(1, 0), (8, 7), (16, 15), (19, 18)]


def test_finds_all_duplicates_in_groups_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_TEXTS_PER_BLOCK", 16)
    generator = TextGenerator(2)
    sparse_base = generator.words(120)
    dense_base = generator.words(120)
    edit_chain = [generator.words(120)]
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    variants = [
        sparse_base,
        *[generator.edited(sparse_base, generator.randint(1, 6)) for _ in range(200)],
        *edit_chain,
    ]
    texts = [
        " ".join(words)
        for words in variants
        + [generator.edited(dense_base, 1) for _ in range(150)]
        + [dense_base] * 200
    ]
    generator.shuffle(texts)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert rows_of(
            find_duplicate_groups(make_documents_df(spark, texts))
        ) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_shared_boilerplate_does_not_trigger_blockwise_comparison(spark, monkeypatch):
    tiles = []
    make_tiles = near_duplicates._remaining_tiles

    def record_tiles(members, components):
        tiles.extend(make_tiles(members, components).collect())
        return make_tiles(members, components)

    monkeypatch.setattr(near_duplicates, "MOST_TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", record_tiles)
    generator = TextGenerator(4)
    boilerplate = generator.text(100)
    texts = [
        f"{boilerplate} {generator.text(num_unique_words)}"
        for num_unique_words in [60] * 300 + [10, 10, 30]
    ]
    assert rows_of(
        find_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert {tile.doc_id for tile in tiles} == {300, 301, 302}


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(chunks=3, chunk_length=6, chunk_errors=2, bits=8),
    ],
)
def test_signatures_within_max_distance_always_share_a_bucket(spark, similarity):
    rng = np.random.default_rng(3)
    original = rng.integers(0, 100, similarity.length)
    # Worst case: all chunks but one exceed the per-chunk error limit by one.
    over_limit_mask = np.arange(similarity.chunk_length) <= similarity.chunk_errors
    signatures = [original]
    for _ in range(200):
        errors = np.concatenate(
            [rng.permutation(over_limit_mask) for _ in range(similarity.chunks)]
        )
        errors[rng.choice(np.flatnonzero(errors))] = False
        assert errors.sum() == similarity.max_distance
        signatures.append(original + errors)
    signatures.append(original + np.tile(over_limit_mask, similarity.chunks))
    signatures_df = spark.createDataFrame(
        enumerate(np.array(signatures).tolist()), "doc_id long, signature array<short>"
    )
    entries = rows_of(build_index_entries(signatures_df, similarity))
    original_buckets = {bucket for bucket, doc_id in entries if doc_id == 0}
    assert {doc_id for bucket, doc_id in entries if bucket in original_buckets} == set(
        range(201)
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "c d"),
        (1, "c d"),
        (2, "C D"),
        (3, "a b"),
        (3, "e f"),
        (4, None),
    ]
    docs = make_documents_df_with_ids(spark, rows).withColumns(
        {"kept": lit("mine"), "_row": lit(1), "a.b": lit(2)}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df) == [
        (*row, "mine", 1, 2) for row in [*rows[:3], *rows[6:]]
    ]


def test_handles_empty_input(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []
