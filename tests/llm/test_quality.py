"""Tests for the byte-level quality classifier: gradients, chunking and accuracy on held-out labels."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_documents_df_with_ids,
)
from tests.samples import rows_of
from trade_lake.llm import jobs, quality
from trade_lake.llm.quality import CHUNK_BYTES, PADDING_ID, Network, TrainingConfig
from trade_lake.llm.tables import LABELS
from trade_lake.sources.tables import read_input

FAST_TRAINING_CONFIG = TrainingConfig(steps=60, max_rows=50)


def corrupt_text(text):
    """Add noise to the text to create a synthetic low-quality example."""
    return text.replace(" ", "### ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [TextGenerator(n).text(5 + 3 * n) for n in range(80)]
    docs = make_documents_df(
        spark,
        [text if n % 2 else corrupt_text(text) for n, text in enumerate(texts)]
        + [None],
    )
    return docs, make_labels_df(
        spark,
        [(n, n % 2) for n in range(81)]
        + [(1, 1), (2, 1), (3, None), (None, 1), (999, 0)],
    )


@pytest.fixture(scope="module")
def network(examples):
    return quality.fit(*examples, training=FAST_TRAINING_CONFIG)


def test_held_out_accuracy(spark, large_dir):
    scored_df = jobs.quality_scores(spark, large_dir).join(
        read_input(spark, large_dir, LABELS), "doc_id"
    )
    accuracy_df = (
        scored_df.where("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
    )
    [(_, true_negative_rate), (_, true_positive_rate)] = rows_of(accuracy_df)
    assert true_negative_rate > 0.95 and true_positive_rate > 0.995


def test_fit_releases_training_data_memory(examples, monkeypatch):
    pool = pa.default_memory_pool()
    bytes_at_release = []
    spy_pool = SimpleNamespace(
        release_unused=lambda: bytes_at_release.append(pool.bytes_allocated())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: spy_pool)
    baseline_bytes = pool.bytes_allocated()
    quality.fit(*examples, training=FAST_TRAINING_CONFIG)
    assert bytes_at_release and bytes_at_release[-1] <= baseline_bytes


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Network(
        *[
            param + rng.normal(0, 0.1, param.shape)
            for param in quality.init_network(rng)
        ]
    )
    chunks = rng.integers(0, 256, (6, CHUNK_BYTES))
    labels = np.array([0, 1, 1])

    def compute_loss(net):
        logits = (
            (
                net.features(net.responses(chunks).max(axis=0)) @ net.output
                + net.output_bias
            )
            .reshape(3, 2)
            .mean(1)
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        quality.compute_gradients(weights, chunks, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-8, gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_every_byte_window_is_fully_contained_in_a_chunk():
    texts = [
        TextGenerator(length).randbytes(length)
        for length in (0, 1, 255, 256, 257, 496, 497, 5000)
    ]
    chunks, offsets = quality.chunk_texts(texts)
    for text, text_chunks in zip(texts, np.split(chunks, offsets[1:-1])):
        unpadded_chunks = [
            bytes(chunk[chunk != PADDING_ID].tolist()) for chunk in text_chunks
        ]
        assert all(chunk_bytes in text for chunk_bytes in unpadded_chunks)
        assert all(
            any(
                text[start : start + 16] in chunk_bytes
                for chunk_bytes in unpadded_chunks
            )
            for start in range(len(text))
        )


def test_fit_is_independent_of_partitioning(examples, network):
    retrained = quality.fit(
        *[df.repartition(5) for df in examples], training=FAST_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, retrained, network))


def test_scores_full_text_and_handles_edge_case_rows(spark, network):
    clean_text = TextGenerator(100).text(3000)
    rows = [
        (None, clean_text),
        (1, clean_text + corrupt_text(clean_text) * 40),
        (2, None),
        (3, ""),
        (4, clean_text * 40),
        (4, clean_text * 40),
    ]
    docs = make_documents_df_with_ids(spark, rows).withColumn("score", lit("mine"))
    scores = [
        score for _, score in rows_of(quality.score(docs, network), "doc_id", "score")
    ]
    assert (
        min(scores[0], scores[4]) > 0.9
        and scores[1] < 0.1
        and 0 <= scores[2] == scores[3] <= 1
    )
    filtered_rows = rows_of(
        quality.filter_by_quality(docs.where("text <> ''"), network), "doc_id", "score"
    )
    assert filtered_rows == [(None, "mine"), (4, "mine"), (4, "mine")]


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, expected):
    docs = make_documents_df(spark, ["one", "two"])
    assert (
        rows_of(
            quality.score(docs, quality.fit(docs, make_labels_df(spark, marks))),
            "score",
        )
        == [(expected,)] * 2
    )


def test_handles_empty_input(spark, examples):
    docs = make_documents_df(spark, [])
    assert quality.score(docs, quality.fit(docs, examples[1])).collect() == []
