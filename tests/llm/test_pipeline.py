"""Tests for the corpus pipeline: per-stage filtering, edge-case rows, and resuming after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import TextGenerator, make_ngrams, read_texts_by_id
from tests.samples import rows_of
from trade_lake import storage
from trade_lake.llm.byte_pairs import Vocabulary
from trade_lake.llm.encoding import decode
from trade_lake.llm.tables import DOCUMENTS, LABELS
from trade_lake.sources.tables import read_input


def test_interrupted_run_resumes_and_produces_clean_text(
    spark, small_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise OSError("lost the cluster")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, failing_stage) for name, _ in stages[:2]], *stages[2:]],
    )
    encoded_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))

    input_texts = read_texts_by_id(small_dir)
    output_texts = dict(
        rows_of(decode(encoded_df, Vocabulary.load()), "doc_id", "text")
    )
    low_quality_ids = {
        row.doc_id
        for row in read_input(spark, small_dir, LABELS).where("quality = 0").collect()
    }
    ngrams = [
        ngram
        for text in output_texts.values()
        for ngram in set(make_ngrams(text.split(), 50))
    ]
    assert len(low_quality_ids & output_texts.keys()) <= 1 and len(ngrams) == len(
        set(ngrams)
    )
    assert not any(
        item in text
        for item in read_texts_by_id(small_dir, "benchmark").values()
        for text in output_texts.values()
    )
    assert sum(
        input_texts[doc_id] == text for doc_id, text in output_texts.items()
    ) > 0.6 * len(input_texts)


@pytest.fixture
def odd_docs(spark, small_dir):
    generator = TextGenerator(1)
    text = generator.text(300)
    benchmark_text = read_texts_by_id(small_dir, "benchmark")[0]
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, f"own {text[:600]}"),
    ]
    rows += [
        (6, " ".join(text.split()[200:])),
        (7, f"before {benchmark_text} after"),
        (8, generator.text(100_000)),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS.ddl
    )
    return docs.withColumns(
        dict.fromkeys(
            ("score", "kept", "removed_words", "leaks", "_row", "key"), lit("mine")
        )
    )


def test_each_stage_handles_edge_case_rows(spark, small_dir, odd_docs):
    assert (
        corpus_pipeline.keep_good(spark, odd_docs, small_dir)
        .exceptAll(odd_docs)
        .isEmpty()
    )
    docs, ids_per_stage = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = storage.store(stage(spark, docs, small_dir))
        assert docs.dtypes == odd_docs.dtypes
        ids_per_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert ids_per_stage == [
        [None, 1, 2, 3, 5, 6, 7, 8],
        [None, 1, 2, 3, 5, 7, 8],
        [None, 1, 2, 3, 5, 8],
    ]
    assert rows_of(docs.where("n_chars = length(text) AND n_chars < 15"), "doc_id") == [
        (5,)
    ]
    assert rows_of(
        corpus_pipeline.tokenize(spark, docs, small_dir).where("n_tokens = 0")
    ) == [(1, [], 0), (2, [], 0)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, small_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS.ddl), small_dir).collect()
        == []
    )
