"""Tests for detecting benchmark leaks, verbatim and with substituted values. The questions are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    make_documents_df_with_ids,
    make_ngrams,
    read_texts_by_id,
)
from tests.samples import rows_of
from trade_lake.llm import decontamination, jobs
from trade_lake.llm.decontamination import drop_contaminated, flag_leaks

WORD_PROBLEM = "Tom walks 3 miles with Ann and rests for 20 minutes, so how far does Tom walk in 3 days?"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    (2, "Which gas makes the bread dough rise?"),
    (3, "Too short to tell."),
    (4, None),
    (5, WORD_PROBLEM),
    (None, "An item may come without any number of its own."),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_sample_documents_match_brute_force_ngram_search(spark, medium_dir):
    def extract_ngrams(text):
        return set(make_ngrams(re.findall(r"[^\W_]+", text.lower()), 10))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_texts_by_id(medium_dir, "benchmark").values())
    )
    expected = sorted(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_texts_by_id(medium_dir).items()
    )
    assert (
        rows_of(jobs.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)


def test_flags_substituted_values_only_when_consistent(spark, any_size):
    template = "{} walks {} with {} and rests for {}, so how far does {} walk in {}"
    expected_leaks = {
        WORD_PROBLEM[:-1].upper().replace(" ", "\n- "): (1, True),
        "which GAS makes the “bread dough” rise": (2, True),
        "an item may come without any number of its own": (None, True),
        template.format(
            "Mary Lou", "1,250.5 km", "Émile", "two hours", "Mary Lou", "1,250.5 weeks"
        ): (1, False),
        template.format("Max", "4 m", "Eva", "4 seconds", "Max", "4 years"): (1, False),
    }
    clean_texts = [
        template.format("Max", "4 km", "Eva", "5 hours", "Bob", "4 weeks"),
        template.format("Max", "4 km", "Max", "5 hours", "Max", "4 weeks"),
        template.format("Max", "4 km", "Eva", "5 hours", "Max", "9 weeks"),
        template.format("nobody", "very far", "dogs", "a while", "anyone", "the rain"),
        "Too short to tell.",
        "which gas makes the bread dough",
    ]
    padding = TextGenerator(1).text(100_000)
    texts = [
        f"{padding[: 50 * 10**n]}: {text}? yes" for n, text in enumerate(expected_leaks)
    ] + clean_texts
    actual = rows_of(
        flag_leaks(make_documents_df(spark, texts), make_benchmark_df(spark))
    )
    matched_spans = [
        [(text[leak.start : leak.end], leak[2:]) for leak in doc_leaks]
        for _, text, _, doc_leaks in actual
    ]
    assert matched_spans == [[leak] for leak in expected_leaks.items()] + [[]] * len(
        clean_texts
    )


def test_item_with_mostly_placeholders_requires_full_match(spark):
    items = [
        (1, "What is 12 times 7 plus 5?"),
        (2, "What is the mean of 1, 2, 3, 4, 5 when each counts the same?"),
        (3, "What is the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9?"),
    ]
    cases = {
        "What is 9 times 3 plus 8?": [1],
        "What is 9 times 3 minus 8?": [],
        "What is the mean of 9, 8, 7, 6, 5, 4, 3, 2, 0?": [3],
        "What is the mean of 9, 8, 7, 6, 5, 4, 3?": [],
    }
    actual = rows_of(
        flag_leaks(make_documents_df(spark, cases), make_benchmark_df(spark, items))
    )
    assert [[leak.item_id for leak in leaks] for *_, leaks in actual] == list(
        cases.values()
    )


def test_reports_skipped_short_items(spark, caplog):
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS, (6, "Calculate 1 + 2 + 3 + 4 + 5")]
    )
    short_items_df = decontamination.find_short_items(benchmark_df)
    assert rows_of(short_items_df, "item_id", "sought_verbatim") == [
        (3, False),
        (4, False),
        (6, True),
    ]
    flag_leaks(make_documents_df(spark, []), benchmark_df)
    assert (
        "3 benchmark items are not sought with other values, 2 of them not at all"
        in caplog.text
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_FILTER_WORDS", 1)
    docs = make_documents_df(spark, [TextGenerator(2).text(3000), WORD_PROBLEM])
    assert rows_of(
        flag_leaks(docs, make_benchmark_df(spark)), "doc_id", "contaminated"
    ) == [(0, False), (1, True)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    clean_rows = [(None, "fine"), (1, "fine"), (1, "fine"), (2, None), (3, "")]
    docs = make_documents_df_with_ids(
        spark,
        [
            *clean_rows,
            (None, WORD_PROBLEM),
            (1, WORD_PROBLEM),
            (4, WORD_PROBLEM),
            (4, WORD_PROBLEM),
        ],
    )
    docs = docs.withColumns({"contaminated": lit("mine"), "version": lit(7)})
    assert rows_of(drop_contaminated(docs, make_benchmark_df(spark))) == [
        (*row, "mine", 7) for row in clean_rows
    ]


def test_handles_empty_input(spark):
    assert (
        flag_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert rows_of(
        flag_leaks(
            make_documents_df(spark, [WORD_PROBLEM]), make_benchmark_df(spark, [])
        )
    ) == [(0, WORD_PROBLEM, False, [])]
