"""Text helpers for the tests. All generated words, names and questions are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class TextGenerator(Random):
    """Generates random text from a vocabulary large enough to avoid accidental n-gram overlap between texts."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices("abcdefghijklmnopqrstuvwxyzéñ", k=self.randint(4, 8)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy of `words` with `num_edits` random single-word substitutions, insertions or deletions."""
        edited_words = list(words)
        for _ in range(num_edits):
            position = self.randrange(len(edited_words))
            num_removed, num_added = self.choice([(1, 1), (0, 1), (1, 0)])
            edited_words[position : position + num_removed] = self.words(num_added)
        return edited_words


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def read_texts_by_id(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Read a table's texts from `data_dir`, keyed by the id in its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def make_ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
