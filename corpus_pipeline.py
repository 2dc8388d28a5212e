"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels and the benchmark. All stages except the last preserve their input columns. Edge cases are
handled as documented by the operators in `trade_lake.llm`, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from trade_lake import storage
from trade_lake.llm import (
    decontamination,
    encoding,
    frames,
    jobs,
    near_duplicates,
    passages,
    quality,
)
from trade_lake.llm.byte_pairs import Vocabulary
from trade_lake.llm.tables import BENCHMARK, DOCUMENTS
from trade_lake.session import build_session
from trade_lake.sources.tables import read_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is treated as an empty string."""
    return quality.filter_by_quality(docs, jobs.train_quality_classifier(docs, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id. Documents with no words are kept."""
    with storage.short_lived_shuffles(spark):
        return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars`. Drop documents this leaves empty."""
    packed_df = frames.pack_columns(
        docs, doc_id=col("doc_id"), text=col("text"), n_chars=col("n_chars")
    )
    deduped_df = passages.cut_passages(packed_df, passages.find_passages(docs)).where(
        "removed_words = 0 OR text <> ''"
    )
    return frames.unpack_columns(
        deduped_df,
        text=col("text"),
        n_chars=expr("if(removed_words = 0, n_chars, length(text))"),
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.drop_contaminated(docs, read_input(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` using the vocabulary in TOKENIZER_DIR. Null text yields no tokens."""
    return encoding.encode(docs, Vocabulary.load()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, writing each stage's output as Parquet for the next to read.

    Outputs are written to `work_dir`, which defaults to a new shared scratch directory. Pass the
    `work_dir` of an interrupted run to resume it, skipping completed stages.
    """
    work_dir = work_dir or storage.new_scratch_path(spark, "corpus")
    journal = storage.Journal(spark, f"{work_dir}/journal")
    stage_tables = {entry["stage"]: entry["table"] for entry in journal.entries()}
    docs = read_input(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        if name not in stage_tables:
            stage_tables[name] = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{work_dir}/{stage_tables[name]}", compression="zstd"
            )
            journal.append(stage=name, table=stage_tables[name])
        docs = spark.read.parquet(f"{work_dir}/{stage_tables[name]}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the documents, labels and benchmark",
    )
    parser.add_argument(
        "--work-dir",
        required=True,
        help="where the stages' results go; give it again to resume",
    )
    options = parser.parse_args()
    encoded = run(build_session(), options.data_dir, options.work_dir)
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
