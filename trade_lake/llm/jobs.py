"""Jobs that run each corpus operator on a full table from a data directory."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from trade_lake import storage
from trade_lake.llm import (
    decontamination,
    encoding,
    frames,
    html_text,
    near_duplicates,
    neighbours,
    passages,
    quality,
    sharding,
    url_filter,
)
from trade_lake.llm.byte_pairs import Vocabulary
from trade_lake.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from trade_lake.operators.joins import materialise_with_size
from trade_lake.sources.tables import input_path, read_input

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NUM_SHARDS = 40
QUERY_STRIDE = 20


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicates.find_duplicate_groups(read_input(spark, data_dir, DOCUMENTS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the URL rules. Pages that match no rule are allowed."""
    pages = read_input(spark, data_dir, PAGES).select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.make_rules_df(spark, URL_RULES)
    ).drop("url")


def shuffled_shards(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards and return each one's location, read back from the written files.

    `size` is the text length in bytes plus 16 bytes of framing. Shards are balanced by row count, as recorded
    in `law`. `grown_shard` is always null because adding a shard would reassign most rows.
    """
    shard_dir = shard_dir or storage.new_scratch_path(spark, "shards")
    return sharding.write_shards(
        read_input(spark, data_dir, DOCUMENTS), shard_dir, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(CAST(coalesce(text, '') AS binary)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1")


def train_quality_classifier(docs: DataFrame, data_dir: str) -> quality.Network:
    """Train the classifier on the quality labels in `data_dir`, excluding the holdout set."""
    return quality.fit(
        docs, read_input(docs.sparkSession, data_dir, LABELS).where(~held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    scored = quality.score(docs, train_quality_classifier(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the remaining `text`, `removed_words` and `passages`.

    `shares_passage` is also true for the source document, which keeps its text. Passages repeated within a
    single document are removed and listed too, but do not set `shares_passage`.
    """
    docs = read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    matches = passages.find_passages(docs)
    passage_expr = "struct(start, end, source_id, source_start, source_end, edits)"
    unpivot_expr = (
        f"stack(2, doc_id, {passage_expr}, source_id, NULL) AS (doc_id, passage)"
    )
    by_doc = matches.selectExpr("doc_id <> source_id AS shared", unpivot_expr).groupBy(
        "doc_id"
    )
    sorted_passages = sort_array(collect_list("passage"))
    summary = materialise_with_size(
        by_doc.agg(sorted_passages.alias("passages"), F.max("shared").alias("shared"))
    )
    return frames.join_on_unique_key(
        passages.cut_passages(docs, matches), summary, "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("shared", lit(False)).alias("shares_passage"),
        "removed_words",
        coalesce("passages", array()).alias("passages"),
        "text",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and SHA-256 digests of the ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            pa.string(),
        )

    vocabulary = Vocabulary.load(tokenizer_path)
    encoded = encoding.encode(read_input(spark, data_dir, DOCUMENTS), vocabulary)
    return encoding.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values, and locate the match."""
    docs = read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return decontamination.flag_leaks(
        docs, read_input(spark, data_dir, BENCHMARK)
    ).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(input_path(data_dir, EMBEDDINGS))
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.where(col("vec_id") % QUERY_STRIDE == 0),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in characters."""
    extracted = html_text.extract_main_text(read_input(spark, data_dir, PAGES))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


JOBS = (
    page_texts,
    url_verdicts,
    quality_scores,
    near_duplicate_groups,
    repeated_passages,
    benchmark_leaks,
    token_digests,
    shuffled_shards,
    nearest_neighbours,
)
