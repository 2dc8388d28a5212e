"""Predict an item's product section from the words in its description.

The model is a table mapping each word to a section and a vote weight. Training takes two aggregations
and scoring is a lookup join, so neither the vocabulary nor the sections need to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    min_by,
    negative,
    regexp_extract_all,
    struct,
)

from trade_lake.functions.dates import is_official_date_in
from trade_lake.functions.text import ascii_lower
from trade_lake.learning.training import TRAINING_MONTHS
from trade_lake.operators.joins import lookup_join
from trade_lake.operators.picking import first_per_key
from trade_lake.sources.trade import Lines
from trade_lake.storage import checkpointed

# Scale votes to integers so that totals don't depend on summation order.
VOTE_SCALE = 1000


def _extract_distinct_words(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(ascii_lower(col(text_col)), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
    )


def _most_frequent_first() -> Column:
    return struct(negative("count"), "section")


def compute_word_votes(labelled_df: DataFrame) -> DataFrame:
    """Compute the most frequent `section` and the `vote` weight for each `word` in (text, section) rows.

    The weight is the smoothed odds that a text containing the word belongs to that section. Words common to
    all sections get almost no weight, while a frequent word specific to one section dominates the prediction.
    """
    counts_df = (
        labelled_df.select(
            explode(_extract_distinct_words("text")).alias("word"), "section"
        )
        .groupBy("word", "section")
        .count()
    )
    top_sections_df = first_per_key(
        counts_df,
        ["word"],
        _most_frequent_first(),
        ["section", "count"],
        seen=F.sum("count"),
    )
    return top_sections_df.select(
        "word",
        "section",
        ceil(expr("count / (seen - count + 2)") * VOTE_SCALE).alias("vote"),
    )


def predict_sections(
    trade: Lines, year: int, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the declared and predicted sections for each item with a description after the training period.

    Descriptions with no known words fall back to the most frequent section.
    """
    described_df = trade.items(
        "line_id", "oficializacion", "full_description", "rubro", year=year
    ).dropna()
    items_df = checkpointed(
        described_df.withColumnsRenamed(
            {"full_description": "text", "rubro": "declared_rubro"}
        )
    )
    is_train = is_official_date_in(year, 1, training_months)
    train_df = items_df.where(is_train).selectExpr("text", "declared_rubro AS section")
    fallback_section = (
        train_df.groupBy("section")
        .count()
        .agg(min_by("section", _most_frequent_first()))
        .scalar()
    )

    item_cols = ["line_id", "declared_rubro"]
    test_words_df = items_df.where(~is_train).select(
        *item_cols, explode_outer(_extract_distinct_words("text")).alias("word")
    )
    return (
        lookup_join(
            test_words_df, compute_word_votes(train_df), ["word"], spread_by="line_id"
        )
        .groupBy(*item_cols, "section")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(*item_cols)
        .agg(max_by("section", struct("votes", "section")).alias("section"))
        .select(
            *item_cols, coalesce("section", fallback_section).alias("predicted_rubro")
        )
    )
