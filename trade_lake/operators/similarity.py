"""Find strings at edit distance 1, without approximation or pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    substr,
    when,
)

_DIGEST_LENGTH = 64


def text_id(text: Column) -> Column:
    """Return a bounded-length id for a string: the string itself if short, otherwise its SHA-256 digest."""
    return when(length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def find_one_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges (a, b) between `text_id`s that connect all strings at edit distance 1.

    Each string is indexed by itself and by each of its single-character deletion variants. Strings with
    the same variant at the same position differ by a substitution; a string that equals the variant
    differs from all the others by a deletion. Each string is linked to one representative of its
    group, which gives the same connected components as linking every pair.

    The strings must be distinct, so a variant matches at most one string per position and character.
    """
    text, position = col(column), col("place")
    positions_df = df.select(text, text_id(text).alias("a")).select(
        "*", explode(sequence(lit(0), length(text))).alias("place")
    )
    deletion_variant = concat(left(text, position - 1), substr(text, position + 1))
    variants_df = positions_df.select(
        "a", "place", text_id(deletion_variant).alias("remainder")
    )

    deletion_match = F.min(when(position == 0, col("a"))).over(
        Window.partitionBy("remainder")
    )
    substitution_match = F.min("a").over(Window.partitionBy("remainder", "place"))
    edges_df = variants_df.withColumn("shorter", deletion_match).select(
        "a", coalesce("shorter", substitution_match).alias("b")
    )
    return edges_df.where("a <> b")
