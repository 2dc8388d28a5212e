"""Allow or block URLs by host and path rules, using a join that scales to rule lists of any size.

Each URL is expanded into candidate expressions: every host suffix combined with every path prefix.
These are equi-joined to the rules on a prefix of their SHA-256 hash. Matches are then verified against
the full digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
)

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def make_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of (verdict, host, path). Read longer lists from files instead."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(rules_array).alias("rule"))
    return df.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    key: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path runs from the host to `?` or `#`.
    A rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule wins; ties go to block rules, then to the rule with the longer host.

    If no rule matches, `rule` is null and the verdict is `default`. This includes null URLs and URLs without
    `://`, whose host and path are empty. Rules without a host or a valid verdict are ignored, and rules without
    a path match all paths. All rows are returned, including duplicates, and existing columns with any of the
    four names are overwritten. `key` is only used to distribute the rows of heavily skewed URLs across tasks.
    """
    host, path = (
        regexp_extract(frames.sanitise_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    packed = frames.pack_columns(
        pages, key=col(key), host=_lower_ascii(host), path=path
    )
    rules = storage.checkpointed(_normalise_rules(rules))

    rules_by_prefix = _hash_expressions(rules, prefix_bytes).groupBy("prefix")
    rules_by_prefix = rules_by_prefix.agg(
        collect_set(struct("digest", "precedence")).alias("rules")
    )
    expressions = _hash_expressions(
        _expand_url_expressions(packed.select("host", "path"), rules), prefix_bytes
    )
    candidates = lookup_join(
        expressions,
        rules_by_prefix,
        ["prefix"],
        spread_by=struct("host", "path"),
        how="inner",
    )
    matches = candidates.withColumn("rule", explode("rules")).where(
        "rule.digest = digest"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max("rule.precedence").alias("winner")
    )

    verdicts = best_matches.select("host", "path", "winner.rule", "winner.verdict")
    joined = lookup_join(packed, verdicts, ["host", "path"], spread_by="key")
    verdict = coalesce("verdict", lit(default))
    return frames.unpack_columns(
        joined, host=col("host"), path=col("path"), rule=col("rule"), verdict=verdict
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules as (suffix, start, precedence). The highest precedence wins."""
    valid_rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    parts = valid_rules.select(
        "verdict",
        _lower_ascii("host").alias("suffix"),
        frames.sanitise_text("path").alias("start"),
    )
    rule = concat("suffix", "start")
    precedence = struct(
        F.length(rule),
        col("verdict") == BLOCK,
        F.length("suffix"),
        rule.alias("rule"),
        "verdict",
    )
    return parts.select("suffix", "start", precedence.alias("precedence"))


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each (host, path) into every host `suffix` and path prefix (`start`) whose length occurs in a rule.

    The number of distinct lengths is bounded by the length of the longest rule, regardless of URL length.
    """
    label_counts, dir_lengths, non_dir_lengths = (
        lit(sorted(lengths)).cast("array<int>")
        for lengths in rules.selectExpr(
            "collect_set(size(split(suffix, '[.]')))",
            "collect_set(length(start)) FILTER (WHERE endswith(start, '/'))",
            "collect_set(length(start)) FILTER (WHERE NOT endswith(start, '/'))",
        ).first()
    )
    host, path = col("host"), col("path")
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    lengths = array_union(
        F.filter(dir_lengths, lambda length: substr(path, length, lit(1)) == "/"),
        F.filter(non_dir_lengths, lambda length: length <= F.length(path)),
    )
    with_suffixes = urls.withColumn("suffix", explode(array_distinct(suffixes)))
    return with_suffixes.withColumn(
        "start", explode(transform(lengths, lambda length: left(path, length)))
    )


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    digest = unhex(sha2(concat("suffix", "start"), 256))
    return expressions.withColumn("digest", digest).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )
