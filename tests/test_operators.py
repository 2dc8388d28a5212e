"""Test the operators against brute-force implementations and check partition balance under key skew."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lag,
    lead,
    rank,
    row_number,
    spark_partition_id,
)

from tests.brute_force import (
    find_connected_components,
    is_one_edit_apart,
    solve_pagerank,
)
from tests.samples import rows_of
from tests.settings import CLUSTER_LIKE_CONF, session_settings
from trade_lake.operators.bitmaps import (
    build_id_bitmap,
    flag_bitmap_members,
    split_by_bloom_filter,
)
from trade_lake.operators.cooccurrence import find_frequent_pairs
from trade_lake.operators.graphs import connected_components, page_rank
from trade_lake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_on_id,
    lookup_join,
    measure_sizes,
    materialise_with_size,
)
from trade_lake.operators.ranking import with_rank, with_window_columns
from trade_lake.operators.similarity import find_one_edit_edges


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where two thirds have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    return spark.range(6000).selectExpr("id", key_expr, "id % 7 AS value")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_is_null_safe(spark, skewed, any_size, how):
    lookup_df = spark.sql(
        "VALUES (0, 'hot'), (NULL, 'none'), (3, 'rare'), (-1, 'unused') AS t(key, name)"
    )
    expected = skewed.join(lookup_df, skewed.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert rows_of(
        lookup_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    ) == rows_of(expected)


def test_lookup_join_handles_empty_input(spark, skewed, any_size):
    assert (
        lookup_join(
            skewed.where("id < 0"), spark.range(5).toDF("key"), ["key"], spread_by="id"
        ).collect()
        == []
    )


def test_lookup_join_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, skewed
):
    lookup_df = spark.range(6000).selectExpr("id AS key")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert (
            largest_partition_share(
                lookup_join(skewed, lookup_df, ["key"], spread_by="id", how="inner")
            )
            < 0.3
        )


def test_join_on_id_colocates_adjacent_ids_and_balances_partitions(spark):
    joined_df = join_on_id(
        spark.range(6400),
        spark.range(0, 6400, 2).selectExpr("id", "-id AS value"),
        "id",
        about=6400,
    )
    rows = rows_of(joined_df.select("id", "value", spark_partition_id()))
    assert [row[:2] for row in rows] == [
        (n, None if n % 2 else -n) for n in range(6400)
    ]
    partition_ids = [partition_id for *_, partition_id in rows]
    assert (
        sum(previous != current for previous, current in pairwise(partition_ids)) <= 64
    )
    assert max(Counter(partition_ids).values()) < 0.3 * 6400


def test_broadcast_size_estimate_accounts_for_string_length(spark):
    short_df, long_df = (
        spark.range(10).selectExpr(f"repeat('x', {length}) AS name")
        for length in (1, 1000)
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert [
            table.fits_broadcast
            for table in (
                *measure_sizes([short_df, long_df]),
                materialise_with_size(long_df),
            )
        ] == [True, False, False]


@pytest.mark.parametrize(("limit", "most"), [("100", 1000), ("100000", 70)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, skewed, limit, most
):
    df = skewed.where("key IS DISTINCT FROM 0")
    members_df = df.where("key IS NULL OR key BETWEEN 1 AND 60")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        candidates, rejected = map(
            rows_of, split_by_bloom_filter(df, members_df, ["key"])
        )
    assert set(rows_of(members_df)) <= set(candidates) and len(candidates) <= most
    assert sorted(candidates + rejected) == rows_of(df)


def test_id_bitmap_supports_full_64_bit_range(spark, any_size):
    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_members = [-64, 1, 62, 127]
    df = spark.createDataFrame(
        [(n, n in members) for n in members + non_members],
        "id bigint, expected boolean",
    )
    flagged_df = flag_bitmap_members(
        df, "id", build_id_bitmap(df.where("expected"), "id"), "found"
    )
    assert rows_of(flagged_df, "id", "found") == rows_of(df)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_window_columns_matches_native_window_functions(skewed, any_size, within):
    group_window = Window.partitionBy(*within)
    ordered_window = group_window.orderBy("value", "id")
    df = skewed.withColumn("sparse", expr("nullif(id % 4, 0)"))
    expected = df.select(
        "*",
        *(row_number().over(ordered_window), F.count("*").over(group_window)),
        *(F.sum("value").over(ordered_window), F.sum("value").over(group_window)),
        *(lag("sparse").over(ordered_window), lead("sparse").over(ordered_window)),
    )
    assert rows_of(
        with_window_columns(
            df, ["value", "id"], within, sums=["value"], neighbours=["sparse"]
        )
    ) == rows_of(expected)


def test_with_window_columns_splits_skewed_group_across_partitions(spark, skewed):
    with session_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "24"}
    ):
        assert (
            largest_partition_share(
                with_window_columns(skewed, ["id"], ["key"]).where("number > 0")
            )
            < 0.3
        )


def test_with_rank_preserves_ties_across_partition_boundaries(skewed, any_size):
    expected = skewed.withColumn("rank", rank().over(Window.orderBy(desc("value"))))
    assert rows_of(with_rank(skewed, "value", "id")) == rows_of(expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a int, b int")
    ).collect()
    assert find_connected_components(components) == find_connected_components(edges)
    assert len({component for _, component in components}) == 3


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark):
    rng = Random(5)
    words = sorted(
        {"".join(rng.choices("ABC", k=rng.randint(5, 8))) for _ in range(400)}
    )
    edges = find_one_edit_edges(
        spark.createDataFrame(words, "string"), "value"
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_page_rank_handles_dangling_nodes_and_cycles(spark, any_size):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "d", 1), ("d", "b", 5), ("e", "a", 2)]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight int"),
        0.5,
        tolerance=1e-4,
    )
    scores = dict(rows_of(ranks_df, "node", "score"))
    expected = solve_pagerank(edges, 0.5)
    assert scores == pytest.approx(expected, abs=1e-4)
    assert np.isclose(sum(scores.values()), 1)


def test_find_frequent_pairs_handles_small_large_and_nested_baskets(spark, any_size):
    rng = Random(9)
    baskets = [
        rng.sample(range(260), size)
        for size in [1, 2, 3, 5, 8] * 20 + [64, 65, 150, 150, 240]
    ]
    member_counts = Counter(member for basket in baskets for member in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    baskets_df = spark.createDataFrame(basket_rows, "basket int, member int")
    expected = sorted(
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
    assert rows_of(find_frequent_pairs(materialise_with_size(baskets_df))) == expected


def test_find_frequent_pairs_avoids_enumerating_pairs_of_huge_basket(spark):
    """Enumerating the twenty billion pairs in this basket would take hours."""
    baskets_df = spark.range(200_000).selectExpr(
        "explode(array(-1, id DIV 2)) AS basket", "id AS member"
    )
    assert rows_of(
        find_frequent_pairs(materialise_with_size(baskets_df))
        .groupBy("together")
        .count()
    ) == [(2, 100_000)]
