"""Exact pairwise co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from trade_lake import storage
from trade_lake.functions.measures import null_unless
from trade_lake.operators.joins import (
    SizedFrame,
    lookup_join,
    lookup_join_all,
    materialise_with_size,
)

# Baskets with more members than this are split into tiles of roughly this size.
TILE_SIZE = 64


def find_frequent_pairs(memberships: SizedFrame) -> DataFrame:
    """Find member pairs that co-occur in at least two baskets, given distinct (basket, member) rows.

    Returns each pair with member_a < member_b, its co-occurrence count `together`, and each
    member's basket count, `baskets_a` and `baskets_b`.

    Each member is first pruned from the largest basket that contains it. This empties an outlier
    basket, so it generates no pairs; the second largest retains only members shared with the largest,
    whose pairs are all frequent. No frequent pair is lost: the smallest basket containing it is not
    the largest basket of either member. A pair's count omits at most one basket, the smaller of its
    two members' largest baskets, and a single lookup checks whether that basket contains both.
    """
    large_baskets_df = (
        memberships.rows.groupBy("basket")
        .agg(count("*").alias("width"))
        .where(col("width") > TILE_SIZE)
    )
    with_width_df = lookup_join(
        memberships.rows, large_baskets_df, ["basket"], spread_by="member"
    ).fillna({"width": TILE_SIZE})
    frequent_members = materialise_with_size(
        with_width_df.groupBy("member")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("width", "basket")).alias("widest"),
        )
        .where("baskets > 1")
    )
    pruned_df = lookup_join(
        with_width_df, frequent_members, ["member"], spread_by="basket", how="inner"
    ).where("basket <> widest.basket")

    pair = struct("member_a", "member_b")
    member_lookups = [
        (
            frequent_members.select(
                *[f"{name} AS {name}_{side}" for name in frequent_members.rows.columns]
            ),
            [f"member_{side}"],
        )
        for side in "ab"
    ]
    # Checkpoint because pair generation is the most expensive step and a salted join reads its input twice.
    pair_counts_df = storage.checkpointed(_count_pairs_by_tile(pruned_df))
    candidates_df = lookup_join_all(
        pair_counts_df, member_lookups, spread_by=pair
    ).withColumns(
        {
            "basket": least("widest_a", "widest_b")["basket"],
            "member": expr("if(widest_a < widest_b, member_b, member_a)"),
        }
    )
    correction_lookup = memberships.select("*", "1 AS missed")
    with_correction_df = lookup_join(
        storage.checkpointed(candidates_df),
        correction_lookup,
        ["basket", "member"],
        spread_by=pair,
    )
    return with_correction_df.selectExpr(
        "member_a",
        "member_b",
        "counted + coalesce(missed, 0) AS together",
        "baskets_a",
        "baskets_b",
    ).where("together > 1")


def _count_pairs_by_tile(memberships_df: DataFrame) -> DataFrame:
    """Count member pairs per tile pair, so that a large basket is distributed across many tasks.

    Identical tile pairs, such as those from duplicate baskets, are exploded only once.
    """
    num_tiles = ceil(col("width") / TILE_SIZE)
    tiled_df = memberships_df.select(
        "basket",
        "member",
        pmod(xxhash64("member"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    )
    tile, other_tile = col("tile"), col("partner")
    tile_pairs_df = tiled_df.groupBy(
        "basket",
        least(tile, other_tile).alias("low"),
        greatest(tile, other_tile).alias("high"),
    ).agg(
        sort_array(collect_list(null_unless(tile <= other_tile, "member"))).alias(
            "low_members"
        ),
        sort_array(collect_list(null_unless(tile >= other_tile, "member"))).alias(
            "high_members"
        ),
    )
    return (
        tile_pairs_df.groupBy(
            expr("low < high AS two_tiles"), "low_members", "high_members"
        )
        .count()
        .withColumn("one", explode("low_members"))
        .withColumn("other", explode("high_members"))
        .where("two_tiles OR one < other")
        .groupBy(
            least("one", "other").alias("member_a"),
            greatest("one", "other").alias("member_b"),
        )
        .agg(F.sum("count").alias("counted"))
    )
