"""Iterative graph algorithms built on joins and aggregations. Lineage is truncated via shared storage."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    least,
    lit,
    negative,
    struct,
    when,
    xxhash64,
)

from trade_lake import storage
from trade_lake.operators.joins import (
    SizedFrame,
    lookup_join,
    lookup_join_all,
    materialise_with_size,
)
from trade_lake.operators.shaping import union_by_name

# Number of PageRank iterations that run in a single query plan between checkpoints.
STEPS_PER_CHECKPOINT = 5
TRANSITIONS_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (a, b), return each connected `node` and its `component`, identified by one of its nodes.

    Each iteration contracts every node into the minimum of itself and its neighbours, then relabels the
    edges. Nodes are ordered by hash, so even a long chain shrinks by a constant fraction per iteration.
    """
    mappings = []
    with storage.scratch_folder(edges_df.sparkSession, "links") as temp_dir:
        remaining_edges = _materialise_canonical_edges(edges_df, f"{temp_dir}/0")
        while remaining_edges.count:
            bidirectional_df = remaining_edges.rows.selectExpr(
                "stack(2, a, b, b, a) AS (node, neighbour)"
            )
            min_key = F.min(least(_hash_sort_key("node"), _hash_sort_key("neighbour")))
            mapping = materialise_with_size(
                bidirectional_df.groupBy("node").agg(min_key["node"].alias("component"))
            )
            mappings.append(mapping)
            endpoint_lookups = [
                (
                    mapping.select(
                        f"node AS {endpoint}", f"component AS merged_{endpoint}"
                    ),
                    [endpoint],
                )
                for endpoint in "ab"
            ]
            relabelled_df = lookup_join_all(
                remaining_edges.rows, endpoint_lookups, spread_by=struct("a", "b")
            )
            remaining_edges = _materialise_canonical_edges(
                relabelled_df.selectExpr("merged_a AS a", "merged_b AS b"),
                f"{temp_dir}/{len(mappings)}",
            )

    if not mappings:
        return edges_df.selectExpr("a AS node", "b AS component").where("false")
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select("node AS component", "component AS final")
        joined_df = lookup_join(
            mapping.rows, final_labels, ["component"], spread_by="node"
        )
        components = materialise_with_size(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components.rows


def _hash_sort_key(node_column: str) -> Column:
    return struct(xxhash64(node_column).alias("hash"), col(node_column).alias("node"))


def _materialise_canonical_edges(edges_df: DataFrame, path: str) -> SizedFrame:
    # Write a table rather than a checkpoint, whose size estimate would be cubed by each iteration's joins.
    canonical_df = edges_df.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise_with_size(
        canonical_df.distinct(), partial(storage.store, path=path)
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Given edges (source, target, weight), return each `node` with its `inflow`, `outflow` and PageRank `score`.

    Weights must be positive and nodes non-null. The L1 error of the scores is at most `tolerance`.
    """
    edges_df = storage.checkpointed(edges_df)
    endpoints_df = edges_df.selectExpr(
        "stack(2, target, weight, NULL, source, NULL, weight) AS (node, inflow, outflow)"
    )
    nodes = materialise_with_size(
        endpoints_df.groupBy("node").agg(
            F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")
        )
    )
    if not nodes.count:
        return nodes.rows.withColumn("score", lit(0.0))

    transitions = materialise_with_size(_build_transitions(edges_df, nodes, damping))
    transitions_df = transitions.rows.coalesce(
        math.ceil(transitions.count / TRANSITIONS_PER_TASK)
    )
    scores_df = nodes.rows.select("node", lit(1 / nodes.count).alias("score"))
    # Each iteration multiplies the error by at most `damping`. Dropping the teleport node can quadruple it.
    contraction_factor = damping**STEPS_PER_CHECKPOINT
    error_bound = math.inf
    while error_bound * 4 > tolerance:
        previous_scores_df = scores_df
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions_df = lookup_join(
                transitions_df,
                replace(nodes, rows=scores_df),
                ["node"],
                spread_by="target",
                how="inner",
            )
            scores_df = contributions_df.groupBy(col("target").alias("node")).agg(
                expr("sum(score * chance) AS score")
            )
        scores_df = storage.checkpointed(scores_df)
        error_bound = min(
            error_bound * contraction_factor,
            _l1_distance(scores_df, previous_scores_df)
            * contraction_factor
            / (1 - contraction_factor),
        )

    stationary_df = scores_df.where("node IS NOT NULL")
    total_score = stationary_df.agg(F.sum("score")).first()[0]
    return nodes.rows.join(
        stationary_df.withColumn("score", col("score") / total_score), "node"
    )


def _build_transitions(
    edges_df: DataFrame, nodes: SizedFrame, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities as (node, target, chance) rows.

    Teleportation goes through one virtual node with a null id. This needs two transitions per node rather
    than one per node pair, and avoids a global aggregation in each iteration.
    """
    teleport_node = lit(None).cast(edges_df.schema["source"].dataType)
    out_edges_df = lookup_join(
        edges_df,
        nodes.select("node AS source", "outflow"),
        ["source"],
        spread_by="target",
    )
    edge_probability = (
        col("weight").cast("double") / col("outflow").cast("double") * damping
    )
    transition_dfs = [
        out_edges_df.select("source", "target", edge_probability),
        nodes.rows.select(
            "node", teleport_node, when(isnull("outflow"), 1.0).otherwise(1 - damping)
        ),
        nodes.rows.select(teleport_node, "node", lit(damping / nodes.count)),
        edges_df.sparkSession.range(1).select(
            teleport_node, teleport_node, lit(1 - damping)
        ),
    ]
    return union_by_name(
        df.toDF("node", "target", "chance") for df in transition_dfs
    ).hint("rebalance")


def _l1_distance(left_df: DataFrame, right_df: DataFrame) -> float:
    signed_df = left_df.unionByName(right_df.withColumn("score", negative("score")))
    return (
        signed_df.groupBy("node")
        .agg(F.abs(F.sum("score")).alias("gap"))
        .agg(F.sum("gap"))
        .first()[0]
    )
