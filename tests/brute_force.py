"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def find_connected_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    component_by_node: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def solve_pagerank(edges: Sequence[Sequence], damping: float) -> dict[str, float]:
    """Compute PageRank by solving the random walk's linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))
