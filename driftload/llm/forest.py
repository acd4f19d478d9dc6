"""A binary random forest classifier, fitted on a small matrix and applied as a Spark expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions.columns import collection_literal, let, struct_of
from driftload.llm.thresholds import find_candidate_splits

_NODES_SCHEMA = (
    "array<struct<share double, feature int, threshold double, below int, above int>>"
)


class Node(NamedTuple):
    """A node's fraction of positive examples, split and child indices. A leaf points to itself."""

    share: float
    feature: int
    threshold: float
    below: int
    above: int


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat list of nodes and the root index of each tree."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the mean fraction of positive examples in the leaves that a row reaches.

        The trees are stored as data and traversed by one small expression, so large forests do not
        hit Spark's codegen size limits.
        """

        def sum_predictions(inputs: Column) -> Column:
            nodes, values = inputs["nodes"], inputs["values"]

            def descend(node: Column, _: Column) -> Column:
                is_above = F.get(values, node["feature"]) > node["threshold"]
                return F.get(
                    nodes, F.when(is_above, node["above"]).otherwise(node["below"])
                )

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                levels = F.array_repeat(F.lit(0), self.depth)
                return acc + F.aggregate(levels, F.get(nodes, root), descend)["share"]

            return F.aggregate(
                collection_literal(self.roots, "array<int>"),
                F.lit(0.0),
                add_tree_prediction,
            )

        inputs = struct_of(
            nodes=collection_literal(
                [node._asdict() for node in self.nodes], _NODES_SCHEMA
            ),
            values=F.array(*(feature.cast("double") for feature in features)),
        )
        return let(inputs, sum_predictions) / len(self.roots)


def train_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 32,
    max_depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Train trees on bootstrap samples, splitting by Gini impurity over random feature subsets."""
    rng, nodes = np.random.default_rng(seed), []

    def grow_tree(row_ids: np.ndarray, remaining_depth: int) -> int:
        node_index = len(nodes)
        positive_rate = float(labels[row_ids].mean())
        nodes.append(Node(positive_rate, 0, 0.0, node_index, node_index))
        can_split = remaining_depth and 0 < positive_rate < 1
        if can_split and (
            split := _best_split(features[row_ids], labels[row_ids], rng)
        ):
            feature, threshold = split
            is_above = features[row_ids, feature] > threshold
            below = grow_tree(row_ids[~is_above], remaining_depth - 1)
            above = grow_tree(row_ids[is_above], remaining_depth - 1)
            nodes[node_index] = Node(positive_rate, feature, threshold, below, above)
        return node_index

    roots = [
        grow_tree(rng.integers(len(features), size=len(features)), max_depth)
        for _ in range(trees)
    ]
    return Forest(tuple(nodes), tuple(roots), max_depth)


def _best_split(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    non_constant = np.flatnonzero(np.ptp(features, axis=0))
    splits = []
    for feature in rng.permutation(non_constant)[
        : math.ceil(math.sqrt(features.shape[1]))
    ]:
        thresholds, rows_below, positives_below = find_candidate_splits(
            features[:, feature], labels
        )
        purity = positives_below**2 / rows_below + (
            labels.sum() - positives_below
        ) ** 2 / (len(labels) - rows_below)
        splits.append((purity.max(), int(feature), float(thresholds[purity.argmax()])))
    return max(splits)[1:] if splits else None
