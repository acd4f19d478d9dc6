"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared directory, which keeps query plans short and lets a
job survive executor loss without restarting.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import is_small
from driftload.functions.columns import struct_of
from driftload.operators.skew import salted_lookup_join
from driftload.sources.scratch import Scratch, materialize

# On small graphs, iteration overhead exceeds the cost of a join, so take several hops at once.
_HOPS_ON_SMALL_GRAPHS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to ``(node, parent)`` rows; both are null in or below a cycle.

    Every non-null parent must be a node. Uses pointer jumping, which at least doubles the distance
    each pointer covers per iteration. If an iteration resolves no new nodes, all remaining nodes
    are in or below a cycle.
    """
    is_rooted = F.col("rooted")
    initial_state = edges.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("up"),
        F.isnotnull("parent").cast("bigint").alias("depth"),
        F.isnull("parent").alias("rooted"),
    )
    with Scratch(edges.sparkSession, "roots") as scratch:
        state = scratch.table(initial_state)
        unresolved_count, previous_count = state.where(~is_rooted).count(), None
        while unresolved_count and unresolved_count != previous_count:
            state = scratch.table(_jump_pointers(state))
            unresolved_count, previous_count = (
                state.where(~is_rooted).count(),
                unresolved_count,
            )
        resolved = state.select(
            "node",
            "parent",
            F.when(is_rooted, F.col("up")).alias("root"),
            F.when(is_rooted, F.col("depth")).alias("depth"),
        )
        return materialize(resolved, "roots")


def _jump_pointers(state: DataFrame) -> DataFrame:
    ancestors = state.select("node", F.struct("up", "depth", "rooted")).toDF(
        "up", "above"
    )
    depth = (F.col("depth") + F.col("above.depth")).alias("depth")
    unresolved = state.where(~F.col("rooted"))
    for _ in range(_hops_per_pass(state)):
        unresolved = salted_lookup_join(unresolved, ancestors, ["up"], "node").select(
            "node", "parent", "above.up", depth, "above.rooted"
        )
    return state.where("rooted").unionByName(unresolved).hint("rebalance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(a, b)`` edges.

    Each component is labelled with an arbitrary member. Each iteration ranks the nodes by a newly
    seeded hash, merges every node towards its lowest-ranked neighbour and keeps only the edges
    between different groups. Regardless of topology, the graph is expected to shrink by a constant
    factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        merge_history = []
        for seed in count():
            merge_targets = _resolve_merge_targets(
                scratch.table(_lowest_neighbours(edges, seed))
            )
            merge_history.append(merge_targets)
            edges = scratch.table(_contract_edges(edges, merge_targets))
            if edges.isEmpty():
                break
        # Propagate labels from the smallest graph to the largest, joining each iteration only once.
        labels = merge_history.pop()
        for previous_targets in reversed(merge_history):
            labels = _follow_pointers(previous_targets, labels)
        return materialize(
            labels.withColumnRenamed("target", "component"), "components"
        )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        return struct_of(rank=F.xxhash64(F.lit(seed), endpoint), id=F.col(endpoint))

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("target"))
    )


def _resolve_merge_targets(pointers: DataFrame) -> DataFrame:
    targets = pointers
    for _ in range(_hops_per_pass(pointers)):
        targets = _follow_pointers(targets, pointers)
    return targets


def _follow_pointers(pointers: DataFrame, next_hops: DataFrame) -> DataFrame:
    joined = salted_lookup_join(
        pointers, next_hops.toDF("target", "beyond"), ["target"], "node"
    )
    return joined.select("node", F.coalesce("beyond", "target").alias("target"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    endpoints = edges.where(F.col("a") != F.col("b"))
    endpoints = salted_lookup_join(
        endpoints, merge_targets.toDF("a", "group_a"), ["a"], "b"
    )
    endpoints = salted_lookup_join(
        endpoints, merge_targets.toDF("b", "group_b"), ["b"], "a"
    )
    return (
        endpoints.where(~F.equal_null("group_a", "group_b"))
        .select(F.least("group_a", "group_b"), F.greatest("group_a", "group_b"))
        .toDF("a", "b")
        .distinct()
    )


def _hops_per_pass(graph: DataFrame) -> int:
    return _HOPS_ON_SMALL_GRAPHS if is_small(graph) else 1
