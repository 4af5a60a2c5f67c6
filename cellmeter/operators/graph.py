"""Graph algorithms over edge tables with columns ``src`` and ``dst``.

Every loop checkpoints to shared storage, so losing an executor recomputes a few iterations at most.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.operators.skew import HotKeys, get_min_rows_per_task, skewed_join
from cellmeter.sources.workspace import checkpoint, truncate_lineage, ship_library

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``label`` (smallest node) and ``size``."""
    roots = find_component_roots(edges)
    components = aggregate(roots, ["root"], label="min(node)", size="count(*)")
    return skewed_join(roots, components, ["root"]).drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a ``root``, an arbitrary representative of its component.

    The graph is contracted until it fits in one task: each task finds the local components of its
    edges, and components that share a node are linked to form the next, smaller graph. Representatives
    are chosen by hash, which shrinks any graph by a quarter or more per iteration on average
    (Bögeholz, Brand and Todor, 2020), so long chains need only logarithmically many iterations.
    """
    ship_library(edges.sparkSession)
    single_task_limit = min(
        _EDGES_PER_BATCH // 2,
        get_min_rows_per_task(edges.sparkSession, _EDGES_PER_BATCH),
    )
    remaining_edges = checkpoint(edges.where("src != dst").select("src", "dst"))
    parent_levels = []
    for iteration in count(1):
        if remaining_edges.count() <= single_task_limit:
            break
        # Rebalancing co-locates a node's edges, but splits partitions skewed by high-degree nodes.
        symmetric_edges = remaining_edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        partitioned_edges = symmetric_edges.hint(
            "rebalance", "src"
        ).sortWithinPartitions("src")
        local_components = truncate_lineage(
            _find_local_components(partitioned_edges, iteration), iteration
        )
        parent_levels.append(aggregate(local_components, ["node"], parent="min(part)"))
        overlaps = skewed_join(local_components, parent_levels[-1], ["node"]).where(
            "part != parent"
        )
        remaining_edges = checkpoint(
            overlaps.selectExpr("part AS src", "parent AS dst").distinct()
        )

    roots = checkpoint(
        _find_local_components(remaining_edges.coalesce(1), 0).withColumnRenamed(
            "part", "root"
        )
    )
    for level in reversed(parent_levels):
        resolved = skewed_join(
            checkpoint(level),
            roots.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        )
        roots = checkpoint(resolved.selectExpr("node", "nvl(root, parent) AS root"))
    return roots


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Detect communities by synchronous label propagation, returning ``node, label, size``.

    The graph is undirected, with each edge listed once. In each iteration every node takes the most
    frequent label among itself and its neighbours, breaking ties by the smallest label.
    """
    adjacency = checkpoint(
        edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
        ).distinct()
    )
    hot_keys = HotKeys.find(adjacency, ["src"])
    labels = adjacency.where("src = dst").selectExpr("src", "src AS label")
    for iteration in range(1, iterations + 1):
        votes = aggregate(
            hot_keys.join(adjacency, labels.hint("shuffle_hash")),
            ["dst", "label"],
            votes="count(*)",
        )
        labels = aggregate(
            votes, [F.expr("dst AS src")], label="min(struct(-votes, label)).label"
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            labels = checkpoint(labels)
    community_sizes = aggregate(labels, ["label"], size="count(*)")
    return skewed_join(labels, community_sizes, ["label"]).selectExpr(
        "src AS node", "label", "size"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, accurate to a relative ``tolerance``.

    Edges must be distinct, have a positive ``weight`` and not be self-loops. Dangling nodes distribute
    their score uniformly, which only rescales the solution of ``x = 1 + damping * inflow(x)``. That
    equation is therefore iterated without a global sum per iteration, and normalised once at the end.
    """
    edges = checkpoint(edges)
    source_nodes = checkpoint(
        aggregate(edges, ["src"], total="sum(weight)").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    transitions = checkpoint(
        skewed_join(edges, source_nodes, ["src"]).selectExpr(
            "id AS src", "dst AS node", f"{damping}D * weight / total AS share"
        )
    )
    # Dangling nodes do not affect other nodes, so they are scored in one final step. A zero-weight
    # self-loop keeps source nodes with no incoming edges from being dropped.
    node_ids = source_nodes.selectExpr("src AS node", "id AS dst")
    self_loops = node_ids.selectExpr("node", "dst AS src", "dst", "0D AS share")
    source_transitions = (
        skewed_join(transitions, node_ids, ["node"])
        .unionByName(self_loops)
        .drop("node")
    )
    converged_scores = _iterate_until_converged(
        checkpoint(source_transitions), tolerance
    )

    inflows = skewed_join(transitions, converged_scores, ["src"]).selectExpr(
        "node", "share * score AS inflow"
    )
    scores = checkpoint(
        aggregate(
            union_by_name(inflows, node_ids), ["node"], score="1 + nvl(sum(inflow), 0)"
        )
    )
    (total_score,) = scores.selectExpr("sum(score)").first()
    return scores.withColumn("score", F.col("score") / total_score)


def _iterate_until_converged(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Iterate ``score = 1 + inflow`` over ``src, dst, share`` rows. Every node must have a self-loop."""
    hot_keys = HotKeys.find(transitions, ["src"])
    scores = transitions.where("src = dst").selectExpr("src", "1D AS score")
    for iteration in count(1):
        scores = aggregate(
            hot_keys.join(transitions, scores.hint("shuffle_hash")),
            [F.expr("dst AS src")],
            score="1 + sum(share * score)",
            previous="max(IF(src = dst, score, NULL))",
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
            # Scores increase monotonically. If the largest relative increase in iteration k is g,
            # every score is within a relative error of k * g of its limit.
            if scores.where(
                f"score / previous - 1 > {tolerance / iteration}D"
            ).isEmpty():
                return scores


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run in-memory union-find, returning each index's root after merging the ``left``/``right`` pairs.

    A root is the smallest index in its set. Initialise ``roots`` with ``np.arange(n)``.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Find components within each batch of edges, returning ``node`` and its representative as ``part``."""

    def compute_components(buffer: list[pd.DataFrame]) -> pd.DataFrame:
        endpoints = pd.concat(
            batch[[endpoint, f"{endpoint}_rank"]].set_axis(["node", "rank"], axis=1)
            for endpoint in ("src", "dst")
            for batch in buffer
        )
        nodes = pd.Index(endpoints.drop_duplicates("node").sort_values("rank")["node"])
        roots = union_find(
            np.arange(len(nodes)), *np.split(nodes.get_indexer(endpoints["node"]), 2)
        )
        return pd.DataFrame({"node": nodes, "part": nodes[roots]})

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
                yield compute_components(buffer)
                buffer = []
        if buffer:
            yield compute_components(buffer)

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.selectExpr(
        "*", f"xxhash64({seed}, src) AS src_rank", f"xxhash64({seed}, dst) AS dst_rank"
    ).mapInPandas(process_partition, f"node {node_type}, part {node_type}")
