"""Shared deduplication helpers: bounded task sizes for skewed keys, and grouping by connected component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellmeter.operators.graph import find_component_roots
from cellmeter.operators.joins import broadcast_if_small
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import HotKeys
from cellmeter.sources.workspace import checkpoint, ship_library

_MIN_DUPLICATES_TO_SALT = 1_000


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with one row per ``join_key``, salting heavily duplicated keys."""
    return HotKeys.find(df, [join_key], min_share=_MIN_DUPLICATES_TO_SALT).join(
        df, lookup_df, how
    )


def group_into_tiles(
    nodes: DataFrame, bucket_cols: Sequence[str], part_size: int
) -> GroupedData:
    """Group distinct ``node`` rows into bounded tiles keyed by ``bucket_cols``, ``low`` and ``high``.

    An oversized bucket is hash-partitioned into parts of about ``part_size`` rows, numbered in column
    ``part``. Each tile holds parts ``low`` and ``high``, so any two nodes in a bucket appear together
    in the tile keyed by their parts. Every other bucket forms a single tile.
    """
    ship_library(nodes.sparkSession)
    oversized_buckets = aggregate(
        nodes, bucket_cols, parts=f"int(ceil(count(*) / {part_size}))"
    ).filter("parts > 1")
    return (
        nodes.join(broadcast_if_small(oversized_buckets), list(bucket_cols), "left")
        .withColumn("part", F.expr("pmod(hash(node), nvl(parts, 1))"))
        .withColumn("other", F.expr("explode(sequence(0, nvl(parts, 1) - 1))"))
        .select(
            *nodes.columns,
            "part",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
        )
        .groupBy(*bucket_cols, "low", "high")
    )


def with_group_representative(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first``, the minimum ``first`` in each node's connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has ``src`` and ``dst`` columns.
    """
    components = checkpoint(
        find_component_roots(edges).join(nodes.select("node", "first"), "node")
    )
    representatives = aggregate(components, ["root"], group_first="min(first)")
    node_representatives = salted_join(components, representatives, "root").select(
        "node", "group_first"
    )
    return nodes.join(node_representatives, "node", "left").withColumn(
        "group_first", F.coalesce("group_first", "first")
    )
