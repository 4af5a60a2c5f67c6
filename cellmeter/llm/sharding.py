"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in Spark SQL.

Each shard has many virtual nodes on a ring of 64-bit hashes. A row maps to the first node at or
after the hash of its key; if that shard is full, the following nodes are probed clockwise. All rows
probe their home node before any row probes a second one, so only a shard's overflow is reassigned.

Rows in the same hash range (the ``stretch`` column) share a probe sequence. Allocation is therefore
computed from per-range row counts, and the number of ranges does not depend on the table size.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.session import get_shuffle_partitions

_MAX_RING_POSITION = 2**63 - 1
_SPLITS_PER_PARTITION = 8
_MAX_SPLITS = 50_000


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring. ``slack`` is the load fraction allowed above the mean; more moves fewer rows."""

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards and virtual nodes, and its slack cannot be negative"
            )

    def nodes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return each virtual node's ``(position, shard)`` in ring order. Adding shards does not move them."""
        replicas = spark.range(
            0, self.shards * self.virtual_nodes, numPartitions=1
        ).selectExpr(
            f"id DIV {self.virtual_nodes} AS shard",
            f"id % {self.virtual_nodes} AS replica",
        )
        return sorted(
            map(
                tuple,
                replicas.selectExpr("xxhash64(shard, replica)", "shard").collect(),
            )
        )

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's maximum row count. Without slack, these sum to exactly ``n_rows``."""
        if self.slack:
            return [ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: Sequence[str] = ("doc_id",),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index within the shard.

    Without slack, shard sizes differ by at most one row. Rows with equal keys, including null, get
    adjacent slots, ordered by a hash of ``tie_break``, until the shard is full. That hash also spreads
    skewed keys across tasks. The result does not depend on how ``df`` is partitioned.
    Existing ``shard`` and ``slot`` columns are replaced. Pass a scan or a checkpoint, because ``df``
    is evaluated several times.
    """
    spark = df.sparkSession
    ring_key = F.struct(
        F.xxhash64(*key).alias("position"),
        F.xxhash64(F.lit(0), *tie_break).alias("tie"),
    )
    hashed_rows = df.select(F.struct("*").alias("row"), ring_key.alias("place"))
    n_rows = hashed_rows.count()
    nodes = ring.nodes(spark)

    # Split the ring at virtual nodes, and also at sampled rows so that no range is too large for a task.
    n_splits = min(_SPLITS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SPLITS)
    split_points = (
        hashed_rows.sample(min(1.0, n_splits / max(n_rows, 1)), seed=0)
        .select("place.*")
        .collect()
    )
    range_ends = sorted(
        {
            *map(tuple, split_points),
            *((position, _MAX_RING_POSITION) for position, _ in nodes),
            (_MAX_RING_POSITION, _MAX_RING_POSITION),
        }
    )
    rows_with_range = hashed_rows.withColumn(
        "stretch", _lower_bound(F.col("place"), range_ends)
    )

    range_sizes = dict(rows_with_range.groupBy("stretch").count().collect())
    home_nodes = {
        range_id: bisect_left(nodes, (range_ends[range_id][0],))
        for range_id in range_sizes
    }
    allocations = _struct_array_literal(
        list(
            _allocate_ranges(
                range_sizes,
                home_nodes,
                [shard for _, shard in nodes],
                ring.capacities(n_rows),
            )
        ),
        {
            "stretch": "int",
            "first": "bigint",
            "taken": "bigint",
            "shard": "int",
            "first_slot": "bigint",
        },
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("stretch").orderBy("place")) - 1
    )
    assigned_rows = (
        rows_with_range.withColumn("turn", index_in_range)
        .join(
            F.broadcast(
                spark.range(0, 1, numPartitions=1).select(F.inline(allocations))
            ),
            "stretch",
        )
        .filter("turn >= first AND turn < first + taken")
    )
    updated_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("first_slot + turn - first"))
    )
    return assigned_rows.select(updated_row.alias("row")).select("row.*")


def write_shards(assigned_rows: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, sorted by slot when files are read in name order."""
    sorted_rows = assigned_rows.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(path)


def _allocate_ranges(
    range_sizes: Mapping[int, int],
    home_nodes: Mapping[int, int],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[tuple[int, ...]]:
    """Yield the range id, first row, row count, shard and first slot of each allocation.

    Each allocation exhausts a range or fills a shard, which bounds the number of allocations.
    """
    loads = [0] * len(capacities)
    pending = dict(sorted(range_sizes.items()))
    for probe in count():
        if not pending:
            return
        for range_id, remaining in pending.items():
            shard = node_shards[(home_nodes[range_id] + probe) % len(node_shards)]
            if n_allocated := min(remaining, capacities[shard] - loads[shard]):
                yield range_id, range_sizes[
                    range_id
                ] - remaining, n_allocated, shard, loads[shard]
                loads[shard] += n_allocated
                pending[range_id] -= n_allocated
        pending = {
            range_id: remaining for range_id, remaining in pending.items() if remaining
        }


def _lower_bound(ring_key: Column, range_ends: Sequence[tuple[int, int]]) -> Column:
    """Binary search sorted ``range_ends`` for the index of the first end >= ``ring_key``, which must exist."""
    ends_array = _struct_array_literal(
        range_ends, {"position": "bigint", "tie": "bigint"}
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(range_ends).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(ends_array, low + step - 1) < ring_key, low + step
        ).otherwise(low),
    )


def _struct_array_literal(
    rows: Sequence[tuple[int, ...]], fields: Mapping[str, str]
) -> Column:
    """Build a constant array of structs, sent to the JVM as a single JSON string."""
    rows_json = json.dumps(
        [dict(zip(fields, row, strict=True)) for row in rows], separators=(",", ":")
    )
    fields_ddl = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return F.from_json(F.lit(rows_json), f"array<struct<{fields_ddl}>>")
