"""Resolve overlapping intervals without a pairwise self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import (
    SLICE_COLUMN,
    add_running_aggregates,
    split_hot_keys,
)
from cellmeter.operators.skew import HotKeys, skewed_join
from cellmeter.sources.workspace import checkpoint

# Decompose the rank range [low, high) into dyadic intervals (aligned power-of-two blocks). At each
# level, keep the first block if its index is odd and the last block if its index is even.
_DYADIC_INTERVALS_SQL = """flatten(transform(
    sequence(0, length(bin(high - low)) - 1),
    level -> filter(
        array(
            named_struct('level', level, 'block', shiftright(low - 1, level) + 1, 'parity', 1),
            named_struct('level', level, 'block', shiftright(high, level) - 1, 'parity', 0)),
        tile -> tile.block % 2 = tile.parity
            AND shiftleft(tile.block, level) >= low
            AND shiftleft(tile.block + 1, level) <= high)))"""


def resolve_overlapping_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return the maximum active ``claim`` for each key at every interval boundary.

    ``intervals`` has ``key``, ``claim`` and non-null numeric bounds ``since`` (inclusive) and ``until``
    (exclusive), and is read several times. The result has ``key``, ``since`` and ``claim``, which
    is null where no interval is active.

    A range join would cost O(intervals * boundaries) on a key with many overlaps. Instead, boundaries
    are ranked, each interval is decomposed into dyadic blocks of ranks, and each boundary is
    equi-joined to the blocks that contain it, so both expand to a logarithmic number of rows.
    """
    intervals = intervals.filter("since < until")
    endpoints = intervals.selectExpr(key, "explode(array(since, until)) AS point")
    points = split_hot_keys(endpoints, [key], "point").distinct()
    ranked = checkpoint(
        add_running_aggregates(
            points, [key], ["point"], {"rank": (F.sum, F.lit(1))}
        ).drop(SLICE_COLUMN)
    )

    ranges = intervals
    for bound_col, rank_col in (("since", "low"), ("until", "high")):
        ranks = ranked.selectExpr(key, f"point AS {bound_col}", f"rank AS {rank_col}")
        ranges = HotKeys.find(intervals, [key, bound_col]).join(ranges, ranks)
    block_keys = [key, "level", "block"]
    blocks = aggregate(
        ranges.selectExpr(key, "claim", f"inline({_DYADIC_INTERVALS_SQL})"),
        block_keys,
        claim="max(claim)",
    )
    lookups = ranked.withColumn(
        "level", F.expr("explode(sequence(0, length(bin(rank)) - 1))")
    ).selectExpr(key, "point AS since", "level", "shiftright(rank, level) AS block")
    return aggregate(
        skewed_join(lookups, blocks, block_keys, "left"),
        [key, "since"],
        claim="max(claim)",
    )
