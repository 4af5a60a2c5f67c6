"""Moving averages over numbered series of any length, computed in independent blocks.

A series has a ``STEP`` column that counts each key's rows from 1 without holes. An exponential
average is recursive, which no built-in function expresses, so it runs in pandas. But it forgets:
after ``memory`` steps a value's weight is below the smallest double. A block that begins with that
many earlier rows thus needs nothing else from the past, and no group outgrows a fixed size.
"""

from collections.abc import Mapping, Sequence
from math import ceil, log, ulp

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec

STEP = "step"

_BLOCK_TO_OVERLAP_RATIO = 8


def memory(span: int) -> int:
    """The steps after which an exponential average's weight for a value underflows to zero."""
    if span < 2:
        raise ValueError(f"a span must be at least 2 steps, not {span}")
    return ceil(log(ulp(0.0)) / log(1 - 2 / (span + 1)))


def split_into_overlapping_blocks(series: DataFrame, longest_span: int) -> DataFrame:
    """Deal rows into blocks, repeating the end of each block at the start of the next."""
    overlap = memory(longest_span)
    size = _BLOCK_TO_OVERLAP_RATIO * overlap
    blocks = f"explode(sequence({STEP} DIV {size}, ({STEP} + {overlap}) DIV {size}))"
    return series.selectExpr("*", f"{blocks} AS _block").selectExpr(
        "*", f"_block = {STEP} DIV {size} AS _is_own"
    )


def block_window(keys: Sequence[str]) -> WindowSpec:
    """For window functions over ``overlapping_blocks`` that look back no further than the span."""
    return Window.partitionBy(*keys, "_block").orderBy(STEP)


def add_exponential_moving_averages(
    blocks: DataFrame, keys: Sequence[str], averages: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add an average per named value and span to ``overlapping_blocks``, and drop the overlap.

    Each starts at the first non-null value and goes on as ``a * value + (1 - a) * previous``, with
    ``a = 2 / (span + 1)``.
    """
    spans = {name: span for name, (_, span) in averages.items()}

    def smooth(block: pa.Table) -> pa.Table:
        block = block.sort_by(STEP)
        for name, span in spans.items():
            average = block[name].to_pandas().ewm(span=span, adjust=False).mean()
            position = block.schema.get_field_index(name)
            block = block.set_column(position, block.field(name), pa.array(average))
        return block.filter(block["_is_own"])

    valued = blocks.withColumns({name: value for name, (value, _) in averages.items()})
    return (
        valued.groupBy(*keys, "_block")
        .applyInArrow(smooth, valued.schema)
        .drop("_block", "_is_own")
    )
