"""Exponential moving averages (EMA) and average true ranges (ATR).

Periods are counted in rows: windows without prices are skipped, not filled. Prices are heavily
skewed towards a few pairs, so these calculations avoid processing a pair's full history as one group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.forex.candles import (
    CANDLE_SCHEMA,
    assign_time_slices,
    filter_valid_prices,
)
from cellmeter.operators.joins import expand_ranges
from cellmeter.operators.keyed import union_by_name, top_per_key
from cellmeter.operators.ordered import (
    SLICE_COLUMN,
    add_running_aggregates,
    split_known_hot_keys,
    add_lagged_rows,
)
from cellmeter.operators.skew import HotKeys
from cellmeter.operators.smoothing import (
    STEP,
    add_exponential_moving_averages,
    split_into_overlapping_blocks,
    block_window,
)
from cellmeter.sources.workspace import checkpoint

SPANS = (8, 21)


def indicator_schema(spans: Sequence[int] = SPANS) -> dict[str, str]:
    """Return the candle schema extended with EMA and ATR columns."""
    return CANDLE_SCHEMA | {
        f"{indicator}{span}": "double" for indicator in ("ema", "atr") for span in spans
    }


def with_indicators(
    candles: DataFrame, window_seconds: int, spans: Sequence[int] = SPANS
) -> DataFrame:
    """Add ``ema<span>`` of the open price and ``atr<span>`` to candles of length ``window_seconds``.

    The ATR is the simple mean of the last ``span`` true ranges, or fewer at the start of a series.
    ``candles`` is read twice.
    """
    return _indicators(candles, window_seconds, _ema_specs("open", spans))


def with_incremental_indicators(
    recent_df: DataFrame,
    candles: DataFrame,
    window_seconds: int,
    spans: Sequence[int] = SPANS,
) -> DataFrame:
    """Add indicators to new candles, continuing from each pair's ``recent_candles``."""
    history_df = top_per_key(
        recent_df, ["pair"], [F.desc("window_start")], max(spans), "age"
    )
    # Seed each EMA with its latest stored value, which already reflects all earlier candles.
    ema_specs = {
        f"ema{span}": (
            F.expr(f"CASE WHEN age IS NULL THEN open WHEN age = 1 THEN ema{span} END"),
            span,
        )
        for span in spans
    }
    return (
        _indicators(union_by_name(history_df, candles), window_seconds, ema_specs)
        .filter("age IS NULL")
        .drop("age")
    )


def recent_candles(indicators: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Return the latest ``max(spans)`` candles per pair, the lookback needed for an incremental update."""
    return top_per_key(
        indicators, ["pair"], [F.desc("window_start")], max(spans), "age"
    ).drop("age")


def find_crossovers(
    candles: DataFrame,
    window_seconds: int,
    fast_span: int = 8,
    slow_span: int = 21,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the candles where the fast EMA crosses the slow EMA.

    Candles whose EMAs are within ``tolerance`` of each other, relative to the slow EMA, are ignored.
    """
    open_prices = _split_into_blocks(
        checkpoint(candles.select("pair", "window_start", "open")),
        window_seconds,
        slow_span,
    )
    ema_diff_sql = f"ema{fast_span} - ema{slow_span}"
    trend_df = (
        add_exponential_moving_averages(
            open_prices, ["pair"], _ema_specs("open", [fast_span, slow_span])
        )
        .filter(f"abs({ema_diff_sql}) > {tolerance}D * abs(ema{slow_span})")
        .selectExpr(
            "pair",
            "window_start",
            f"IF({ema_diff_sql} > 0, 'up', 'down') AS direction",
            "open",
            f"ema{fast_span}",
            f"ema{slow_span}",
        )
    )
    sliced_df = assign_time_slices(checkpoint(trend_df), window_seconds)
    lagged_df = add_lagged_rows(sliced_df, ["pair"], ["window_start"], ["direction"])
    return lagged_df.filter("direction != previous.direction").select(*trend_df.columns)


def compute_tick_emas(prices: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Compute EMAs for every valid tick, with a per-pair ``tick_no`` ordered by timestamp and price."""
    valid_prices = filter_valid_prices(prices).selectExpr(
        "pair", "ts", "price", "1L AS copies"
    )
    hot_keys = HotKeys.find(valid_prices, ["pair"], "ts")
    sliced_df = split_known_hot_keys(valid_prices, hot_keys, sums=["copies"])
    ticks = add_running_aggregates(
        sliced_df, ["pair"], ["ts", "price"], {STEP: (F.sum, F.col("copies"))}
    )
    if hot_keys.has_pile:
        tick_ranges = ticks.selectExpr(
            "*", f"{STEP} - copies + 1 AS first_no", f"{STEP} AS last_no"
        )
        ticks = expand_ranges(checkpoint(tick_ranges), "first_no", "last_no", STEP)
    blocks = split_into_overlapping_blocks(
        ticks.select("pair", STEP, "ts", "price"), max(spans)
    )
    ema_df = add_exponential_moving_averages(
        blocks, ["pair"], _ema_specs("price", spans)
    )
    return ema_df.withColumnRenamed(STEP, "tick_no")


def _ema_specs(value_col: str, spans: Sequence[int]) -> dict[str, tuple[Column, int]]:
    return {f"ema{span}": (F.col(value_col), span) for span in spans}


def _split_into_blocks(
    candles: DataFrame, window_seconds: int, max_span: int
) -> DataFrame:
    row_number_spec = {STEP: (F.sum, F.lit(1))}
    numbered_df = add_running_aggregates(
        assign_time_slices(candles, window_seconds),
        ["pair"],
        ["window_start"],
        row_number_spec,
    )
    return split_into_overlapping_blocks(numbered_df.drop(SLICE_COLUMN), max_span)


def _indicators(
    candles: DataFrame, window_seconds: int, ema_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    spans = [span for _, span in ema_specs.values()]
    window = block_window(["pair"])
    # Include the previous close in the range to capture price gaps between candles.
    true_range = F.expr("greatest(high, last_close) - least(low, last_close)")
    atr_cols = {
        f"atr{span}": F.avg(true_range).over(window.rowsBetween(1 - span, 0))
        for span in spans
    }
    blocks = (
        _split_into_blocks(candles, window_seconds, max(spans))
        .withColumn("last_close", F.lag("close").over(window))
        .withColumns(atr_cols)
    )
    passthrough_cols = [
        name for name in candles.columns if name not in (*ema_specs, *atr_cols)
    ]
    return add_exponential_moving_averages(blocks, ["pair"], ema_specs).select(
        *passthrough_cols, *ema_specs, *atr_cols
    )
