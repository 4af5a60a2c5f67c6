"""OHLC candles: the open, high, low and close price per currency pair and tumbling window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.numbers import is_finite
from cellmeter.functions.times import window_start
from cellmeter.operators.joins import expand_ranges
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import split_by_period, add_lagged_rows
from cellmeter.sources.workspace import checkpoint

CANDLE_KEY = ["pair", "window_start"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
CANDLE_SCHEMA = {"pair": "string", "window_start": "timestamp"} | dict.fromkeys(
    [*PRICE_COLUMNS, "volume"], "double"
)

_WINDOWS_PER_SLICE = 10_080

_MERGE_AGGREGATES = {
    "first": "min(first)",
    "high": "max(high)",
    "low": "min(low)",
    "last": "max(last)",
    "volume": "sum(volume)",
}


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows that have a pair, a timestamp and a finite price."""
    return prices.filter("pair IS NOT NULL AND ts IS NOT NULL").filter(
        is_finite("price")
    )


def partial_candle_aggregates(tie_break_cols: Sequence[str] = ()) -> dict[str, str]:
    """Return the SQL aggregates for a partial candle.

    Timestamp ties are broken by ``tie_break_cols``, then by price.
    """
    tick_sql = f"IF(price IS NULL, NULL, struct({', '.join(['ts', *tie_break_cols, 'price'])}))"
    return {
        "first": f"min({tick_sql})",
        "high": "max(price)",
        "low": "min(price)",
        "last": f"max({tick_sql})",
        "volume": "sum(volume)",
    }


def build_partial_candles(
    prices: DataFrame, window_seconds: int, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Build partial candles, which keep their first and last tick timestamps so they can be merged.

    A row without a finite price contributes only its volume, so a partial candle may have no price yet.
    """
    windowed_df = prices.filter("pair IS NOT NULL AND ts IS NOT NULL").withColumns(
        {
            "price": F.when(is_finite("price"), F.col("price")),
            "window_start": window_start("ts", window_seconds),
        }
    )
    return aggregate(
        windowed_df, CANDLE_KEY, **partial_candle_aggregates(tie_break_cols)
    )


def merge_partial_candles(partial_candles: DataFrame, window_seconds: int) -> DataFrame:
    """Merge partial candles at the same window size (for late data) or roll them up to a multiple of it."""
    start = window_start("window_start", window_seconds).alias("window_start")
    return aggregate(partial_candles, ["pair", start], **_MERGE_AGGREGATES)


def finalize_candles(partial_candles: DataFrame) -> DataFrame:
    """Project partial candles onto ``CANDLE_SCHEMA``, dropping those without a price."""
    return partial_candles.filter("high IS NOT NULL").selectExpr(
        *CANDLE_KEY,
        "first.price AS open",
        "high",
        "low",
        "last.price AS close",
        "volume",
    )


def build_candles(
    prices: DataFrame, window_seconds: int, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one candle for each pair and window with at least one finite price."""
    return finalize_candles(
        build_partial_candles(prices, window_seconds, tie_break_cols)
    )


def assign_time_slices(candles: DataFrame, window_seconds: int) -> DataFrame:
    """Assign candles to time slices for ``operators.ordered`` (one week each for one-minute candles)."""
    return split_by_period(candles, "window_start", window_seconds * _WINDOWS_PER_SLICE)


def build_gap_filled_candles(prices: DataFrame, window_seconds: int) -> DataFrame:
    """Build a candle with a ``ticks`` count for every window between a pair's first and last price.

    Empty windows are forward-filled with the previous close.
    """
    candles = checkpoint(
        build_candles(
            filter_valid_prices(prices).withColumn("volume", F.lit(1)), window_seconds
        )
    )
    lagged_df = add_lagged_rows(
        assign_time_slices(candles, window_seconds),
        ["pair"],
        ["window_start"],
        ["close"],
    )
    gaps = lagged_df.selectExpr(
        "pair",
        "previous.close AS price",
        f"unix_seconds(previous.window_start) DIV {window_seconds} + 1 AS first_no",
        f"unix_seconds(window_start) DIV {window_seconds} - 1 AS last_no",
    ).filter("first_no <= last_no")
    gap_candles = expand_ranges(
        checkpoint(gaps), "first_no", "last_no", "window_no"
    ).selectExpr(
        "pair",
        f"timestamp_seconds(window_no * {window_seconds}) AS window_start",
        *(f"price AS {name}" for name in PRICE_COLUMNS),
        "0L AS volume",
    )
    return candles.unionByName(gap_candles).withColumnRenamed("volume", "ticks")
