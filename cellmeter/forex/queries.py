"""Exchange rate reports computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from cellmeter.forex.candles import build_candles, build_gap_filled_candles
from cellmeter.forex.indicators import (
    find_crossovers,
    compute_tick_emas,
    with_indicators,
)
from cellmeter.functions.times import MINUTE
from cellmeter.sources.tables import load
from cellmeter.sources.workspace import checkpoint


def ohlc(spark: SparkSession, data_dir: str, window_seconds: int = MINUTE) -> DataFrame:
    """Return OHLC candles for one window size, without writing a table."""
    return build_candles(load(spark, data_dir, "fx_prices"), window_seconds)


def indicators(
    spark: SparkSession, data_dir: str, window_seconds: int = MINUTE
) -> DataFrame:
    """Return candles with EMA and ATR columns for one window size, without writing a table."""
    return with_indicators(
        checkpoint(ohlc(spark, data_dir, window_seconds)), window_seconds
    )


def fx_candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled one-minute candles for each pair."""
    return build_gap_filled_candles(load(spark, data_dir, "fx_prices"), MINUTE)


def fx_ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which a pair's fast EMA crosses its slow EMA."""
    return find_crossovers(
        build_candles(load(spark, data_dir, "fx_prices"), MINUTE), MINUTE
    )


def fx_tick_level_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick-level EMAs for each pair."""
    return compute_tick_emas(load(spark, data_dir, "fx_prices"))
