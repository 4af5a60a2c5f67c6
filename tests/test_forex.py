"""Test candles and indicators against hand-calculated results and a reference implementation."""

from random import Random
from string import ascii_uppercase
from cellmeter.forex.candles import (
    CANDLE_SCHEMA,
    build_candles,
    build_partial_candles,
    finalize_candles,
    merge_partial_candles,
)
from cellmeter.forex.indicators import with_indicators
from cellmeter.schemas import FX_PRICES
from tests.builders import at, table
from tests.compare import assert_rows, collect_rows


def test_open_and_close_use_timestamp_order(spark):
    prices = [
        ("P", at(second), price, 1.0)
        for second, price in [(2, 1.0), (3, 2.0), (0, 3.0), (1, 5.0)]
    ]
    assert_rows(
        build_candles(table(spark, FX_PRICES, prices), 60),
        [("P", at(0), 3.0, 5.0, 1.0, 2.0, 4.0)],
    )


def test_hourly_volume_includes_minutes_without_valid_price(spark):
    prices_df = table(
        spark, FX_PRICES, [("P", at(0), float("nan"), 5.0), ("P", at(60), 2.0, None)]
    )
    partial_candles_df = build_partial_candles(prices_df, 60)
    assert_rows(
        finalize_candles(partial_candles_df), [("P", at(60), 2.0, 2.0, 2.0, 2.0, None)]
    )
    assert_rows(
        finalize_candles(merge_partial_candles(partial_candles_df, 3600)),
        [("P", at(0), 2.0, 2.0, 2.0, 2.0, 5.0)],
    )


def test_indicators_ignore_time_gaps(spark):
    candles = [
        ("P", at(0), 10, 12, 9, 11),
        ("P", at(days=30), 19, 20, 18, 19),
        ("P", at(days=900), 12, 13, 11, 12),
    ]
    result_df = with_indicators(table(spark, CANDLE_SCHEMA, candles), 60).select(
        "open", "ema8", "atr8"
    )
    assert_rows(result_df, [(10.0, 10.0, 3.0), (19.0, 12.0, 6.0), (12.0, 12.0, 20 / 3)])


def test_indicators_match_sequential_reference_on_long_series(spark):
    rng = Random(0)
    prices = [
        ("P", at(rng.randrange(2_000_000)), rng.uniform(1, 2), 1.0)
        for _ in range(30_000)
    ]
    candles_df = build_candles(table(spark, FX_PRICES, prices), 60)
    expected, true_ranges = [], []
    for candle in sorted(collect_rows(candles_df)):
        _, _, open_price, high, low, _, _ = candle
        prev_close, _, fast_ema, slow_ema = (
            expected[-1][5:9] if expected else (high, None, open_price, open_price)
        )
        true_ranges.append(
            max(high - low, abs(high - prev_close), abs(low - prev_close))
        )
        emas = (
            fast_ema + (open_price - fast_ema) * 2 / 9,
            slow_ema + (open_price - slow_ema) * 2 / 22,
        )
        expected.append(
            (
                *candle,
                *emas,
                *(sum(true_ranges[-n:]) / len(true_ranges[-n:]) for n in (8, 21)),
            )
        )
    assert len(expected) > 8000
    assert_rows(with_indicators(candles_df, 60), expected)
