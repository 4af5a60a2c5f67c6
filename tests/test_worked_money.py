"""Tests for billing and exchange-rate queries using small synthetic inputs and hand-computed results."""

import json
from datetime import date
from decimal import Decimal
from cellmeter.sources.tables import load
from tests.builders import at
from tests.compare import assert_rows

NAN, INFINITY = float("nan"), float("inf")
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def test_reconciliation_is_null_safe_and_returns_only_mismatches(query):
    cdr_events = [(at(0), "1", "voice", None, 60)] * 2 + [
        (None, None, "data", None, 9, 5),
        (at(0), "2", "sms"),
    ]
    billed_usage = [
        (at(0), "1", "voice", 60),
        (None, None, "data", None, 5),
        (at(days=1), "1", "data", None, 10**9),
    ]
    assert_rows(
        query(
            "billing_reconciliation", cdr_events=cdr_events, billable_usage=billed_usage
        ),
        [
            ("1", at().date(), "voice", 2, 1, 120, 60, 1.0),
            ("1", at(days=1).date(), "data", 0, 1, 0, 10**9, -49.0),
        ],
    )


def test_rerating_excludes_months_with_zero_net_data_usage(query):
    daily_usage = [
        ("1", date(2024, 2, 29), "text", 2**29, None, 0, None),
        ("1", FEBRUARY, "video", None, 2**29, 0, 7.0),
        ("1", MARCH, "text", 5, -5, 0, 1.0),
    ]
    expected = ("1", FEBRUARY, 2**30, 7.0, 49.0, 52.613349376, 3.613349376)
    assert_rows(query("tariff_rerating", daily_usage_store=daily_usage), [expected])


def test_statements_round_half_away_from_zero_and_carry_forward_rounded_balances(query):
    # Five million bytes cost 0.245 ZAR.
    usage = [
        (at(-1, days=11), "1", "data", None, 5_000_000),
        (at(0), "1", "voice", 1),
        (at(days=11), "1", "data", None, -5_000_000),
        (None, "1", "voice", 600),
        (at(0), "", "voice", 600),
    ]
    statements_df = query(
        "monthly_subscriber_statements",
        billable_usage=usage,
        crm_accounts=[(7, "A", "a@x", "1")],
    )
    assert_rows(
        statements_df.select(
            "month_start",
            "email",
            "voice_zar",
            "data_zar",
            "opening_zar",
            "closing_zar",
        ),
        [
            (FEBRUARY, "a@x", *map(Decimal, ["0.02", "0.25", "0.00", "0.27"])),
            (MARCH, "a@x", *map(Decimal, ["0.00", "-0.25", "0.27", "0.02"])),
        ],
    )


def test_peak_spend_uses_24_clock_hours_and_breaks_ties_by_earliest_window(query):
    calls = [(0, 60), (23.99, 120), (24, 60), (100, 180)]
    usage = [
        (at(hours=hour), "1", "voice", duration_sec) for hour, duration_sec in calls
    ]
    assert_rows(
        query("peak_24h_spend", billable_usage=usage),
        [("1", at(hours=23), 3.0, 2, 7.0)],
    )


def test_hourly_rates_are_not_forward_filled(query):
    prices = [
        *[
            ("QORZAR", at(5), 1.0),
            ("QORZAR", at(5), 2.0),
            ("QORZAR", at(4), 9.0),
            ("QORZAR", at(6), NAN),
        ],
        *[("VELQOR", at(3600), 0.0), ("qorzar", at(7200), 1.0), ("QORZAR", None, 1.0)],
    ]
    assert_rows(
        query("hourly_fx_rates", fx_prices=prices),
        [(at(0), 2.0, None), (at(3600), None, 0.0)],
    )


def test_candle_gaps_are_forward_filled_with_last_close(query):
    prices = [
        ("P", at(0), 3.0),
        ("P", at(0), 1.0),
        ("P", at(59), 2.0),
        ("P", at(60), INFINITY),
        ("P", at(180), 5.0),
    ]
    assert_rows(
        query("fx_candles_gap_filled", fx_prices=prices).drop("pair"),
        [
            (at(0), 1.0, 3.0, 1.0, 2.0, 3),
            (at(60), 2.0, 2.0, 2.0, 2.0, 0),
            (at(120), 2.0, 2.0, 2.0, 2.0, 0),
            (at(180), 5.0, 5.0, 5.0, 5.0, 1),
        ],
    )


def test_initial_ema_divergence_is_not_a_crossover(query):
    # With smoothing factors 2/9 and 1/11, the EMAs are (0, 0), then (22, 9), then (-44/9, -9/11).
    prices = [
        ("P", at(0), 0.0),
        ("P", at(60), 99.0),
        ("P", at(60), 500.0),
        ("P", at(6000), -99.0),
    ]
    assert_rows(
        query("fx_ema_crossovers", fx_prices=prices),
        [("P", at(6000), "down", -99.0, -44 / 9, -9 / 11)],
    )


def test_ema_updates_per_tick_and_breaks_timestamp_ties_by_price(query):
    prices = [
        ("P", at(0), 99.0),
        ("P", at(0), 0.0),
        ("P", at(0), 99.0),
        ("P", at(1), NAN),
        ("Q", at(5), 7.0),
    ]
    assert_rows(
        query("fx_tick_level_ema", fx_prices=prices).select(
            "pair", "tick_no", "ema8", "ema21"
        ),
        [
            ("P", 1, 0.0, 0.0),
            ("P", 2, 22.0, 9.0),
            ("P", 3, 352 / 9, 189 / 11),
            ("Q", 1, 7.0, 7.0),
        ],
    )


def test_published_prices(query):
    prices = [
        ("P", at(59.5), 0.1 + 0.2, NAN),
        ("P", at(0), INFINITY, 1.0),
        (None, at(0), 1.0, 1.0),
    ]
    (message,) = query("publish_price_messages", fx_prices=prices).collect()
    assert message.msg_key == "P-2024-02-19 00:00"
    expected_payload = {
        "pair": "P",
        "ts": "2024-02-19 00:00:59.500000",
        "price": 0.1 + 0.2,
        "volume": None,
    }
    assert json.loads(message.msg_value) == expected_payload


def test_screening_uses_median_of_distinct_prices_and_inclusive_bounds(query):
    quotes = [1.9, 2.0, 4.0, 5.0, 8.0, *[8.1] * 9]
    prices = [
        *(("P", at(0), price) for price in quotes),
        ("P", at(1), 0.0),
        ("P", at(1), NAN),
        ("P", None, 0.0),
    ]
    assert_rows(
        query("fx_price_screening", fx_prices=prices).select(
            "price", "local_median", "status"
        ),
        [
            *(
                (price, 4.0, "accepted" if 2 <= price <= 8 else "spike")
                for price in quotes
            ),
            *[
                (0.0, None, "bad_price"),
                (NAN, None, "bad_price"),
                (0.0, None, "incomplete"),
            ],
        ],
    )
