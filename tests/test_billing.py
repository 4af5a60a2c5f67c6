"""Test spend limits and rankings against hand-calculated results."""

from cellmeter.billing.spend import find_limit_breaches, get_top_spenders
from tests.builders import at, make_events, table
from tests.compare import assert_rows


def test_limit_breach_is_detected_without_floating_point_error(spark):
    usage_df = make_events(
        spark, [{"event_ts": at(second), "duration_sec": 6} for second in range(10)]
    )
    opening_balances_df = table(spark, {"msisdn": "string", "units": "bigint"}, [])
    assert_rows(
        find_limit_breaches(usage_df, opening_balances_df, [1, 2]),
        [("100", 1, at(9), 1.0)],
    )


def test_equal_voice_and_data_spend_is_ranked_by_msisdn(spark):
    data_usage = {"cdr_type": "data", "bytes": 3 * 10**8}
    voice_usage = {"duration_sec": 882}
    usage_df = make_events(
        spark,
        [
            {"msisdn": "1", **data_usage},
            {"msisdn": "2", **voice_usage},
            {"msisdn": "3", **data_usage},
        ],
    )
    assert_rows(
        get_top_spenders(usage_df).select("spend_rank", "msisdn"),
        [(1, "1"), (2, "2"), (3, "3")],
    )
