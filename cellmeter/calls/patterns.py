"""Detect calling patterns that indicate fraud or heavily used services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate, aggregate_sketches
from cellmeter.operators.ordered import (
    before_row,
    add_running_aggregates,
    split_hot_keys,
)


def overlapping_calls(events: DataFrame) -> DataFrame:
    """Find subscribers who start a call before an earlier one ends. Calls are deduplicated first."""
    calls = events.filter(
        "cdr_type = 'voice' AND msisdn != '' AND event_ts IS NOT NULL AND duration_sec > 0"
    ).select("msisdn", "event_ts", "duration_sec")
    with_busy_until = add_running_aggregates(
        split_hot_keys(calls, ["msisdn"], "event_ts").distinct(),
        ["msisdn"],
        ["event_ts", "duration_sec"],
        {
            "busy_until": (
                F.max,
                F.expr("unix_micros(event_ts) + duration_sec * 1000000L"),
            )
        },
        frame=before_row,
    )
    overlap_ts_sql = "IF(unix_micros(event_ts) < busy_until, event_ts, NULL)"
    return aggregate(
        with_busy_until,
        ["msisdn"],
        calls="count(*)",
        overlapping_calls=f"count({overlap_ts_sql})",
        first_overlap_ts=f"min({overlap_ts_sql})",
        last_overlap_ts=f"max({overlap_ts_sql})",
    ).filter("overlapping_calls > 0")


def find_frequent_destinations(
    events: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find numbers that receive at least ``1 / inverse_support`` of all calls, with estimated counts.

    Builds fixed-size frequent-item sketches in one pass, avoiding a shuffle by number. With sixteen
    counters per potential heavy hitter, the estimation error is under a quarter of the threshold.
    Filtering at three quarters of the threshold therefore retains every heavy hitter and excludes
    all numbers below half the threshold.
    """
    destinations = events.filter("cdr_type = 'voice'").selectExpr(
        "other_meta['dest_nr'] AS dest_nr"
    )
    estimates = aggregate_sketches(
        destinations.filter("dest_nr != ''"),
        [],
        top=f"approx_top_k(dest_nr, {2 * inverse_support}, {16 * inverse_support})",
        total_calls="count(*)",
    )
    return estimates.selectExpr(
        "inline(top) AS (dest_nr, est_calls)", "total_calls"
    ).filter(f"est_calls * {4 * inverse_support} >= total_calls * 3")
