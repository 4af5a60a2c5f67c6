"""Test that sketch-based estimates stay within their error bounds."""

import pytest

from cellmeter.calls.patterns import find_frequent_destinations
from cellmeter.calls.queries import approx_heavy_destinations
from cellmeter.usage.behaviour import size_quantiles
from cellmeter.usage.queries import approx_usage_quantiles
from tests.compare import collect_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_usage_quantiles_are_within_tolerance_on_high_volume_day(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(0) AS event_ts",
        "'data' AS cdr_type",
        "0 AS duration_sec",
        "id * 7919 % 1000000 AS bytes",
    )
    (row,) = collect_rows(size_quantiles(events_df))
    assert row[3:] == pytest.approx((500_000, 950_000, 990_000), abs=200)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {row[2] for row in actual} == {total}
    assert {row[0] for row in actual} >= {
        dest_nr for dest_nr in exact_counts if exact_counts[dest_nr] >= total / 1000
    }
    for dest_nr, estimate, _ in actual:
        assert exact_counts[dest_nr] >= total / 2000
        assert abs(estimate - exact_counts[dest_nr]) <= total / 2000


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    destinations_df = spark.range(600_000).selectExpr(
        "string(IF(id % 4 = 0, -floor(sqrt(id / 32)), id)) AS dest_nr"
    )
    events_df = destinations_df.selectExpr(
        "'voice' AS cdr_type", "map('dest_nr', dest_nr) AS other_meta"
    )
    exact_counts = dict(collect_rows(destinations_df.groupBy("dest_nr").count()))
    assert_heavy_hitters(
        collect_rows(find_frequent_destinations(events_df)), exact_counts
    )
