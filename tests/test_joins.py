"""Test keyed operators, and compare skew-aware joins with standard joins."""

import pytest
from pyspark.sql import functions as F

from cellmeter.operators.joins import expand_ranges, fan_out_join
from cellmeter.operators.keyed import latest_per_key, upsert
from cellmeter.operators.skew import HotKeys
from tests.builders import table
from tests.compare import assert_rows, collect_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key", "id"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 300, 2).selectExpr("id AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_matches_standard_join(lopsided, lookup, split_small_keys, how):
    hot_keys = HotKeys.find(lopsided, ["key"])
    assert_rows(
        lopsided.filter(hot_keys.is_hot()).select("key").distinct(), [(0,), (None,)]
    )
    assert hot_keys.parts > 8
    assert_rows(hot_keys.join(lopsided, lookup, how), lopsided.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_standard_join_with_empty_salt_buckets(
    lopsided, lookup, how
):
    joined_df = fan_out_join(lookup, lopsided, ["key"], "id", how, rows_per_salt=1)
    assert_rows(joined_df, lookup.join(lopsided, "key", how))


def test_expand_ranges_distributes_long_range_across_partitions(spark):
    bounds = [(-3, -3), (0, 9), (0, 10), (-5, 994)]
    ranges_df = table(spark, {"low": "bigint", "high": "bigint"}, bounds)
    expanded_df = expand_ranges(ranges_df, "low", "high", "number", chunk=10)
    assert_rows(
        expanded_df,
        [(low, high, n) for low, high in bounds for n in range(low, high + 1)],
    )
    assert (
        len(
            set(
                collect_rows(
                    expanded_df.filter("high = 994").select(F.spark_partition_id())
                )
            )
        )
        == 8
    )


def test_latest_per_key_treats_null_version_as_oldest_and_keeps_whole_row(spark):
    schema = {"key": "string", "version": "int", "value": "string"}
    df = table(
        spark, schema, [("a", None, "old"), ("a", -1, None), (None, None, "only")]
    )
    assert_rows(
        latest_per_key(df, ["key"], ["version"]),
        [("a", -1, None), (None, None, "only")],
    )


def test_upsert_preserves_insert_only_columns_and_prefers_existing_rows_on_ties(spark):
    schema = {"key": "int", "owner": "string", "name": "string", "version": "int"}
    existing_df = table(spark, schema, [(1, None, "stored", 5), (2, "x", "stored", 5)])
    changes = [(1, "y", "older", 4), (1, "y", "newer", 6), (2, "y", "again", 5)]
    changes += [(3, "q", None, 2), (3, "p", "n", 1)]
    assert_rows(
        upsert(
            existing_df,
            table(spark, schema, changes),
            ["key"],
            ["version"],
            insert_only=["owner"],
        ),
        [(1, None, "newer", 6), (2, "x", "stored", 5), (3, "p", None, 2)],
    )
