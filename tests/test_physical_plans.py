"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from cellmeter import catalog
from cellmeter.operators.joins import fan_out_join
from cellmeter.operators.ordered import split_hot_keys
from cellmeter.session import overriding

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_lookup_filters_are_pushed_down(plan_of):
    plan = plan_of("subscriber_usage_lookup")
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert "EqualTo(msisdn," in pushed_filters
    assert "GreaterThanOrEqual(usage_date,2024-02-08)" in pushed_filters
    assert "Exchange" not in plan


def test_sessions_prune_columns_and_shuffle_once(plan_of):
    plan = plan_of("tower_sessions")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert read_schema == "struct<event_ts:timestamp,msisdn:string,tower_id:string>"
    assert shuffle_keys(plan) == ["msisdn"]


def test_sessions_shuffle_hot_key_records_only_by_slice(plan_of, split_small_keys):
    hot_record_keys, slice_summary_keys, record_keys, run_keys = shuffle_keys(
        plan_of("tower_sessions")
    )
    assert record_keys == hot_record_keys == "msisdn, slice_no"
    assert slice_summary_keys == "msisdn"
    assert run_keys == "msisdn, run_id, tower_id"


@pytest.mark.parametrize("name", ["top_spenders_daily", "top_sites_by_data_type"])
def test_rankings_apply_partial_limit_before_shuffle(plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(name)


@pytest.mark.parametrize(("name", "objects"), [("rated_usage_records", 1)])
def test_each_json_object_is_parsed_once_without_python_udfs(plan_of, name, objects):
    plan = plan_of(name)
    assert plan.count("regexp_replace(msg_value") == 1
    assert plan.count("from_json(") == objects
    assert "Python" not in plan


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, split_small_keys):
    """Yield a skewed DataFrame in which a third of the rows are duplicates with the same key."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield spark.range(300).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "IF(id % 3 = 0, 0, id) AS position"
        )


def test_fan_out_join_always_uses_salted_join_keys(skewed):
    joined_df = fan_out_join(
        skewed,
        skewed.selectExpr("key", "position AS item"),
        ["key"],
        "item",
        rows_per_salt=5,
    )
    assert (
        re.findall(
            r"SortMergeJoin \[(.*?)\]", re.sub(r"#\d+L?", "", plan_text(joined_df))
        )
        == ["key, _salt"] * 4
    )


def test_split_hot_keys_shuffles_only_hot_key_rows(skewed):
    passthrough_plan, shuffled_plan = plan_text(
        split_hot_keys(skewed, ["key"], "position")
    ).split("Exchange")
    assert "Filter NOT (xxhash64" in passthrough_plan
    assert "Filter (xxhash64" in shuffled_plan
