"""Tests for schemas, table I/O, Kafka topics, JDBC configuration and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cellmeter.schemas import (
    BILLABLE_USAGE,
    CDR_EVENTS,
    CDR_FILES,
    MESSAGES,
    MissingColumnsError,
    conform_to_schema,
)
from cellmeter.sources.jdbc import get_jdbc_url
from cellmeter.sources.landing import parse_file_records
from cellmeter.sources.tables import load, read_table, replace_table
from cellmeter.sources.topics import Broker, from_kafka_columns, to_kafka_columns
from cellmeter.sources.workspace import checkpoint, get_shared_folder
from tests.builders import at, make_events, table
from tests.compare import assert_rows


@pytest.fixture
def unconfigured_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_conform_to_schema_widens_types_and_adds_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        make_events(spark, [{"duration_sec": 5}]), BILLABLE_USAGE, ["unit_price_zar"]
    )
    assert conformed_df.dtypes == list(BILLABLE_USAGE.items())
    assert_rows(
        conform_to_schema(conformed_df, BILLABLE_USAGE),
        [(at(0), "100", "voice", 5, None, None)],
    )


def test_conform_to_schema_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        conform_to_schema(
            make_events(spark, []).drop("msisdn", "bytes"),
            BILLABLE_USAGE,
            ["unit_price_zar"],
        )
    assert exc_info.value.missing == ["msisdn", "bytes"]


def test_replaced_table_is_readable_by_location_after_drop(spark, tmp_path):
    table_name = "prepared.numbers"
    replace_table(spark.range(5), table_name, str(tmp_path))
    assert_rows(replace_table(spark.range(2), table_name, str(tmp_path)), [(0,), (1,)])
    spark.sql(f"DROP TABLE {table_name}")
    assert_rows(
        read_table(spark, table_name, {"id": "bigint"}, str(tmp_path)), [(0,), (1,)]
    )


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_does_not_fall_back_to_local_defaults(unconfigured_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_cluster)
    with pytest.raises(RuntimeError, match="databaseUrl"):
        get_jdbc_url(unconfigured_cluster)


def test_broker_requires_exactly_one_of_bootstrap_servers_or_path():
    with pytest.raises(ValueError, match="either"):
        Broker()
    with pytest.raises(ValueError, match="either"):
        Broker(bootstrap_servers="broker:9092", path="topics")


def test_converts_from_and_to_kafka_columns(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('é') AS value, 'cdr_data' AS topic, 2 AS partition,
                  7L AS offset, TIMESTAMP '2024-02-19 00:00:00' AS timestamp, 0 AS timestampType"""
    )
    messages_df = from_kafka_columns(kafka_df)
    assert messages_df.dtypes == list(MESSAGES.items())
    assert_rows(messages_df, [("cdr_data", 2, 7, at(0), "k", "é")])

    outgoing_df = to_kafka_columns(
        messages_df.selectExpr("topic", "msg_key", "msg_value", "'a.csv' AS file_name")
    )
    assert outgoing_df.columns == ["topic", "key", "value", "headers"]
    assert_rows(outgoing_df, [("cdr_data", "k", "é", [("file_name", b"a.csv")])])


def test_kafka_round_trip_preserves_explicit_offset(spark):
    message_df = spark.sql(
        "SELECT 't' AS topic, 'k' AS msg_key, 'v' AS msg_value, 41L AS msg_offset"
    )
    received_df = to_kafka_columns(message_df).selectExpr(
        "*", "2 AS partition", "7L AS offset", "now() AS timestamp"
    )
    assert_rows(
        from_kafka_columns(received_df).select("partition_no", "msg_offset"), [(-1, 41)]
    )


def test_load_does_not_downcast_bigint_duration(spark, tmp_path):
    events_df = table(
        spark,
        {**CDR_EVENTS, "duration_sec": "bigint"},
        [{"duration_sec": 3_000_000_000}],
    )
    events_df.write.parquet(f"{tmp_path}/cdr_events.parquet")
    assert_rows(load(spark, str(tmp_path), "cdr_events"), events_df)


def test_duplicate_csv_column_keeps_last_value(spark):
    files_df = table(spark, CDR_FILES, [("a.csv", at(0), "\nx,y,x\r\n1,2,3,4\n\n5,6")])
    fields_df = parse_file_records(files_df).selectExpr("to_json(fields)")
    assert_rows(fields_df, [('{"x":"3","y":"2"}',), ('{"x":null,"y":"6"}',)])
