"""Builders for small test input tables. All numbers, names and messages in tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import CDR_EVENTS, SEQUENCED_MESSAGES, Schema

START = datetime(2024, 2, 19, tzinfo=UTC)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``START``, which is 00:00 UTC on a Monday."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=False))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build unified CDR events, defaulting to voice calls for one subscriber on one tower."""
    defaults = {
        "event_ts": START,
        "msisdn": "100",
        "cdr_type": "voice",
        "tower_id": "A",
    }
    return table(spark, CDR_EVENTS, ({**defaults, **row} for row in rows))


def make_message_rows(
    topic: str, values: Iterable, first_offset: int = 0
) -> list[dict]:
    """Build messages with consecutive offsets on one partition. Mappings are JSON-encoded; strings are unchanged."""
    return [
        {
            "arrival_seq": offset,
            "topic": topic,
            "partition_no": 0,
            "msg_offset": offset,
            "broker_ts": at(offset),
            "msg_value": as_json(value) if isinstance(value, Mapping) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def messages(spark: SparkSession, topic: str, values: Iterable) -> DataFrame:
    return table(spark, SEQUENCED_MESSAGES, make_message_rows(topic, values))


def as_json(fields: Mapping) -> str:
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def make_data_record(**overrides) -> dict:
    defaults = {"msisdn": "100", "up_bytes": 1, "down_bytes": 2, "data_type": "text"}
    return {**defaults, "event_datetime": "2024-02-19 10:00:00", **overrides}


def make_voice_record(**overrides) -> dict:
    defaults = {"msisdn": "100", "call_type": "voice", "call_duration_sec": 30}
    return {**defaults, "start_time": "2024-02-19 10:00:00", **overrides}


def make_tick(**overrides) -> dict:
    defaults = {
        "pair_name": "QORZAR",
        "bid_price": 1.5,
        "ask_price": 1.6,
        "spread": 0.1,
    }
    return {**defaults, "timestamp": "2024-02-19 09:00:00", **overrides}


def change(
    source_table: str, op: str, image: Mapping | None, before: Mapping | None = None
) -> dict:
    images = (
        {"before": image, "after": None}
        if op == "d"
        else {"before": before, "after": image}
    )
    return {
        **images,
        "source": {"table": source_table},
        "op": op,
        "ts_ms": 1708300800123,
    }
