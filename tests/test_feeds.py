"""Test feed decoding and message deduplication. The malformed messages are synthetic."""

import json
from cellmeter.feeds.deliveries import classify_by_high_water_mark, claim_new_messages
from cellmeter.feeds.records import decode_messages, get_valid_records
from cellmeter.schemas import SEQUENCED_MESSAGES
from cellmeter.sources.store import Store
from cellmeter.sources.tables import load
from tests.builders import (
    ABSENT,
    at,
    make_data_record,
    messages,
    table,
    make_voice_record,
)
from tests.compare import assert_rows, collect_rows


def collect_in_offset_order(df, *columns):
    return [
        row[0] if len(row) == 1 else row
        for row in collect_rows(df.orderBy("msg_offset").select(*columns))
    ]


def make_deliveries(spark, offsets):
    return table(
        spark,
        SEQUENCED_MESSAGES,
        [(seq, "t", 0, offset) for seq, offset in enumerate(offsets)],
    )


def test_missing_counts_default_to_zero_and_null_or_invalid_counts_are_rejected(spark):
    counts = [12, "12", ABSENT, None, "", "x", 1.5, "1.5"]
    decoded_df = decode_messages(
        messages(spark, "cdr_data", [make_data_record(up_bytes=n) for n in counts])
    )
    assert collect_in_offset_order(decoded_df, "up_bytes") == [12, 12, 0, *[None] * 5]
    assert (
        collect_in_offset_order(decoded_df, "reject_reason")
        == [None] * 3 + ["bad_count"] * 5
    )


def test_reports_first_applicable_reject_reason(spark):
    cases = [
        ("[]", "bad_json"),
        (make_voice_record(call_duration_sec="x", msisdn=None), "bad_count"),
        (make_voice_record(msisdn="", start_time="noon"), "missing_field"),
        (make_voice_record(call_type=None), "missing_field"),
        (make_data_record(), "missing_field"),
        (make_voice_record(msisdn=[]), "missing_field"),
        (make_voice_record(call_duration_sec=True), "bad_count"),
        (make_voice_record(start_time=False), "bad_time"),
        (
            f"{json.dumps(make_voice_record())},{json.dumps(make_voice_record())}]",
            "bad_json",
        ),
        (make_voice_record(start_time="2024"), "bad_time"),
        (make_voice_record(call_type="", up_bytes="another feed's field"), None),
    ]
    decoded_df = decode_messages(
        messages(spark, "cdr-voice", [value for value, _ in cases])
    )
    assert collect_in_offset_order(decoded_df, "reject_reason") == [
        reason for _, reason in cases
    ]
    unknown_topic_df = decode_messages(
        messages(spark, "CDR_VOICE", ["{", make_voice_record()])
    )
    assert collect_in_offset_order(unknown_topic_df, "reject_reason") == [
        "bad_json",
        "unknown_topic",
    ]


def test_applies_defaults_casts_numeric_msisdn_and_ignores_utc_offset(spark):
    record = make_data_record(
        msisdn=100, data_type=ABSENT, event_datetime="2024-02-19T23:30:00-09:30"
    )
    decoded_df = get_valid_records(messages(spark, "cdr_data", [record]))
    assert_rows(
        decoded_df.select("msisdn", "usage_type", "event_ts"),
        [("100", "unknown", at(hours=23.5))],
    )


def test_high_water_mark_drops_out_of_order_messages(spark):
    classified_df = classify_by_high_water_mark(
        make_deliveries(spark, [0, 2, 2, 1, 1, 3])
    ).orderBy("arrival_seq")
    assert collect_rows(classified_df.select("high_water", "verdict")) == [
        (-1, "kept"),
        (0, "kept"),
        (2, "redelivered"),
        (2, "overtaken"),
        (2, "redelivered"),
        (2, "kept"),
    ]


def test_each_offset_is_claimed_once_across_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    batches = [
        ([0, 63, 63, 2**40, -1], [-1, 0, 63, 2**40]),
        ([62, 63, 64, 2**40, -1], [62, 64]),
        ([0, 62], []),
    ]
    for offsets, new_offsets in batches:
        with store.update() as update:
            assert (
                collect_in_offset_order(
                    claim_new_messages(update, make_deliveries(spark, offsets)),
                    "msg_offset",
                )
                == new_offsets
            )
