"""Tests for feed, tower and usage queries using small synthetic inputs and hand-computed results."""

from datetime import UTC, datetime

from tests.builders import (
    ABSENT,
    at,
    make_data_record,
    make_message_rows,
    make_voice_record,
)
from tests.compare import assert_rows

MONDAY, TUESDAY = at().date(), at(days=1).date()


def call(start_sec, duration_sec, msisdn="1", tower="A"):
    return at(start_sec), msisdn, "voice", None, duration_sec, None, tower


def make_tower_event(msisdn, tower, **time_offset):
    return {"msisdn": msisdn, "tower_id": tower, "event_ts": at(**time_offset)}


def test_ingest_metrics_classify_messages_by_first_delivery(query):
    first_deliveries = make_message_rows(
        "cdr_data", [make_data_record(), "{"]
    ) + make_message_rows("cdr-voice", [make_voice_record()], 2)
    later_deliveries = [
        first_deliveries[0] | {"arrival_seq": 8, "msg_offset": 1},
        first_deliveries[0] | {"arrival_seq": 9, "topic": "x"},
    ]
    assert_rows(
        query("cdr_ingest_metrics", cdr_messages=later_deliveries + first_deliveries),
        [(5, 1, 4, 1, 1, 2)],
    )


def test_unified_records(query):
    data_records = [
        make_data_record(data_type=ABSENT, down_bytes=ABSENT, tower_id=7, dest_nr="9"),
        make_data_record(msisdn=""),
    ]
    voice_records = [
        make_voice_record(
            call_type=ABSENT, call_duration_sec=3_000_000_000, dest_nr=8, up_bytes=5
        )
    ]
    deliveries = make_message_rows("cdr_data", data_records) + make_message_rows(
        "cdr_voice", voice_records, 2
    )
    assert_rows(
        query("unify_cdr_feeds", cdr_messages=deliveries),
        [
            (
                at(hours=10),
                "100",
                "data",
                None,
                None,
                1,
                "7",
                "unknown",
                None,
                None,
                None,
            ),
            (
                at(hours=10),
                "100",
                "voice",
                "voice",
                3_000_000_000,
                None,
                None,
                None,
                None,
                None,
                "8",
            ),
        ],
    )


def test_offset_gaps(query):
    deliveries = [("t", 0, offset) for offset in (9, 3, 3, 4, 6)] + [
        ("t", 1, 5),
        ("T", 0, 7),
    ]
    gaps_df = query("feed_offset_gaps", crm_messages=deliveries)
    assert_rows(
        gaps_df, [("crm_messages", "t", 0, 5, 5, 1), ("crm_messages", "t", 0, 7, 8, 2)]
    )


def test_overlap_detection_checks_all_earlier_calls_and_ignores_duplicates(query):
    calls = [
        call(0, 100),
        call(10, 1),
        call(50, 1),
        call(100, 1),
        *[call(0, 9, "2")] * 2,
    ]
    assert_rows(
        query("overlapping_calls", cdr_events=calls), [("1", 4, 2, at(10), at(50))]
    )


def test_handovers_within_30_minutes(query):
    tower_visits = [
        ("A", 0),
        ("B", 1800.9),
        ("B", 1800.9),
        ("A", 1801),
        ("C", 1802),
        ("A", 3603),
    ]
    records = [
        make_tower_event("1", tower, seconds=seconds) for tower, seconds in tower_visits
    ] + [make_tower_event("2", "B"), make_tower_event("2", "A")]
    assert_rows(
        query("tower_handover_flows", cdr_events=records),
        [
            ("A", "B", 2, 1, 2, 2 / 3),
            ("B", "A", 1, 0, 1, 1.0),
            ("A", "C", 1, 0, 1, 1 / 3),
        ],
    )


def test_commute_matrix_counts_distinct_dates_and_excludes_weekends(query):
    records = [
        *[make_tower_event("1", "busy", hours=hour) for hour in (0, 1, 20)],
        *[make_tower_event("1", "home", days=day, hours=5.9) for day in (1, 2)],
        *[make_tower_event("1", tower, hours=9) for tower in ("9", "10")],
        *[
            make_tower_event("2", "A", hours=16.9),
            make_tower_event("3", "A", days=5, hours=10),
            make_tower_event("3", "A", hours=17),
        ],
    ]
    assert_rows(
        query("tower_commute_matrix", cdr_events=records),
        [("home", "10", 1), (None, "A", 1)],
    )


def test_cohorts_ignore_timestamps_reset_to_epoch(query):
    records = [
        make_tower_event("1", "A"),
        make_tower_event("1", "B"),
        make_tower_event("1", "A", days=2),
        make_tower_event("2", "A"),
        make_tower_event("3", "A", days=1),
    ]
    records += [(datetime(1970, 1, 1, tzinfo=UTC), "3"), make_tower_event("", "A")]
    assert_rows(
        query("subscriber_retention_cohorts", cdr_events=records),
        [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 2, 1, 2, 0.5), (TUESDAY, 0, 1, 1, 1.0)],
    )


def test_sites_are_ranked_by_bytes_and_then_host(query):
    visits = [
        ("HTTPS://WWW.B.example:80/x", "1", 5),
        ("http://b.example?q", None, None),
        ("http://a.example#f", "1", 5),
        ("http://www.www.c", "1", 9),
        ("ftp://a.example", "1", 99),
        ("http:///x", "1", 99),
    ]
    records = [
        {
            "cdr_type": "data",
            "msisdn": msisdn,
            "bytes": num_bytes,
            "other_meta": {"website_url": url},
        }
        for url, msisdn, num_bytes in visits
    ]
    assert_rows(
        query("top_sites_by_data_type", cdr_events=records),
        [
            ("unknown", 1, "www.c", 9, 1, 1),
            ("unknown", 2, "a.example", 5, 1, 1),
            ("unknown", 3, "b.example", 5, 2, 1),
        ],
    )


def test_quality_profile(query):
    records = [
        call(0, None),
        call(0, -1, tower=""),
        (at(1), "+1", "VOICE", None, -1, None, "A"),
        (),
        (),
    ]
    assert_rows(
        query("cdr_quality_profile", cdr_events=records),
        [(MONDAY, 3, 0, 1, 1, 1, 1, 1, 1), (None, 2, 2, 0, 2, 2, 0, 0, 1)],
    )


def test_deduplication_ignores_map_order_and_distinguishes_empty_from_null(query):
    maps = [{"a": "1", "b": None}, {"b": None, "a": "1"}, {}, None, None]
    compacted_df = query(
        "cdr_dedup_compaction", cdr_events=[{"other_meta": meta} for meta in maps]
    )
    assert_rows(
        compacted_df.select("meta_entries", "copies"),
        [([("a", "1"), ("b", None)], 2), ([], 1), (None, 2)],
    )
