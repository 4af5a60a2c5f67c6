"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries or restarts."""

import shutil
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellmeter.feeds.quarantine import QUARANTINE_LOG
from cellmeter.plans import usage_lookup
from cellmeter.schemas import CDR_EVENTS, SEQUENCED_MESSAGES, MissingColumnsError
from cellmeter.sources.files import Folder
from cellmeter.sources.store import Store
from cellmeter.sources.tables import table_path
from cellmeter.sources.topics import Broker, read_published
from cellmeter.streaming import (
    cdr_archive,
    crm_replica,
    daily_usage,
    file_ingest,
    queries,
    tick_history,
    tower_sessions,
    usage_summary,
)
from tests.builders import (
    arrow_table,
    at,
    change,
    make_data_record,
    make_message_rows,
    make_tick,
    make_voice_record,
)
from tests.compare import assert_rows, collect_rows

NUM_BATCHES = 3


def in_arrival_order(table_name: str, rows: pa.Table) -> pa.Table:
    """Simulate the arrival order each feed allows: random, up to 30 minutes out of order, or sorted."""
    rng = np.random.default_rng(0)
    if table_name in ("tick_messages", "crm_messages"):
        return rows.take(rng.permutation(len(rows)))
    order_column, max_delay_us = {
        "cdr_messages": ("arrival_seq", 0),
        "billable_usage": ("event_ts", 0),
        "cdr_events": ("event_ts", 1800 * 10**6),
        "fx_prices": ("ts", 1800 * 10**6),
    }[table_name]
    sort_keys = rows[order_column].cast("int64").fill_null(0).to_numpy()
    return rows.take(
        np.argsort(sort_keys + rng.integers(0, max_delay_us + 1, len(rows)))
    )


def split_into_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    rows = in_arrival_order(table_name, pq.read_table(table_path(data_dir, table_name)))
    boundaries = [
        len(rows) * batch_index // NUM_BATCHES for batch_index in range(NUM_BATCHES)
    ]
    if table_name == "billable_usage":
        timestamps = rows["event_ts"].to_pylist()
        boundaries = [timestamps.index(timestamps[boundary]) for boundary in boundaries]
    return [
        rows[start:end]
        for start, end in zip(boundaries, [*boundaries[1:], len(rows)], strict=True)
    ]


def write_input_batch(folder: Path | str, rows: pa.Table) -> None:
    folder = Path(folder)
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def make_stream_paths(tmp_path: Path) -> dict:
    return {
        "output_path": str(tmp_path / "out"),
        "checkpoint_path": str(tmp_path / "progress"),
    }


@contextmanager
def crash_at_commit(monkeypatch, after: bool, store: str = ""):
    """Inject a failure immediately before or after the job's next commit."""
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        is_commit = name.startswith("_versions") and folder.path.endswith(store)
        if after or not is_commit:
            original_create_text(folder, name, text)
        if is_commit:
            raise OSError("staged crash")

    expect_crash = pytest.raises(
        (StreamingQueryException, OSError), match="staged crash"
    )
    with monkeypatch.context() as patch, expect_crash:
        patch.setattr(Folder, "create_text", failing_create_text)
        yield


def test_daily_usage_accounts_for_all_deliveries_and_recovers_from_checkpoint_loss(
    spark, tmp_path
):
    topics_dir = tmp_path / "topics"
    settings = daily_usage.Settings(
        source=Broker(path=str(topics_dir)), **make_stream_paths(tmp_path)
    )
    calls = make_message_rows(
        "cdr-voice", [make_voice_record(), make_voice_record(call_duration_sec=90), "{"]
    )
    write_input_batch(topics_dir, arrow_table(SEQUENCED_MESSAGES, calls + calls[:1]))
    (last_updated_row,) = collect_rows(
        daily_usage.run(spark, settings).select("last_updated")
    )

    write_input_batch(
        topics_dir,
        arrow_table(
            SEQUENCED_MESSAGES,
            calls + make_message_rows("cdr_data", [make_data_record()]),
        ),
    )
    daily_df = daily_usage.run(spark, settings)
    store = Store(spark, settings.output_path)
    assert_rows(
        store.read_log(daily_usage.METRICS), [(3, 0, 2, 2, 1, 1), (1, 1, 0, 1, 0, 3)]
    )
    assert_rows(store.read_log(QUARANTINE_LOG), [("cdr-voice", 0, 2, "bad_json", "{")])
    voice_df = daily_df.filter("usage_type = 'voice'").select(
        "total_call_seconds", "voice_cost", "last_updated"
    )
    assert_rows(voice_df, [(120, 2.0, *last_updated_row)])

    replayed_df = daily_usage.run(
        spark, replace(settings, checkpoint_path=str(tmp_path / "anew"))
    )
    assert_rows(replayed_df, daily_df)


@pytest.mark.parametrize(
    ("job", "log", "topic", "value"),
    [
        (cdr_archive, cdr_archive.ARCHIVE, "cdr_data", make_data_record()),
        (tick_history, tick_history.HISTORY, "tick-data", make_tick()),
    ],
)
def test_uncommitted_appends_are_not_visible_after_checkpoint_reset(
    spark, tmp_path, monkeypatch, job, log, topic, value
):
    write_input_batch(
        tmp_path / "topics",
        arrow_table(SEQUENCED_MESSAGES, make_message_rows(topic, [value] * 3)),
    )
    settings = job.Settings(
        source=Broker(path=str(tmp_path / "topics")), **make_stream_paths(tmp_path)
    )
    with crash_at_commit(monkeypatch, after=False):
        job.run(spark, settings)
    assert Store(spark, settings.output_path).read_log(log).isEmpty()
    recovered_df = job.run(
        spark, replace(settings, checkpoint_path=str(tmp_path / "anew"))
    )
    assert_rows(recovered_df.select("msg_offset"), [(0,), (1,), (2,)])


def test_small_cdc_batch_does_not_rewrite_replica_files(spark, tmp_path):
    settings = crm_replica.Settings(
        source=Broker(path=str(tmp_path / "topics")), **make_stream_paths(tmp_path)
    )

    def upsert_accounts(num_accounts, owner_name, first_offset):
        changes = [
            change("accounts", "u", {"account_id": key, "owner_name": owner_name})
            for key in range(num_accounts)
        ]
        write_input_batch(
            tmp_path / "topics",
            arrow_table(
                SEQUENCED_MESSAGES, make_message_rows("c", changes, first_offset)
            ),
        )
        return crm_replica.run(spark, settings)["accounts"]

    base_files = set(upsert_accounts(2000, "old", 0).inputFiles())
    updated_df = upsert_accounts(20, "new", 2000)
    assert spark.read.parquet(*set(updated_df.inputFiles()) - base_files).count() == 20
    assert_rows(updated_df.groupBy("owner_name").count(), [("new", 20), ("old", 1980)])


def test_live_lookup_prunes_date_partitions_and_reads_only_committed_batches(
    spark, tmp_path, monkeypatch
):
    stream_settings = daily_usage.Settings(
        source=Broker(path=str(tmp_path / "topics")), **make_stream_paths(tmp_path)
    )
    lookup_settings = usage_lookup.Settings(
        daily_path=stream_settings.output_path,
        msisdn="100",
        start_time="20240219235959",
        end_time="20240220000000",
    )
    records = [
        make_data_record(),
        make_data_record(msisdn="7"),
        *(make_voice_record(start_time=f"2024-02-{d}") for d in (20, 21)),
    ]
    write_input_batch(
        tmp_path / "topics",
        arrow_table(SEQUENCED_MESSAGES, make_message_rows("cdr_data", records[:2])),
    )
    daily_usage.run(spark, stream_settings)
    write_input_batch(
        tmp_path / "topics",
        arrow_table(SEQUENCED_MESSAGES, make_message_rows("cdr_voice", records[2:])),
    )
    with crash_at_commit(monkeypatch, after=False):
        daily_usage.run(spark, stream_settings)
    expected_data_row = ("100", at().date(), "text", "data", "bytes", 3)
    assert_rows(usage_lookup.run(spark, lookup_settings), [expected_data_row])

    daily_usage.run(spark, stream_settings)
    result_df = usage_lookup.run(spark, lookup_settings)
    assert_rows(
        result_df,
        [expected_data_row, ("100", at(days=1).date(), "voice", "call", "seconds", 30)],
    )
    assert sorted(path.split("/")[-2][-2:] for path in result_df.inputFiles()) == [
        "19",
        "20",
    ]
    with pytest.raises(ValueError, match="before end_time"):
        usage_lookup.run(spark, replace(lookup_settings, end_time="20240219235958"))


def test_window_state_uses_rocksdb_and_batch_replay_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    checkpoint_dir = tmp_path / "progress" / "summaries"
    settings = usage_summary.Settings(
        input_path=str(input_dir), **make_stream_paths(tmp_path)
    )
    write_input_batch(
        input_dir,
        arrow_table(CDR_EVENTS, [(at(0), "100", "sms"), (at(900), "100", "sms")]),
    )
    usage_summary.run(spark, settings)
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()

    # Simulate a crash with a copy of the checkpoint in which the next batches are planned but not committed.
    crashed_checkpoint_dir = shutil.copytree(
        checkpoint_dir, tmp_path / "crashed" / "summaries"
    )
    write_input_batch(
        input_dir,
        arrow_table(CDR_EVENTS, [(at(1), "100", "sms"), (at(5400), "100", "sms")]),
    )
    usage_summary.run(spark, settings)
    shutil.copytree(
        checkpoint_dir / "sources",
        crashed_checkpoint_dir / "sources",
        dirs_exist_ok=True,
    )
    shutil.copy(checkpoint_dir / "offsets" / "2", crashed_checkpoint_dir / "offsets")
    summaries_df = usage_summary.run(
        spark, replace(settings, checkpoint_path=str(crashed_checkpoint_dir.parent))
    )
    expected = [(900, at(0), 2), (900, at(900), 1), (1800, at(0), 3), (3600, at(0), 3)]
    assert_rows(
        summaries_df.select("window_seconds", "window_start", "total_records"), expected
    )


def test_job_starts_with_empty_source(spark, tmp_path):
    topics_dir = tmp_path / "topics"
    topics_dir.mkdir()
    settings = daily_usage.Settings(
        source=Broker(path=str(topics_dir)), **make_stream_paths(tmp_path)
    )
    assert daily_usage.run(spark, settings).isEmpty()
    write_input_batch(
        topics_dir,
        arrow_table(
            SEQUENCED_MESSAGES, make_message_rows("cdr_data", [make_data_record()])
        ),
    )
    assert daily_usage.run(spark, settings).count() == 1


def test_stream_rejects_input_with_missing_columns(spark, tmp_path):
    write_input_batch(tmp_path / "in", pa.table({"msisdn": ["100"]}))
    settings = tower_sessions.Settings(
        input_path=str(tmp_path / "in"), **make_stream_paths(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="tower_id, event_ts"):
        tower_sessions.run(spark, settings)


def test_closed_windows_ignore_late_data_and_undated_rows_are_quarantined(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    settings = usage_summary.Settings(
        input_path=str(input_dir), window_seconds=[900], **make_stream_paths(tmp_path)
    )
    for timestamps in ([at(0), at(899), at(2700), None], [at(1), at(900), at(3600)]):
        write_input_batch(
            input_dir,
            arrow_table(CDR_EVENTS, [(ts, "100", "sms") for ts in timestamps]),
        )
        summaries_df = usage_summary.run(spark, settings)
    assert_rows(
        summaries_df.select("window_start", "total_records"), [(at(0), 2), (at(900), 1)]
    )
    assert spark.read.parquet(f"{settings.output_path}/undated").count() == 1


def test_sessions_extend_split_and_evict_expired_state(spark, tmp_path):
    input_dir = tmp_path / "in"
    settings = tower_sessions.Settings(
        input_path=str(input_dir), **make_stream_paths(tmp_path)
    )

    def process_batch(*events):
        rows = [
            {"msisdn": "100", "tower_id": tower, "event_ts": at(seconds)}
            for tower, seconds in events
        ]
        write_input_batch(input_dir, arrow_table(CDR_EVENTS, rows))
        return collect_rows(
            tower_sessions.run(spark, settings).select("tower_id", "interactions")
        )

    assert process_batch(("A", 0), ("A", 10), ("A", 20)) == [("A", 3)]
    assert process_batch(("B", 5)) == []
    assert process_batch(("A", 1820), ("A", 3620)) == [("A", 4)]
    assert process_batch(("B", 15), ("A", 50_000)) == [("A", 4)]
    store = Store(spark, settings.output_path)
    assert_rows(store.read_log(tower_sessions.LATE_RECORDS), [("100", "B", at(15))])
    assert store.read(tower_sessions.OPEN_VISITS).count() == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        tower_sessions.run(
            spark, replace(settings, checkpoint_path=str(tmp_path / "anew"))
        )


def test_file_ingest_processes_each_file_name_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    topics_dir = str(tmp_path / "topics")
    settings = file_ingest.Settings(
        landing_path=str(landing_dir),
        destination=Broker(path=topics_dir),
        checkpoint_path=str(tmp_path / "progress"),
    )
    (landing_dir / "CDR_VOICE 1+.csv").write_text("msisdn,dest_nr\n1,2\n")
    (landing_dir / "cdr_data_2.csv.tmp").write_text("msisdn\n3\n")
    (landing_dir / "cdr_data_3.CSV").write_text("msisdn\n4\n")
    file_ingest.run(spark, settings)

    (landing_dir / "CDR_VOICE 1+.csv").write_text("msisdn,dest_nr\n5,6\n")
    (landing_dir / "cdr_data_2.csv").write_text("dest_nr,msisdn\n,3\n7\n")
    file_ingest.run(spark, settings)

    published_df = read_published(
        spark, topics_dir, {"msisdn": "string"}, ["file_name"]
    ).drop("body")
    assert_rows(
        published_df,
        [
            ("cdr-voice", None, '{"msisdn":"1","dest_nr":"2"}', "CDR_VOICE 1+.csv"),
            ("cdr-data", None, '{"dest_nr":"","msisdn":"3"}', "cdr_data_2.csv"),
            ("cdr-data", None, '{"dest_nr":"7","msisdn":null}', "cdr_data_2.csv"),
        ],
    )


def test_files_with_special_character_names_are_published_once_across_restarts(
    spark, tmp_path
):
    landing_dir = tmp_path / "land ing[0]"
    landing_dir.mkdir()
    settings = file_ingest.Settings(
        landing_path=str(landing_dir),
        destination=Broker(path=str(tmp_path / "topics")),
        checkpoint_path=str(tmp_path / "progress"),
        max_files_per_batch=4,
    )
    file_names = [
        "a.csv",
        "_a.csv",
        ".b.csv",
        "f[1].csv",
        "g{1}.csv",
        "t_10:00.csv",
        "*.csv",
        "%41\\é.csv",
        ".csv",
    ]
    for new_file_names in (file_names[:5], file_names[5:], []):
        for file_name in new_file_names:
            (landing_dir / file_name).write_text(
                f"msisdn\n{file_names.index(file_name)}\n"
            )
        file_ingest.run(spark, settings)
    published_df = read_published(
        spark, settings.destination.path, {"msisdn": "string"}, ["file_name"]
    )
    assert_rows(
        published_df.selectExpr("int(body.msisdn)", "file_name"), enumerate(file_names)
    )
    assert_rows(
        spark.read.parquet(settings.destination.path).select("msg_offset"),
        zip(range(len(file_names))),
    )
