"""Test batch job idempotency, incremental processing and the command-line interface."""

import tomllib
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellmeter import catalog, cli
from cellmeter.plans import (
    billing_increment,
    cdr_compaction,
    daily_merge,
    replica_merge,
    usage_reports,
)
from cellmeter.schemas import (
    METERED_USAGE,
    SEQUENCED_MESSAGES,
    USAGE_REQUESTS,
    MissingColumnsError,
)
from cellmeter.sources.store import Store
from cellmeter.sources.tables import load, table_path
from cellmeter.sources.topics import Broker
from cellmeter.streaming import crm_replica, daily_usage
from tests.builders import at, make_message_rows, table, make_voice_record
from tests.compare import assert_rows

EXAMPLE_CONFIG = Path(__file__).parents[1] / "conf" / "jobs.toml"


@pytest.fixture
def paths(tiny_dir, tmp_path):
    return lambda name: {
        "input_path": table_path(tiny_dir, name),
        "output_path": str(tmp_path / "out"),
    }


def test_job_reports_missing_input_columns(spark, paths):
    with pytest.raises(MissingColumnsError, match="call_type, tower_id, other_meta"):
        cdr_compaction.run(spark, cdr_compaction.Settings(**paths("billable_usage")))


def test_daily_merge_is_idempotent_including_timestamps(spark, tiny_dir, paths):
    initial_path = table_path(tiny_dir, "daily_usage_store")
    settings = daily_merge.Settings(**paths("cdr_messages"), initial_path=initial_path)
    merged_df = daily_merge.run(spark, settings)
    update_flags_df = merged_df.selectExpr(
        "merge_action != 'unchanged'", "nvl(year(last_updated) > 2024, false)"
    )
    assert_rows(update_flags_df.distinct(), [(True, True), (False, False)])
    assert_rows(daily_merge.run(spark, settings), merged_df)


@pytest.mark.parametrize("insert_only", [[], ["account_id"]])
def test_replica_merge_is_idempotent_including_timestamps(
    spark, tiny_dir, tmp_path, insert_only
):
    settings = replica_merge.Settings(
        table="devices",
        export_path=table_path(tiny_dir, "crm_devices"),
        changes_path=table_path(tiny_dir, "crm_messages"),
        output_path=str(tmp_path),
        insert_only=insert_only,
    )
    merged_df = replica_merge.run(spark, settings)
    assert merged_df.filter("isnull(written_at) != isnull(cdc_operation)").isEmpty()
    assert_rows(replica_merge.run(spark, settings), merged_df)


def test_streaming_jobs_resume_from_batch_merge_output(
    spark, tiny_dir, paths, tmp_path
):
    def run_stream(job, feed, output_path):
        source = Broker(path=table_path(tiny_dir, feed))
        checkpoint_path = str(tmp_path / feed)
        return job.run(
            spark,
            job.Settings(
                source=source, output_path=output_path, checkpoint_path=checkpoint_path
            ),
        )

    daily_settings = daily_merge.Settings(**paths("cdr_messages"))
    merged_df = daily_merge.run(spark, daily_settings)
    assert_rows(
        run_stream(daily_usage, "cdr_messages", daily_settings.output_path), merged_df
    )

    replica_settings = replica_merge.Settings(
        table="accounts",
        export_path=table_path(tiny_dir, "crm_accounts"),
        changes_path=table_path(tiny_dir, "crm_messages"),
        output_path=str(tmp_path / "replicas"),
    )
    merged_df = replica_merge.run(spark, replica_settings)
    assert_rows(
        run_stream(crm_replica, "crm_messages", replica_settings.output_path)[
            "accounts"
        ],
        merged_df,
    )


def test_incremental_billing_is_append_only_and_idempotent(spark, paths):
    settings = billing_increment.Settings(**paths("billable_usage"))
    initial_df = billing_increment.run(spark, replace(settings, until=date(2024, 3, 1)))
    updated_df = billing_increment.run(spark, settings)
    rerun_df = billing_increment.run(spark, settings)
    assert (
        set(initial_df.inputFiles())
        < set(updated_df.inputFiles())
        == set(rerun_df.inputFiles())
    )


def test_late_usage_creates_adjustment_without_reading_existing_bill(spark, tmp_path):
    settings = billing_increment.Settings(
        input_path=str(tmp_path / "in put"), output_path=str(tmp_path / "out")
    )
    store = Store(spark, settings.output_path)

    def write_and_bill(*calls, mode="append"):
        rows = [
            (at(hours=hour), msisdn, "voice", 60 * minutes)
            for msisdn, hour, minutes in calls
        ]
        table(spark, METERED_USAGE, rows).write.parquet(settings.input_path, mode)
        return billing_increment.run(spark, settings)

    bill_files = [
        Path(uri.removeprefix("file://"))
        for uri in write_and_bill(("1", 0, 1), ("1", 5, 2)).inputFiles()
    ]
    original_contents = {path: path.read_bytes() for path in bill_files}
    for path in bill_files:
        path.write_bytes(b"made unreadable for the test")
    write_and_bill(("1", 5, 4), ("2", 1, 10), ("1", 6, 8))
    for path, content in original_contents.items():
        path.write_bytes(content)

    columns = "msisdn", "hour(hour_start)", "hour_cost_zar", "running_balance_zar"
    bill_df = billing_increment.run(spark, settings).selectExpr(*columns)
    assert_rows(bill_df, [("1", 0, 1.0, 1.0), ("1", 5, 2.0, 3.0), ("1", 6, 8.0, 15.0)])
    adjustments_df = store.read_log(billing_increment.ADJUSTMENTS).selectExpr(*columns)
    assert_rows(adjustments_df, [("1", 5, 4.0, 7.0), ("2", 1, 10.0, 10.0)])
    with pytest.raises(ValueError, match="are gone"):
        write_and_bill(("1", 0, 1), mode="overwrite")


def test_usage_reports_prune_partitions_outside_valid_requests(spark, tmp_path):
    calls = [make_voice_record(start_time=f"2024-02-{day}") for day in (10, 11, 12)]
    table(
        spark, SEQUENCED_MESSAGES, make_message_rows("cdr_voice", calls)
    ).write.parquet(f"{tmp_path}/in")
    daily_merge.run(
        spark,
        daily_merge.Settings(
            input_path=f"{tmp_path}/in", output_path=f"{tmp_path}/live"
        ),
    )
    (pruned_file,) = (tmp_path / "live").glob(
        "daily_usage/*/partition=2024-02-11/*.parquet"
    )
    pruned_file.write_bytes(b"made unreadable for the test")
    day_ranges = [(10, 10), (12, 13), (12, 10)]
    requests = [
        (n, "100", f"202402{start}000000", f"202402{end}000000")
        for n, (start, end) in enumerate(day_ranges)
    ]
    table(spark, USAGE_REQUESTS, requests).write.parquet(f"{tmp_path}/requests")
    settings = usage_reports.Settings(
        requests_path=f"{tmp_path}/requests",
        daily_path=f"{tmp_path}/live",
        output_path=f"{tmp_path}/out",
    )
    assert_rows(
        usage_reports.run(spark, settings).select("request_id", "usage_count"),
        enumerate([1, 1, None]),
    )


def test_cli_lists_all_jobs_and_queries_with_descriptions(capsys):
    cli.main(["list"])
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 1
    }
    assert listed_names == {*catalog.jobs(), *catalog.queries()}


def test_cli_passes_parameters_to_query(spark, tiny_dir, capsys):
    date_args = [
        "--set",
        "start_time=20240210000000",
        "--set",
        "end_time=20240210000000",
    ]
    cli.main(["query", "subscriber_usage_lookup", tiny_dir, *date_args])
    dates = {
        line.split("|")[2]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    }
    assert dates == {"usage_date", "2024-02-10"}
    with pytest.raises(SystemExit, match="unknown parameters: size"):
        cli.main(["query", "ohlc", tiny_dir, "--set", "size=60"])
