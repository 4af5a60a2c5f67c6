"""Entry points that run the batch jobs against a data directory.

Each writes to a new temporary path under the shared directory, then reads back and returns its output.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators.keyed import union_by_name, union_with_source
from cellmeter.plans import (
    account_erasure,
    billing_dimensions,
    billing_increment,
    cdr_compaction,
    cdr_quarantine,
    cdr_summaries,
    daily_merge,
    forex_candles,
    hourly_billing,
    price_screening,
    replay,
    replica_merge,
    tick_indicators,
    tick_prices,
    unify_feeds,
    usage_reports,
)
from cellmeter.schemas import CDR_EVENTS, DEVICES, FX_PRICES, conform_to_schema
from cellmeter.sources.jdbc import DatabaseTable, get_jdbc_url
from cellmeter.sources.tables import load, table_path
from cellmeter.sources.topics import Broker, read_published
from cellmeter.sources.workspace import new_temp_path


def job_cdr_summaries_and_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three usage summaries and the tower sessions."""
    tables = cdr_summaries.run(
        spark, cdr_summaries.Settings(**_make_job_paths(spark, data_dir, "cdr_events"))
    )
    column_mapping = {
        "window_start": "start_ts",
        "session_start": "start_ts",
        "session_end": "end_ts",
        "total_records": "records",
        "interactions": "records",
    }
    renamed = {
        name: df.withColumnsRenamed(column_mapping) for name, df in tables.items()
    }
    measures = ("records", "voice_count", "voice_seconds", "data_bytes")
    return union_with_source("dataset", renamed).select(
        "dataset", "msisdn", "start_ts", "end_ts", "run_id", "tower_id", *measures
    )


def job_hourly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing dimensions and return the enriched hourly bill."""
    dimension_settings = _make_dimension_settings(spark, data_dir)
    billing_dimensions.run(spark, dimension_settings)
    paths = _make_job_paths(spark, data_dir, "billable_usage")
    return hourly_billing.run(
        spark, hourly_billing.Settings(**paths, tables=dimension_settings.tables)
    )


def job_forex_candles_and_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all three candle resolutions, with indicators on the one-minute candles."""
    tables = forex_candles.run(
        spark, forex_candles.Settings(**_make_job_paths(spark, data_dir, "fx_prices"))
    )
    tables["m1"] = tables.pop("m1_indicators")
    return union_with_source("resolution", tables)


def job_usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each usage request."""
    settings = usage_reports.Settings(
        requests_path=table_path(data_dir, "usage_requests"),
        daily_path=table_path(data_dir, "daily_usage_store"),
        output_path=new_temp_path(spark, "output"),
    )
    return usage_reports.run(spark, settings).drop("document")


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one account and address per MSISDN."""
    return billing_dimensions.replace_users(
        spark, _make_dimension_settings(spark, data_dir)
    )


def device_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices for each MSISDN, with the latest one flagged."""
    return billing_dimensions.replace_devices(
        spark, _make_dimension_settings(spark, data_dir)
    )


def hourly_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly closing rates for the main currency pairs."""
    return billing_dimensions.replace_rates(
        spark, _make_dimension_settings(spark, data_dir)
    )


def hourly_billing_increment(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Bill up to ``cutoff_date``, then return the hours added by a second, incremental run."""
    settings = billing_increment.Settings(
        **_make_job_paths(spark, data_dir, "billable_usage"), until=None
    )
    billing_increment.run(spark, replace(settings, until=cutoff_date))
    bill = billing_increment.run(spark, settings)
    return bill.filter(bill.hour_start >= cutoff_date).drop(
        "hour_voice_seconds", "hour_data_bytes"
    )


def job_closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call records with the phone numbers of closed accounts erased."""
    settings = account_erasure.Settings(
        **_make_job_paths(spark, data_dir, "cdr_events"),
        accounts_path=table_path(data_dir, "crm_accounts"),
        changes_path=table_path(data_dir, "crm_messages"),
    )
    input_schema = dict(load(spark, data_dir, "cdr_events").dtypes)
    return conform_to_schema(
        account_erasure.run(spark, settings), {**input_schema, "erasure": "string"}
    ).selectExpr(
        "* EXCEPT (other_meta, erasure)",
        "sort_array(map_entries(other_meta)) AS meta_entries",
        "erasure",
    )


def fx_price_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both accepted and quarantined prices, each with its rolling median."""
    tables = price_screening.run(
        spark, price_screening.Settings(**_make_job_paths(spark, data_dir, "fx_prices"))
    )
    return union_by_name(*tables.values())


def cdr_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call record messages that cannot be billed."""
    return cdr_quarantine.run(
        spark,
        cdr_quarantine.Settings(**_make_job_paths(spark, data_dir, "cdr_messages")),
    )


def unify_cdr_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified call records, with ``other_meta`` flattened into columns."""
    events = unify_feeds.run(
        spark, unify_feeds.Settings(**_make_job_paths(spark, data_dir, "cdr_messages"))
    )
    meta_keys = ("data_type", "ip_address", "website_url", "dest_nr")
    return events.selectExpr(
        "* EXCEPT (other_meta)", *(f"other_meta['{key}'] AS {key}" for key in meta_keys)
    )


def cdr_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated call records with their occurrence counts."""
    events = cdr_compaction.run(
        spark, cdr_compaction.Settings(**_make_job_paths(spark, data_dir, "cdr_events"))
    )
    return events.selectExpr(
        "* EXCEPT (other_meta, copies, event_date)",
        "sort_array(map_entries(other_meta)) AS meta_entries",
        "copies",
    )


def daily_usage_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the daily usage table with the usage messages merged in."""
    settings = daily_merge.Settings(
        **_make_job_paths(spark, data_dir, "cdr_messages"),
        initial_path=table_path(data_dir, "daily_usage_store"),
    )
    return daily_merge.run(spark, settings).drop("last_updated")


def accounts_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts snapshot with CDC events applied."""
    return replica_merge.run(
        spark, _make_merge_settings(spark, data_dir, "accounts")
    ).drop("written_at")


def devices_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest device details, preserving each device's original ``account_id``."""
    settings = replace(
        _make_merge_settings(spark, data_dir, "devices"),
        apply_deletes=False,
        insert_only=["account_id"],
    )
    return replica_merge.run(spark, settings).select(*DEVICES)


def tick_mid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mid-price series derived from ticks."""
    return tick_prices.run(
        spark, tick_prices.Settings(**_make_job_paths(spark, data_dir, "tick_messages"))
    )


def ticks_to_hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into hourly candles with indicators."""
    settings = tick_indicators.Settings(
        **_make_job_paths(spark, data_dir, "tick_messages")
    )
    return tick_indicators.run(spark, settings)


def publish_cdr_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish call records and return the messages with fields parsed from their payloads."""
    topics_path = new_temp_path(spark, "topics")
    events_path = table_path(data_dir, "cdr_events")
    replay.run(
        spark,
        replay.Settings(destination=Broker(path=topics_path), events_path=events_path),
    )
    return read_published(
        spark, topics_path, {**CDR_EVENTS, "event_ts": "string"}
    ).selectExpr(
        "* EXCEPT (body)",
        "body.event_ts AS event_ts_text",
        "body.call_type",
        "body.duration_sec",
        "body.bytes",
        "body.tower_id",
        "body.other_meta['website_url'] AS website_url",
    )


def publish_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish prices and return the messages with fields parsed from their payloads."""
    topics_path = new_temp_path(spark, "topics")
    prices_path = table_path(data_dir, "fx_prices")
    replay.run(
        spark,
        replay.Settings(destination=Broker(path=topics_path), prices_path=prices_path),
    )
    return read_published(spark, topics_path, {**FX_PRICES, "ts": "string"}).selectExpr(
        "msg_key",
        "msg_value",
        "body.pair",
        "body.ts AS ts_text",
        "body.price",
        "body.volume",
    )


def _make_job_paths(spark: SparkSession, data_dir: str, table: str) -> dict[str, str]:
    return {
        "input_path": table_path(data_dir, table),
        "output_path": new_temp_path(spark, "output"),
    }


def _make_dimension_settings(
    spark: SparkSession, data_dir: str
) -> billing_dimensions.Settings:
    """Build settings with unique table names to avoid overwriting the scheduled job's tables."""
    suffix = uuid4().hex[:12]
    return billing_dimensions.Settings(
        accounts_path=table_path(data_dir, "crm_accounts"),
        addresses_path=table_path(data_dir, "crm_addresses"),
        devices_path=table_path(data_dir, "crm_devices"),
        prices_path=table_path(data_dir, "fx_prices"),
        tables=billing_dimensions.DimensionTables(
            users=f"users_{suffix}",
            devices=f"devices_{suffix}",
            rates=f"hourly_rates_{suffix}",
            location=new_temp_path(spark, "tables"),
        ),
    )


def _make_merge_settings(
    spark: SparkSession, data_dir: str, table: str
) -> replica_merge.Settings:
    return replica_merge.Settings(
        table=table,
        export_path=table_path(data_dir, f"crm_{table}"),
        changes_path=table_path(data_dir, "crm_messages"),
        output_path=new_temp_path(spark, "output"),
    )
