"""Queries that run the streaming jobs over all available input in a data directory.

Each starts with empty tables in a new temporary path in the shared workspace and returns its final table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cellmeter.operators.keyed import union_with_source
from cellmeter.sources.tables import table_path
from cellmeter.sources.topics import Broker
from cellmeter.sources.workspace import new_temp_path
from cellmeter.streaming import (
    cdr_archive,
    crm_replica,
    daily_usage,
    fx_indicators,
    spend_alerts,
    tick_history,
    tower_sessions,
    usage_summary,
)


def job_daily_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced daily totals per subscriber and usage type."""
    daily = daily_usage.run(
        spark,
        daily_usage.Settings(**_make_topic_job_args(spark, data_dir, "cdr_messages")),
    )
    return daily.drop("last_updated", "merge_action")


def job_cdr_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return every message from the two CDR feeds."""
    return cdr_archive.run(
        spark,
        cdr_archive.Settings(**_make_topic_job_args(spark, data_dir, "cdr_messages")),
    )


def stream_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage summaries for closed windows of 15, 30 and 60 minutes."""
    return usage_summary.run(
        spark,
        usage_summary.Settings(**_make_table_job_args(spark, data_dir, "cdr_events")),
    )


def stream_tower_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed and open tower sessions."""
    settings = tower_sessions.Settings(
        **_make_table_job_args(spark, data_dir, "cdr_events")
    )
    return tower_sessions.run(spark, settings)


def stream_fx_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators for closed one-minute candles."""
    settings = fx_indicators.Settings(
        **_make_table_job_args(spark, data_dir, "fx_prices")
    )
    return fx_indicators.run(spark, settings).drop("high", "low", "volume")


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts recording when subscribers reached each spending limit."""
    settings = spend_alerts.Settings(
        **_make_table_job_args(spark, data_dir, "billable_usage")
    )
    return spend_alerts.run(spark, settings)


def _make_topic_job_args(spark: SparkSession, data_dir: str, table: str) -> dict:
    return {
        "source": Broker(path=table_path(data_dir, table)),
        **_make_stream_paths(spark),
    }


def _make_table_job_args(spark: SparkSession, data_dir: str, table: str) -> dict:
    return {"input_path": table_path(data_dir, table), **_make_stream_paths(spark)}


def _make_stream_paths(spark: SparkSession) -> dict:
    base_path = new_temp_path(spark, "stream")
    return {
        "output_path": f"{base_path}/tables",
        "checkpoint_path": f"{base_path}/progress",
    }
