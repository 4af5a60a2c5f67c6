"""Message feed reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds import records
from cellmeter.feeds.deliveries import (
    MESSAGE_ID,
    deduplicate_deliveries,
    classify_by_high_water_mark,
    find_offset_gaps,
)
from cellmeter.operators.keyed import union_with_source
from cellmeter.sources.landing import parse_file_records
from cellmeter.sources.tables import load


def rated_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid voice and data records with their rated costs."""
    rated = records.rate_records(
        records.get_valid_records(load(spark, data_dir, "cdr_messages"))
    )
    return rated.selectExpr(
        *MESSAGE_ID,
        "feed",
        "msisdn",
        "date(event_ts) AS usage_date",
        "usage_type",
        "up_bytes",
        "down_bytes",
        "call_seconds",
        "data_cost",
        "voice_cost",
    )


def cdr_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate deliveries, rejected messages, data records and voice records."""
    messages = deduplicate_deliveries(load(spark, data_dir, "cdr_messages"))
    return records.compute_ingest_metrics(records.decode_messages(messages))


def cdr_offset_high_water_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries as processed, duplicate or lost under high-water mark deduplication."""
    return classify_by_high_water_mark(load(spark, data_dir, "cdr_messages"))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each feed."""
    table_names = ("cdr_messages", "tick_messages", "crm_messages")
    return find_offset_gaps(
        union_with_source(
            "source_table", {name: load(spark, data_dir, name) for name in table_names}
        )
    )
