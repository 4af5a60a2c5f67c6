"""Usage reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from cellmeter.feeds.records import get_valid_records
from cellmeter.functions.numbers import filter_within_bigint
from cellmeter.operators.keyed import union_with_source
from cellmeter.schemas import BILLABLE_USAGE, OPTIONAL_USAGE_COLUMNS
from cellmeter.sources.tables import load, read_parquet, table_path
from cellmeter.usage import behaviour
from cellmeter.usage.quality import quality_profile
from cellmeter.usage.reports import look_up_usage


def conform_usage_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the network and billing extracts to the billing schema and union them."""
    extracts = {
        name: read_parquet(
            spark, table_path(data_dir, name), BILLABLE_USAGE, OPTIONAL_USAGE_COLUMNS
        )
        for name in ("cdr_events", "billable_usage")
    }
    return union_with_source("source_table", extracts)


def subscriber_usage_lookup(
    spark: SparkSession,
    data_dir: str,
    msisdn: str = "9990000000001",
    start_time: str = "20240208093000",
    end_time: str = "20240215060000",
) -> DataFrame:
    """Return one subscriber's stored daily usage for a date range."""
    return look_up_usage(
        load(spark, data_dir, "daily_usage_store"), msisdn, start_time, end_time
    )


def cdr_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of data quality issues in unified CDRs."""
    return quality_profile(load(spark, data_dir, "cdr_events"))


def subscriber_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for each day's cohort of new subscribers."""
    return behaviour.retention_cohorts(load(spark, data_dir, "cdr_events"))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of call duration and data record size."""
    return behaviour.size_quantiles(load(spark, data_dir, "cdr_events"))


def top_sites_by_data_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by total bytes for each data type."""
    return behaviour.top_sites(load(spark, data_dir, "cdr_events"))
