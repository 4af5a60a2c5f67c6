"""Normalize raw data and voice messages into the unified call records that the batch jobs read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.records import to_unified_schema, get_valid_records
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import replace_parquet
from cellmeter.sources.topics import read_messages


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``input_path`` holds stored call record messages, such as the archive."""


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the unified call record table."""
    records = get_valid_records(read_messages(spark, settings.input_path))
    return replace_parquet(to_unified_schema(records), settings.output_path)
