"""Quarantine call record messages that cannot be billed, along with their rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.deliveries import deduplicate_deliveries
from cellmeter.feeds.quarantine import to_quarantine_records
from cellmeter.feeds.records import decode_messages
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import replace_parquet
from cellmeter.sources.topics import read_messages


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``input_path`` holds stored call record messages, such as the archive."""


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the quarantine table."""
    decoded = decode_messages(
        deduplicate_deliveries(read_messages(spark, settings.input_path))
    )
    return replace_parquet(to_quarantine_records(decoded), settings.output_path)
