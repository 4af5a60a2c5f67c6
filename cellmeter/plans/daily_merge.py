"""Merge usage messages into the daily usage table, with no cutoff for late-arriving data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.deliveries import ingest_batch
from cellmeter.feeds.quarantine import accepted
from cellmeter.feeds.records import decode_messages
from cellmeter.functions.tariffs import LIVE_TARIFF, Tariff
from cellmeter.schemas import DAILY_USAGE
from cellmeter.settings import BatchSettings
from cellmeter.sources.store import Store
from cellmeter.sources.tables import read_parquet
from cellmeter.sources.topics import read_messages
from cellmeter.usage.daily import DAILY_TABLE, export_layer, read_daily, usage_layer


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """If set, ``initial_path`` seeds the table at ``output_path`` when it is first created."""

    initial_path: str | None = None
    tariff: Tariff = LIVE_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Merge unprocessed messages, quarantine invalid ones, and return the daily usage table."""
    store = Store(spark, settings.output_path)
    if settings.initial_path and not store.exists():
        initial_usage = read_parquet(spark, settings.initial_path, DAILY_USAGE)
        with store.update() as update:
            update.replace(DAILY_TABLE, export_layer(initial_usage))
    with store.update() as update:
        decoded = ingest_batch(
            update,
            read_messages(spark, settings.input_path),
            decode_messages,
            ["fields"],
        )
        update.add(DAILY_TABLE, usage_layer(accepted(decoded), settings.tariff))
    return read_daily(store)
