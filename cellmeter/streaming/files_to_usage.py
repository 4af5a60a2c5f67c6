"""Run the main pipeline end to end: from landing files through the two topics to priced daily usage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.tariffs import LIVE_TARIFF, Tariff
from cellmeter.sources.files import Folder
from cellmeter.sources.store import Store
from cellmeter.sources.topics import Broker
from cellmeter.streaming import daily_usage, file_ingest
from cellmeter.streaming.runner import StreamSettings, run_on_trigger
from cellmeter.usage.daily import read_daily


@dataclass(frozen=True, kw_only=True)
class Settings(StreamSettings):
    """Pipeline settings. ``topics`` connects the two stages; ``daily_usage`` writes to ``output_path``."""

    landing_path: str
    topics: Broker
    output_path: str
    tariff: Tariff = LIVE_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """On each trigger, publish the new files and then consume the new messages; return the daily table."""
    producer_settings = file_ingest.Settings(
        landing_path=settings.landing_path,
        destination=settings.topics,
        checkpoint_path=f"{settings.checkpoint_path}/file_ingest",
    )
    consumer_settings = daily_usage.Settings(
        source=settings.topics,
        output_path=settings.output_path,
        checkpoint_path=f"{settings.checkpoint_path}/daily_usage",
        tariff=settings.tariff,
    )

    def process_available() -> None:
        file_ingest.run(spark, producer_settings)
        # File-backed topics do not exist until the first message is published.
        if not settings.topics.path or Folder(spark, settings.topics.path).children(""):
            daily_usage.run(spark, consumer_settings)

    run_on_trigger(spark, settings, process_available)
    return read_daily(Store(spark, settings.output_path))
