"""Replay stored call records or prices to their topics."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellmeter.feeds.publishing import PRICE_TOPIC, cdr_messages, build_price_messages
from cellmeter.schemas import CDR_EVENTS, FX_PRICES
from cellmeter.sources.tables import read_parquet
from cellmeter.sources.topics import Broker, publish


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Set ``events_path``, ``prices_path`` or both to choose which tables to replay."""

    destination: Broker
    events_path: str | None = None
    prices_path: str | None = None
    price_topic: str = PRICE_TOPIC


def run(spark: SparkSession, settings: Settings) -> None:
    """Publish one keyed JSON message per row."""
    if settings.events_path:
        events = read_parquet(spark, settings.events_path, CDR_EVENTS)
        publish(cdr_messages(events), settings.destination)
    if settings.prices_path:
        prices = read_parquet(spark, settings.prices_path, FX_PRICES)
        publish(
            build_price_messages(prices, settings.price_topic), settings.destination
        )
