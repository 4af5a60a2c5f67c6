"""Convert raw bid and ask ticks into the mid-price series that the candle job reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.ticks import mid_prices, valid_ticks
from cellmeter.schemas import FX_PRICES
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import replace_parquet
from cellmeter.sources.topics import read_messages


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``input_path`` holds stored tick messages."""


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the price table."""
    prices = mid_prices(valid_ticks(read_messages(spark, settings.input_path)))
    return replace_parquet(prices.select(*FX_PRICES), settings.output_path)
