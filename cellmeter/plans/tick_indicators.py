"""Build candles with indicators from raw tick messages in a single job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.ticks import TIE_BREAK, mid_prices, valid_ticks
from cellmeter.forex.candles import build_candles
from cellmeter.forex.indicators import SPANS, with_indicators
from cellmeter.functions.times import HOUR
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import replace_parquet
from cellmeter.sources.topics import read_messages
from cellmeter.sources.workspace import checkpoint


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``input_path`` holds stored tick messages."""

    window_seconds: int = HOUR
    spans: Sequence[int] = SPANS


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the indicator table."""
    prices = mid_prices(valid_ticks(read_messages(spark, settings.input_path)))
    candles = checkpoint(build_candles(prices, settings.window_seconds, TIE_BREAK))
    indicators = with_indicators(candles, settings.window_seconds, settings.spans)
    return replace_parquet(indicators, settings.output_path)
