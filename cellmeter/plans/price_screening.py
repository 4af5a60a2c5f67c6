"""Quarantine spikes and invalid prices, and write the rest as a price table for the candle job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.forex.screening import screen_prices
from cellmeter.schemas import FX_PRICES
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import read_parquet, replace_parquet_tables
from cellmeter.sources.workspace import cached


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """Each price is compared with a rolling median over itself and ``neighbours`` quotes on each side."""

    neighbours: int = 10
    spike_factor: float = 2.0


def run(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Overwrite the ``prices`` and ``quarantine`` tables under ``output_path`` and return them by name."""
    prices = read_parquet(spark, settings.input_path, FX_PRICES)
    with cached(
        screen_prices(prices, settings.neighbours, settings.spike_factor)
    ) as screened:
        return replace_parquet_tables(
            settings.output_path,
            prices=screened.filter("status = 'accepted'"),
            quarantine=screened.filter("status != 'accepted'"),
        )
