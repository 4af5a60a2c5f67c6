"""Aggregate prices into candles at several resolutions, and compute indicators for the finest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import gcd

from pyspark.sql import DataFrame, SparkSession

from cellmeter.forex.candles import (
    build_partial_candles,
    finalize_candles,
    merge_partial_candles,
)
from cellmeter.forex.indicators import SPANS, with_indicators
from cellmeter.schemas import FX_PRICES
from cellmeter.session import run_concurrently
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import read_parquet, replace_parquet
from cellmeter.sources.workspace import checkpoint

WINDOW_SECONDS = {"m1": 60, "m30": 1800, "h1": 3600}


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``window_seconds`` maps table names to window sizes; the smallest also produces ``<name>_indicators``."""

    window_seconds: Mapping[str, int] = field(default_factory=WINDOW_SECONDS.copy)
    spans: Sequence[int] = SPANS


def run(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Overwrite each table's directory under ``output_path`` and return the tables by name.

    Prices are read once and pre-aggregated into partial candles, which are rolled up to each resolution.
    """
    windows = settings.window_seconds
    base = gcd(*windows.values())
    partials = checkpoint(
        build_partial_candles(read_parquet(spark, settings.input_path, FX_PRICES), base)
    )

    def write(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: replace_parquet(df, f"{settings.output_path}/{name}")}

    def write_resolution(name: str, seconds: int) -> dict[str, DataFrame]:
        tables = write(
            name,
            finalize_candles(
                partials
                if seconds == base
                else merge_partial_candles(partials, seconds)
            ),
        )
        if seconds == min(windows.values()):
            tables |= write(
                f"{name}_indicators",
                with_indicators(tables[name], seconds, settings.spans),
            )
        return tables

    results = run_concurrently(
        spark, *(partial(write_resolution, *window) for window in windows.items())
    )
    return {name: df for tables in results for name, df in tables.items()}
