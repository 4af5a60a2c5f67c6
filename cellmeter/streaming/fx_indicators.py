"""Emit moving averages and average true ranges as candles close."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.forex.candles import (
    partial_candle_aggregates,
    finalize_candles,
    filter_valid_prices,
)
from cellmeter.forex.indicators import (
    SPANS,
    with_incremental_indicators,
    indicator_schema,
    recent_candles,
)
from cellmeter.functions.times import MINUTE
from cellmeter.schemas import FX_PRICES
from cellmeter.sources.store import AppendOnlyTable, Table, Update
from cellmeter.sources.topics import stream_parquet
from cellmeter.sources.workspace import checkpoint
from cellmeter.streaming.runner import TableJobSettings, stream_to_store
from cellmeter.streaming.windows import (
    aggregate_closed_windows,
    use_rocksdb_state_store,
)


@dataclass(frozen=True, kw_only=True)
class Settings(TableJobSettings):
    """Job settings. A candle closes once any pair has a price ``lateness_seconds`` past the window end."""

    window_seconds: int = MINUTE
    lateness_seconds: int = 30 * MINUTE
    spans: Sequence[int] = SPANS


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream a price table and return every closed candle with its indicators.

    Each pair's most recent candles are stored alongside the output so the job can resume after a restart.
    """
    window_seconds = settings.window_seconds
    spans = settings.spans
    indicators_table = AppendOnlyTable("indicators", indicator_schema(spans))
    recent_candles_table = Table("recent_candles", indicator_schema(spans))

    def process_batch(batch: DataFrame, update: Update) -> None:
        history = update.store.read(recent_candles_table)
        indicators = checkpoint(
            with_incremental_indicators(
                history, checkpoint(batch), window_seconds, spans
            )
        )
        update.append(indicators_table, indicators)
        update.replace(
            recent_candles_table, recent_candles(history.unionByName(indicators), spans)
        )

    prices = filter_valid_prices(
        stream_parquet(spark, settings.input_path, FX_PRICES, settings.input_options)
    )
    partial_candles = aggregate_closed_windows(
        prices,
        "ts",
        [window_seconds],
        settings.lateness_seconds,
        ["pair"],
        partial_candle_aggregates(),
    )
    with use_rocksdb_state_store(spark):
        return stream_to_store(
            finalize_candles(partial_candles), settings, process_batch
        ).read_log(indicators_table)
