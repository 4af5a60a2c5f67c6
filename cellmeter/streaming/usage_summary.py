"""Emit usage summaries once each window closes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.times import MINUTE
from cellmeter.schemas import METERED_USAGE
from cellmeter.sources.topics import stream_parquet
from cellmeter.streaming.runner import TableJobSettings, start, await_queries
from cellmeter.streaming.windows import (
    aggregate_closed_windows,
    use_rocksdb_state_store,
)
from cellmeter.usage.summaries import MEASURES


@dataclass(frozen=True, kw_only=True)
class Settings(TableJobSettings):
    """Job settings. A window is final once a record's event time is ``lateness_seconds`` past its end."""

    window_seconds: Sequence[int] = (900, 1800, 3600)
    lateness_seconds: int = 30 * MINUTE


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream unified CDRs and return the ``summaries``; rows with a null timestamp go to ``undated``."""
    events = stream_parquet(
        spark, settings.input_path, METERED_USAGE, settings.input_options
    )
    summaries = aggregate_closed_windows(
        events,
        "event_ts",
        settings.window_seconds,
        settings.lateness_seconds,
        ["msisdn"],
        MEASURES,
    )
    outputs = {"summaries": summaries, "undated": events.filter("event_ts IS NULL")}
    writers = {
        name: df.writeStream.format("parquet").option(
            "path", f"{settings.output_path}/{name}"
        )
        for name, df in outputs.items()
    }
    with use_rocksdb_state_store(spark):
        await_queries(
            *(start(writer, settings, name) for name, writer in writers.items())
        )
    return spark.read.schema(summaries.schema).parquet(
        f"{settings.output_path}/summaries"
    )
