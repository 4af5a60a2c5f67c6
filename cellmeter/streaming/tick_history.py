"""Validate currency ticks and append each one to a history table with exact decimal prices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.deliveries import ingest_batch
from cellmeter.feeds.quarantine import accepted
from cellmeter.feeds.ticks import TICKS, TOPIC, decode_ticks
from cellmeter.plans.tick_database import insert_ticks
from cellmeter.sources.jdbc import DatabaseTable
from cellmeter.sources.store import AppendOnlyTable, Update
from cellmeter.sources.topics import subscribe
from cellmeter.streaming.runner import TopicJobSettings, stream_to_store

HISTORY = AppendOnlyTable(
    "tick_history",
    {**TICKS, "inserted_at": "timestamp", "tick_date": "date"},
    partition_by=("tick_date",),
)


@dataclass(frozen=True, kw_only=True)
class Settings(TopicJobSettings):
    """Job settings. If ``database`` is set, ticks are also inserted there with at-least-once semantics."""

    database: DatabaseTable | None = None


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Consume the tick topic and return the history table."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        ticks = accepted(ingest_batch(update, batch, decode_ticks))
        time_exprs = (
            "current_timestamp() AS inserted_at",
            "date(tick_ts) AS tick_date",
        )
        update.append(HISTORY, ticks.selectExpr("*", *time_exprs))
        if settings.database:
            insert_ticks(ticks, settings.database)

    return stream_to_store(
        subscribe(spark, settings.source, TOPIC), settings, process_batch
    ).read_log(HISTORY)
