"""Apply change data capture (CDC) events to replicas of the account, address and device tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.customers.replicas import (
    DEFAULT_BUCKETS,
    change_layer,
    live_rows,
    replica_table,
)
from cellmeter.feeds.changes import ENTITIES, decode_changes, row_images
from cellmeter.feeds.deliveries import ingest_batch
from cellmeter.feeds.quarantine import accepted
from cellmeter.sources.store import Store, Update
from cellmeter.sources.topics import subscribe
from cellmeter.streaming.runner import TopicJobSettings, stream_to_store


@dataclass(frozen=True, kw_only=True)
class Settings(TopicJobSettings):
    """Job settings. ``buckets`` cannot change once the replicas exist; use about one per million rows."""

    topic_pattern: str = r".*\.(accounts|addresses|devices)"
    buckets: int = DEFAULT_BUCKETS


def run(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Consume the CDC topics and return the replicas, keyed by table name."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        changes_df = accepted(ingest_batch(update, batch_df, decode_changes))
        for entity in ENTITIES:
            table = replica_table(entity, settings.buckets)
            update.add(table, change_layer(row_images(changes_df, entity), entity))

    messages_df = subscribe(spark, settings.source, settings.topic_pattern)
    return read_replicas(
        stream_to_store(messages_df, settings, process_batch), settings.buckets
    )


def read_replicas(
    store: Store, num_buckets: int = DEFAULT_BUCKETS
) -> dict[str, DataFrame]:
    """Return the current rows of each replica, keyed by table name."""
    return {
        entity.name: live_rows(store.read(replica_table(entity, num_buckets)))
        for entity in ENTITIES
    }
