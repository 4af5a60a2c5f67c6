"""Shared utilities for streaming jobs: settings, triggers and exactly-once store updates.

Most feeds have unbounded lateness, so Spark could never evict their state. Those jobs keep state in
their output tables instead, and each micro-batch writes only its own rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmeter.sources.files import Folder
from cellmeter.sources.store import BatchId, Store, Update
from cellmeter.sources.topics import Broker

_STREAM_ID_FILE = "stream-id"


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Base settings. With ``trigger_seconds`` a job runs until stopped; without, until it has caught up."""

    checkpoint_path: str
    trigger_seconds: float | None = None


@dataclass(frozen=True, kw_only=True)
class TopicJobSettings(StreamSettings):
    """Settings for a job that consumes messages from ``source`` and writes tables under ``output_path``."""

    source: Broker
    output_path: str


@dataclass(frozen=True, kw_only=True)
class TableJobSettings(StreamSettings):
    """Settings for a job that streams a Parquet dataset. ``input_options`` are passed to the file source."""

    input_path: str
    output_path: str
    input_options: Mapping[str, str] = field(default_factory=dict)


def start(
    writer: DataStreamWriter, settings: StreamSettings, name: str = "main"
) -> StreamingQuery:
    """Start one of a job's queries, resuming from its checkpoint."""
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    return writer.start(checkpointLocation=f"{settings.checkpoint_path}/{name}")


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_on_trigger(
    spark: SparkSession, settings: StreamSettings, process_available: Callable[[], None]
) -> None:
    """Call ``process_available`` on each trigger, for jobs that track their own input progress."""
    if settings.trigger_seconds is None:
        process_available()
    else:
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        await_queries(
            start(
                rate_stream.writeStream.foreachBatch(lambda *_: process_available()),
                settings,
                "triggers",
            )
        )


def stream_to_store(
    stream: DataFrame,
    settings: TopicJobSettings | TableJobSettings,
    process_batch: Callable[[DataFrame, Update], None],
) -> Store:
    """Run ``process_batch(batch, update)`` for every micro-batch, committing each to the store exactly once.

    Spark checkpoints progress only after the commit. If the job stops between the two, Spark replays
    the batch, which is skipped because the store has already committed it.
    """
    spark = stream.sparkSession
    store = Store(spark, settings.output_path)
    stream_id = _get_or_create_stream_id(Folder(spark, settings.checkpoint_path))
    # Messages are deduplicated by offset, but table rows would be double-counted under a new checkpoint.
    if isinstance(settings, TableJobSettings) and store.loads().keys() - {stream_id}:
        raise ValueError(f"{settings.output_path} was written under another checkpoint")
    # Each batch is read several times. Cache Kafka batches since, unlike Parquet, Kafka has no column pruning.
    is_kafka_source = (
        isinstance(settings, TopicJobSettings) and not settings.source.path
    )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch_id = BatchId(stream_id, batch_id)
        if store.has(store_batch_id):
            # Upstream stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.update(store_batch_id) as update:
            process_batch(update.cache(batch) if is_kafka_source else batch, update)

    await_queries(start(stream.writeStream.foreachBatch(commit_batch), settings))
    return store


def _get_or_create_stream_id(checkpoint_dir: Folder) -> str:
    """Return an ID unique to this checkpoint, needed because batch IDs restart with each new checkpoint."""
    if not checkpoint_dir.exists(_STREAM_ID_FILE):
        checkpoint_dir.create_text(_STREAM_ID_FILE, f"s{uuid4().hex[:12]}")
    return checkpoint_dir.read_text(_STREAM_ID_FILE)
