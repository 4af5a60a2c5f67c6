"""Publish the records of each new CSV file in the landing zone to the voice or data topic.

Each batch saves its file list to a manifest, publishes the records, and only then marks the files as ingested.
Offsets are assigned in order of file name and position, continuing from earlier batches. After a restart,
the same files get the same offsets, so consumers can deduplicate republished records.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.feeds.publishing import build_file_record_messages
from cellmeter.operators.joins import broadcast_if_small
from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.operators.ordered import through_row
from cellmeter.sources.landing import (
    LandingZone,
    create_file_names_df,
    explode_records,
    split_files,
)
from cellmeter.sources.store import BatchId, Store, Table
from cellmeter.sources.topics import Broker, publish
from cellmeter.streaming.runner import StreamSettings, run_on_trigger

INGESTED_FILES = Table(
    "ingested_files", {"file_name": "string", "feed": "string", "messages": "bigint"}
)

_SOURCE = "landing"


@dataclass(frozen=True, kw_only=True)
class Settings(StreamSettings):
    """Job settings. A single job assigns offsets per ``destination`` and tracks its files in ``checkpoint_path``."""

    landing_path: str
    destination: Broker
    max_files_per_batch: int = 50_000


def run(spark: SparkSession, settings: Settings) -> None:
    """Ingest each ``.csv`` file once, regardless of any other characters in its name."""
    landing_zone = LandingZone(spark, settings.landing_path)
    checkpoint_store = Store(spark, settings.checkpoint_path)

    def ingest_pending_files() -> None:
        while _ingest_batch(landing_zone, checkpoint_store, settings):
            pass

    run_on_trigger(spark, settings, ingest_pending_files)


def _ingest_batch(
    landing_zone: LandingZone, checkpoint_store: Store, settings: Settings
) -> bool:
    """Ingest one batch of files and return whether more may be pending."""
    batch_id = BatchId(_SOURCE, checkpoint_store.loads().get(_SOURCE, -1) + 1)
    manifest_path = f"claims/{batch_id.number}.json"
    is_replay = checkpoint_store.folder.exists(manifest_path)
    if is_replay:
        file_sizes = json.loads(checkpoint_store.folder.read_text(manifest_path))
    elif file_sizes := _find_new_files(
        landing_zone.files(), checkpoint_store, settings.max_files_per_batch
    ):
        checkpoint_store.folder.create_text(manifest_path, json.dumps(file_sizes))
    else:
        return False

    with checkpoint_store.update(batch_id) as update:
        parts_df = update.cache(split_files(landing_zone.read(file_sizes)))
        offsets_df = broadcast_if_small(
            _compute_part_offsets(parts_df, checkpoint_store.read(INGESTED_FILES))
        )
        parts_with_offsets_df = parts_df.join(
            offsets_df, ["file_name", "part_no", "feed"]
        )
        publish(
            build_file_record_messages(explode_records(parts_with_offsets_df)),
            settings.destination,
        )
        update.add(
            INGESTED_FILES,
            aggregate(offsets_df, ["file_name", "feed"], messages="sum(messages)"),
        )
    return is_replay or len(file_sizes) == settings.max_files_per_batch


def _find_new_files(
    file_sizes: Mapping[str, int], checkpoint_store: Store, limit: int
) -> dict[str, int]:
    new_files_df = create_file_names_df(checkpoint_store.spark, file_sizes).join(
        checkpoint_store.read(INGESTED_FILES), "file_name", "left_anti"
    )
    return {
        name: file_sizes[name]
        for (name,) in new_files_df.orderBy("file_name").limit(limit).collect()
    }


def _compute_part_offsets(parts_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Compute the ``messages`` count and ``first_offset`` for each file part."""
    part_counts_df = parts_df.selectExpr(
        "file_name", "part_no", "feed", "size(records) AS messages"
    )
    ingested_counts_df = aggregate(ingested_df, ["feed"], messages="sum(messages)")
    running_total = F.sum("messages").over(
        through_row(Window.partitionBy("feed").orderBy("file_name", "part_no"))
    )
    offsets_df = union_by_name(ingested_counts_df, part_counts_df).withColumn(
        "first_offset", running_total - F.col("messages")
    )
    return offsets_df.filter("file_name IS NOT NULL")
