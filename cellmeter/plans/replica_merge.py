"""Merge CDC events into a customer table replica seeded from an exported snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter.customers.replicas import (
    DEFAULT_BUCKETS,
    apply_changes,
    from_export,
    live_rows,
    replica_table,
)
from cellmeter.feeds.changes import entity_named, row_images, valid_changes
from cellmeter.sources.store import Store
from cellmeter.sources.tables import read_parquet
from cellmeter.sources.topics import read_messages


@dataclass(frozen=True, kw_only=True)
class Settings:
    """``table`` is one of ``accounts``, ``addresses`` or ``devices``.

    ``insert_only`` columns, such as a device's ``account_id``, keep their original value on update.
    """

    table: str
    export_path: str
    changes_path: str
    output_path: str
    apply_deletes: bool = True
    insert_only: Sequence[str] = ()
    buckets: int = DEFAULT_BUCKETS


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Seed the replica from the snapshot if needed, merge the CDC events, and return the current rows."""
    entity = entity_named(settings.table)
    table = replica_table(entity, settings.buckets)
    store = Store(spark, settings.output_path)
    if not store.partitions(table):
        snapshot = read_parquet(spark, settings.export_path, entity.schema)
        with store.update() as update:
            update.replace(table, from_export(snapshot, entity))

    changes = row_images(
        valid_changes(read_messages(spark, settings.changes_path)), entity
    )
    if not settings.apply_deletes:
        changes = changes.filter("cdc_operation != 'd'")
    with store.update() as update:
        merge_fn = partial(
            apply_changes, entity=entity, insert_only=settings.insert_only
        )
        update.merge(table, update.cache(changes), merge_fn)
    return live_rows(store.read(table))
