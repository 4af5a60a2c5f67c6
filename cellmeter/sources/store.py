"""Transactional, updatable tables on plain Parquet.

Parquet files are immutable, and overwriting a dataset while reading it loses data. An update therefore
writes only new folders, then commits a small JSON manifest listing the *layers* of every partition.
Updates are atomic across all tables and logs in the store, and the manifest also records which batch
produced the update. Only one writer at a time is supported.

Each micro-batch adds a layer containing only its own rows, and a partition's layers are merged on read.
Every ``LAYERS_PER_TIER`` layers in a tier are compacted into one layer in the next tier, which keeps
write amplification logarithmic and the number of layers to read small.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.schemas import Schema, conform_to_schema, to_ddl
from cellmeter.session import run_concurrently, use_utc
from cellmeter.sources.files import Folder, OwnFolder
from cellmeter.sources.tables import cluster_for_write, create_empty_df
from cellmeter.sources.workspace import persist_coalesced

LAYERS_PER_TIER = 8

_VERSIONS_DIR = "_versions"
_ATTEMPTS_DIR = "_attempts"
_UNPARTITIONED = "0"


@dataclass(frozen=True)
class Table:
    """A keyed table.

    ``partition`` is a SQL expression over the key columns that returns a non-null date or small integer.
    Files are sorted by ``sort_by`` so that lookups on those columns can skip row groups. ``combine``
    reduces rows to one per key and must be associative and commutative; without it, layers are unioned.
    """

    name: str
    schema: Schema
    partition: str = _UNPARTITIONED
    sort_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, stored as a Parquet dataset with one subfolder per update attempt."""

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch, such as a streaming micro-batch, by source and sequence number."""

    source: str
    number: int


class _Layer(NamedTuple):
    partition: str
    folder: str
    tier: int


class _WriteResult(NamedTuple):
    table: Table
    folder: OwnFolder
    added: Collection[_Layer]
    replaced: Collection[_Layer]


class Store:
    """The tables that one job maintains under ``path``. Missing tables are read as empty."""

    def __init__(self, spark: SparkSession, path: str, readable_versions: int = 100):
        use_utc(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self._readable_versions = readable_versions
        self._latest = {
            "number": 0,
            "loads": {},
            "tables": {},
            "logs": {},
            "attempt": 0,
            "abandoned": [],
        }
        self._is_pinned = False
        self._last_needed: dict[OwnFolder, int] = {}

    def exists(self) -> bool:
        """Return whether the store has a committed version."""
        return self._current()["number"] > 0

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the table's non-empty partitions as sorted strings."""
        return sorted({layer.partition for layer in self._layers(table)})

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of a table, optionally filtered by ``partitions`` and ``keys``."""

        def scan(layers: list[_Layer]) -> DataFrame:
            df = self._scan_layers(table, layers)
            return (
                df
                if keys is None
                else df.join(keys, keys.columns, "left_semi").select(*table.schema)
            )

        layers = self._layers(table, partitions)
        layer_counts = Counter(layer.partition for layer in layers)
        if not table.combine or len(layer_counts) == len(layers):
            return scan(layers)
        single_layer_df = scan(
            [layer for layer in layers if layer_counts[layer.partition] == 1]
        )
        merged_df = table.combine(
            scan([layer for layer in layers if layer_counts[layer.partition] > 1])
        )
        return single_layer_df.unionByName(conform_to_schema(merged_df, table.schema))

    def touched(self, table: Table, df: DataFrame) -> set[str]:
        """Return the existing partitions that the keys in ``df`` map to."""
        existing_partitions = set(self.partitions(table))
        if not existing_partitions:
            return existing_partitions
        partition_values = (
            df.selectExpr(f"string({table.partition})").distinct().collect()
        )
        return existing_partitions.intersection(value for (value,) in partition_values)

    def read_log(self, log: AppendOnlyTable) -> DataFrame:
        """Read the committed rows of an append-only table."""
        version = self._current()
        paths = (
            [f"{self.folder.path}/{log.name}"] if self.folder.children(log.name) else []
        )
        df = self._scan({**log.schema, "attempt": "bigint"}, paths)
        is_committed = (df.attempt <= version["attempt"]) & ~df.attempt.isin(
            version["abandoned"]
        )
        return df.filter(is_committed).select(*log.schema)

    def loads(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        return dict(self._current()["loads"])

    def has(self, load: BatchId) -> bool:
        """Return whether a batch has already been committed."""
        return load.number <= self.loads().get(load.source, -1)

    @contextmanager
    def snapshot(self) -> Iterator[None]:
        """Pin reads inside the block to one version, isolating them from concurrent commits."""
        self._current()
        was_pinned, self._is_pinned = self._is_pinned, True
        try:
            yield
        finally:
            self._is_pinned = was_pinned

    @contextmanager
    def update(self, load: BatchId | None = None) -> Iterator["Update"]:
        """Stage writes, run them concurrently and commit them atomically if nothing fails.

        Writes are skipped if the batch has already been committed.
        """
        update = Update(self, load, deepcopy(self._current()))
        try:
            with self.snapshot():
                yield update
                if load and self.has(load):
                    return
                write_results = [
                    result
                    for result in run_concurrently(self.spark, *update.writes)
                    if result
                ]
        finally:
            for df in update.cached:
                df.unpersist()
        self._publish(update.version, write_results)
        for result in write_results:
            self._compact(result.table)

    def obsolete_paths(self) -> list[str]:
        """Return the paths and glob patterns that no retained version needs, for a retention job.

        A writer only deletes layers that it created, so layers from earlier runs accumulate.
        Call this only while no writer is running: no version references an in-progress update yet.
        """
        current = self._current()
        versions = self.folder.children(_VERSIONS_DIR)
        expired = versions[: -self._readable_versions]
        retained = versions[-self._readable_versions :]
        referenced = set().union(
            *(
                _get_referenced_folders(self._version(f"{_VERSIONS_DIR}/{name}"))
                for name in retained
            )
        )
        folders = (
            f"{table}/{name}"
            for table in current["tables"]
            for name in self.folder.children(table)
        )
        obsolete = [f"{_VERSIONS_DIR}/{name}" for name in expired] + sorted(
            set(folders) - referenced
        )
        attempts = self.folder.children(_ATTEMPTS_DIR)
        obsolete += [
            f"{_ATTEMPTS_DIR}/{number}"
            for number in attempts
            if int(number) < current["attempt"]
        ]
        for log, partition_depth in current["logs"].items():
            obsolete += [
                f"{log}{'/*' * partition_depth}/attempt={number}"
                for number in current["abandoned"]
            ]
        return [f"{self.folder.path}/{name}" for name in obsolete]

    def _current(self) -> dict:
        """Return the latest version. Numbers are consecutive, so only the first lookup lists the folder."""
        if self._is_pinned:
            return self._latest
        number = self._latest["number"]
        if not self.folder.exists(_version_file(number)):
            number = int(
                max(self.folder.children(_VERSIONS_DIR), default="0").removesuffix(
                    ".json"
                )
            )
        while self.folder.exists(_version_file(number + 1)):
            number += 1
        if number != self._latest["number"]:
            self._latest = self._version(_version_file(number))
        return self._latest

    def _version(self, manifest_path: str) -> dict:
        return json.loads(self.folder.read_text(manifest_path))

    def _layers(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[_Layer]:
        entry = self._current()["tables"].get(table.name)
        if entry and entry["partition"] != table.partition:
            raise ValueError(
                f"table {table.name} is partitioned by {entry['partition']}"
            )
        layers = map(_Layer._make, entry["layers"] if entry else ())
        return [
            layer
            for layer in layers
            if partitions is None or layer.partition in partitions
        ]

    def _scan_layers(self, table: Table, layers: list[_Layer]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{layer.folder}/partition={layer.partition}"
            for layer in layers
        ]
        return self._scan(table.schema, paths)

    def _scan(self, schema: Schema, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaced: Collection[_Layer] = (),
        tier: int = 0,
    ) -> _WriteResult:
        folder = self.folder.new_subfolder(f"{table.name}/layer")
        with_partition_df = conform_to_schema(df, table.schema).withColumn(
            "partition", F.expr(table.partition)
        )
        clustered_df = cluster_for_write(
            with_partition_df,
            [] if table.partition == _UNPARTITIONED else ["partition"],
        )
        sorted_df = clustered_df.sortWithinPartitions("partition", *table.sort_by)
        sorted_df.write.partitionBy("partition").parquet(folder.path)
        partitions = (
            name.removeprefix("partition=")
            for name in self.folder.children(folder.name)
        )
        return _WriteResult(
            table,
            folder,
            [_Layer(value, folder.name, tier) for value in partitions],
            replaced,
        )

    def _compact(self, table: Table) -> None:
        """Compact full tiers. Safe to interrupt: each pass commits its own version and changes no rows."""
        while True:
            layers, version = self._layers(table), deepcopy(self._latest)
            layer_counts = Counter((layer.partition, layer.tier) for layer in layers)
            candidates = [
                layer
                for layer in layers
                if layer_counts[layer.partition, layer.tier] >= LAYERS_PER_TIER
            ]
            if not candidates:
                return
            tier = min(layer.tier for layer in candidates)
            layers_to_compact = [layer for layer in candidates if layer.tier == tier]
            df = self._scan_layers(table, layers_to_compact)
            merged_df = table.combine(df) if table.combine else df
            self._publish(
                version, [self._write(table, merged_df, layers_to_compact, tier + 1)]
            )

    def _publish(self, version: dict, write_results: Collection[_WriteResult]) -> None:
        version["number"] += 1
        for table, folder, added, replaced in write_results:
            entry = version["tables"].setdefault(
                table.name, {"partition": table.partition, "layers": []}
            )
            entry["layers"] = sorted(
                {*map(_Layer._make, entry["layers"]), *added} - set(replaced)
            )
            self._last_needed[folder] = version["number"]
        self.folder.create_text(_version_file(version["number"]), json.dumps(version))

        # Delete folders written by this instance once no retained version references them.
        referenced = _get_referenced_folders(version)
        for folder, last_referenced_version in list(self._last_needed.items()):
            if folder.name in referenced:
                self._last_needed[folder] = version["number"]
            elif version["number"] - last_referenced_version >= self._readable_versions:
                folder.remove()
                del self._last_needed[folder]


def _version_file(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:012d}.json"


def _get_referenced_folders(version: dict) -> set[str]:
    return {
        folder
        for entry in version["tables"].values()
        for _, folder, _ in entry["layers"]
    }


class Update:
    """The staged writes for one batch. Reads see the previous version until the update commits."""

    def __init__(self, store: Store, load: BatchId | None, version: dict):
        self.store = store
        self.load = load
        self.version = version
        self.writes: list[Callable[[], _WriteResult | None]] = []
        self.cached: list[DataFrame] = []
        if load:
            version["loads"][load.source] = load.number

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the update ends."""
        self.cached.append(persist_coalesced(df))
        return df

    def add(self, table: Table, df: DataFrame) -> None:
        """Add ``df`` (one row per key) as a new layer without reading or rewriting existing data."""
        self.writes.append(partial(self.store._write, table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.writes.append(
            partial(self.store._write, table, df, self.store._layers(table, partitions))
        )

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``combine(existing_df, changes_df)``."""
        affected_partitions = self.store.touched(table, changes_df)
        self.replace(
            table,
            combine(self.store.read(table, affected_partitions), changes_df),
            affected_partitions,
        )

    def append(self, log: AppendOnlyTable, df: DataFrame) -> None:
        """Add rows to an append-only table."""
        self.version["logs"][log.name] = len(log.partition_by)
        with_attempt_df = conform_to_schema(df, log.schema).withColumn(
            "attempt", F.lit(self._attempt)
        )
        writer = cluster_for_write(with_attempt_df, log.partition_by).write.partitionBy(
            *log.partition_by, "attempt"
        )
        self.writes.append(
            partial(writer.parquet, f"{self.store.folder.path}/{log.name}", "append")
        )

    @cached_property
    def _attempt(self) -> int:
        """Reserve an attempt number for this update's appends. Earlier uncommitted attempts stay hidden."""
        folder = self.store.folder
        number = self.version["attempt"] + 1
        while folder.exists(f"{_ATTEMPTS_DIR}/{number}"):
            self.version["abandoned"].append(number)
            number += 1
        folder.create_text(f"{_ATTEMPTS_DIR}/{number}", "")
        self.version["attempt"] = number
        return number
