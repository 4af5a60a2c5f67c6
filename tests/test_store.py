"""Tests that store updates are atomic, idempotent and limited to the affected partitions."""

from dataclasses import replace
from functools import partial

import pytest

from cellmeter.operators.keyed import add_totals, aggregate
from cellmeter.sources.store import (
    LAYERS_PER_TIER,
    BatchId,
    AppendOnlyTable,
    Store,
    Table,
)
from tests.builders import table
from tests.compare import assert_rows

SCHEMA = {"key": "int", "total": "bigint"}
TOTALS = Table("totals", SCHEMA, partition="key DIV 10")
LAYERED = replace(TOTALS, combine=lambda df: aggregate(df, ["key"], total="sum(total)"))
OTHER = Table("other", SCHEMA)
LOG = AppendOnlyTable("log", SCHEMA, partition_by=("key",))


def add(store, *rows, load=None):
    with store.update(load) as update:
        update.merge(
            TOTALS, table(store.spark, SCHEMA, rows), partial(add_totals, keys=["key"])
        )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_missing_tables_read_as_empty(store):
    assert not store.exists()
    assert (
        store.read(TOTALS).dtypes == store.read_log(LOG).dtypes == list(SCHEMA.items())
    )
    assert store.read(TOTALS).isEmpty()


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(store):
    add(store, (1, 1), (2, 1), (11, 1))
    before_df = store.read(TOTALS)
    add(store, (1, 5), (-21, 5))
    after_df = store.read(TOTALS)
    assert_rows(before_df, [(1, 1), (2, 1), (11, 1)])
    assert_rows(after_df, [(1, 6), (2, 1), (11, 1), (-21, 5)])
    (shared_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "partition=1/" in shared_file


def test_multi_table_update_is_atomic(spark, store):
    add(store, (1, 1))
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "raise_error('staged failure') AS total"
    )
    with pytest.raises(Exception, match="staged failure"), store.update(
        BatchId("feed", 0)
    ) as update:
        update.replace(TOTALS, table(spark, SCHEMA, [(2, 2)]))
        update.replace(OTHER, failing_df)
    assert_rows(store.read(TOTALS), [(1, 1)])
    assert not store.has(BatchId("feed", 0))


def test_committed_batches_are_tracked_per_source(store):
    add(store, (1, 1), load=BatchId("feed", 3))
    assert store.has(BatchId("feed", 3))
    assert not store.has(BatchId("feed", 4))
    assert not store.has(BatchId("another", 0))


def test_replace_with_empty_dataframe_truncates_table(spark, store):
    add(store, (1, 1), (11, 1))
    with store.update() as update:
        update.replace(TOTALS, table(spark, SCHEMA, []))
    assert store.read(TOTALS).isEmpty()


def test_append_is_idempotent_per_batch(spark, store):
    for batch_number in (0, 1, 1):
        with store.update(BatchId("feed", batch_number)) as update:
            update.append(
                LOG, table(spark, SCHEMA, [(1, batch_number), (None, batch_number)])
            )
    assert_rows(store.read_log(LOG), [(1, 0), (None, 0), (1, 1), (None, 1)])


def test_layers_are_compacted_only_when_tier_is_full(spark, store):
    def add_layer(*rows):
        with store.update() as update:
            update.add(LAYERED, table(spark, SCHEMA, rows))
        return set(store.read(LAYERED).inputFiles())

    base_files = add_layer((1, 100), (2, 100), (11, 100))
    for _ in range(LAYERS_PER_TIER - 2):
        assert base_files < add_layer((1, 1))
    before_df = store.read(LAYERED)
    compacted_files = add_layer((1, 1))
    assert len(compacted_files) == 2 and len(compacted_files & base_files) == 1
    assert_rows(before_df, [(1, 98 + LAYERS_PER_TIER), (2, 100), (11, 100)])
    add_layer((2, 5))
    assert_rows(store.read(LAYERED), [(1, 99 + LAYERS_PER_TIER), (2, 105), (11, 100)])
    assert_rows(
        store.read(LAYERED, keys=table(spark, {"key": "int"}, [(2,), (11,), (3,)])),
        [(2, 105), (11, 100)],
    )


def test_uncommitted_append_is_not_visible(spark, store):
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "raise_error('staged failure') AS total"
    )
    with pytest.raises(Exception, match="staged failure"), store.update() as update:
        update.append(LOG, table(spark, SCHEMA, [(1, 1)]))
        update.replace(OTHER, failing_df)
    assert store.read_log(LOG).isEmpty()
    with store.update() as update:
        update.append(LOG, table(spark, SCHEMA, [(2, 2)]))
    assert_rows(store.read_log(LOG), [(2, 2)])
    assert store.obsolete_paths()[-1].endswith("/log/*/attempt=1")


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as update:
        update.replace(TOTALS, table(spark, SCHEMA, [(2, 2)]))
        add(Store(spark, store.folder.path), (1, 1))
    assert_rows(store.read(TOTALS), [(1, 1)])


def test_changed_partition_expression_is_rejected(store):
    add(store, (1, 1))
    with pytest.raises(ValueError, match="partitioned by key DIV 10"):
        store.read(replace(TOTALS, partition="key DIV 5"))


def test_writer_deletes_only_its_own_obsolete_data(spark, tmp_path):
    add(Store(spark, str(tmp_path)), (1, 1))
    (previous_writer_dir,) = (tmp_path / "totals").iterdir()
    store = Store(spark, str(tmp_path), readable_versions=1)
    add(store, (11, 1))
    for _ in range(3):
        add(store, (1, 1))
    assert previous_writer_dir.exists()
    assert len(list((tmp_path / "totals").iterdir())) == 3
    assert_rows(store.read(TOTALS), [(1, 4), (11, 1)])
    *obsolete_version_paths, obsolete_data_path = store.obsolete_paths()
    assert len(obsolete_version_paths) == 4
    assert obsolete_data_path.endswith(str(previous_writer_dir))
