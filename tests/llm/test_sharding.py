"""Test shard assignment against a reference implementation of consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pytest

from cellmeter.llm import queries
from cellmeter.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import documents, sorted_rows, edge_case_documents, stored


def assert_balanced_and_gapless(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert set(loads) <= set(range(num_shards))
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard, load in sorted(loads.items()) for slot in range(load)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def make_doc_ids(spark, num_rows, num_partitions=4):
    return spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
        "id AS doc_id"
    )


@pytest.mark.parametrize(
    "ring", [HashRing(7, 5), HashRing(7, 5, slack=0.1), HashRing(1, 1)]
)
def test_rows_overflow_clockwise_past_full_shards(spark, ring):
    docs_df = make_doc_ids(spark, 1000)
    nodes = ring.nodes(spark)
    capacities = ring.capacities(1000)
    hashed_rows = sorted(docs_df.selectExpr("xxhash64(doc_id)", "doc_id").collect())
    expected = {}
    loads = Counter()
    for step in range(len(nodes)):
        for position, doc_id in hashed_rows:
            shard = nodes[(bisect_left(nodes, (position,)) + step) % len(nodes)][1]
            if doc_id not in expected and loads[shard] < capacities[shard]:
                expected[doc_id] = shard, loads[shard]
                loads[shard] += 1
    assert {
        row.doc_id: (row.shard, row.slot)
        for row in assign_shards(docs_df, ring).collect()
    } == expected


def test_adding_shard_or_rows_reassigns_few_documents(spark):
    def get_shard_by_doc(num_rows, ring):
        return dict(
            assign_shards(make_doc_ids(spark, num_rows), ring)
            .select("doc_id", "shard")
            .collect()
        )

    before = get_shard_by_doc(20_000, HashRing(24))
    for after, max_moved_ratio in (
        (get_shard_by_doc(20_000, HashRing(25)), 0.10),
        (get_shard_by_doc(20_200, HashRing(24)), 0.03),
    ):
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < max_moved_ratio * len(before)


def test_hot_key_overflow_is_independent_of_partitioning(spark):
    def collect_assignments(num_partitions):
        docs_df = make_doc_ids(spark, 3000, num_partitions).selectExpr(
            "*", "IF(doc_id % 3 = 0, NULL, doc_id) AS source"
        )
        return assign_shards(docs_df, HashRing(24), ["source"], ["doc_id"]).collect()

    rows = collect_assignments(2)
    assert_balanced_and_gapless(rows, 24)
    assert sorted_rows(rows) == sorted_rows(collect_assignments(7))


def test_shards_and_writes_edge_case_rows_preserving_columns(spark, tmp_path):
    docs_df = documents(spark, edge_case_documents()).selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(docs_df, HashRing(24))
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_gapless(rows, 24)
    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
        edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).collect() == []


def test_query_lists_all_documents_without_python_workers(spark, sample_dir):
    manifest_df = queries.document_shards(spark, sample_dir)
    rows = manifest_df.collect()
    assert_balanced_and_gapless(rows, 24)
    docs = stored(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode())) for doc_id, text in docs
    ]
    assert sorted_rows(row[:3] for row in rows) == sorted_rows(expected)
    assert "Python" not in manifest_df._jdf.queryExecution().executedPlan().toString()
