"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import queries
from cellmeter.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from cellmeter.llm.suffix_arrays import build_lcp_array, build_suffix_array
from cellmeter.session import overriding
from tests.llm.corpus import (
    documents,
    sorted_rows,
    edge_case_documents,
    generate_text,
    stored,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1
).map(b"".join)


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained


def assert_matches_reference(spark, rows, config):
    actual = remove_duplicate_substrings(documents(spark, rows), config).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_substring_dedup(rows, config.length)
    )


@settings(database=None, deadline=None, max_examples=300)
@given(small_alphabet_bytes, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    suffix_array = build_suffix_array(text, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


def test_edge_cases_and_min_length_boundary(spark):
    passage = generate_text(1, 200).encode().hex()
    rows = [
        *edge_case_documents(),
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, f"{passage[1000:1450]} within one document {passage[1000:1450]}"),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, "é" + passage[1500:1900]),
        (9, "©" + passage[1500:1900]),
    ]
    assert_matches_reference(spark, rows, SubstringDedupConfig())


def test_finds_duplicates_across_blocks_and_shards(spark):
    long_text = generate_text(2, 25_000)
    rows = [
        (1, long_text),
        (2, long_text[30_000:34_000]),
        (3, "ab" * 60_000),
        (4, long_text[-401:]),
    ]
    assert_matches_reference(
        spark, rows, SubstringDedupConfig(shard_bytes=20_000, windows_per_range=30_000)
    )


def test_merges_common_substring_across_shards(spark, split_small_keys):
    shared_text = generate_text(3, 50)
    rows = [
        (
            i,
            f"{generate_text(i % 70, 40)} {shared_text} {generate_text(1000 + i % 90, 40)}",
        )
        for i in range(100)
    ]
    assert_matches_reference(
        spark, rows, SubstringDedupConfig(shard_bytes=3_000, windows_per_range=20_000)
    )


@pytest.mark.parametrize("length", [1, 12, 17])
def test_dense_duplicates_in_small_shards(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(150))) + chr(40 + i))
        for i in range(40)
    ]
    assert_matches_reference(
        spark,
        rows,
        SubstringDedupConfig(length, shard_bytes=200, windows_per_range=500),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_and_reuses_shuffle(spark, tiny_dir):
    reference = reference_substring_dedup(
        stored(tiny_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (i, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for i, size, spans, retained in reference
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = queries.repeated_passages(spark, tiny_dir)
        assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
