"""Test SimHash fingerprints and groups against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cellmeter.llm import queries, texts
from cellmeter.llm.hamming_trie import HammingTrie
from cellmeter.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    connected_component_labels,
    sorted_rows,
    edge_case_documents,
    generate_text,
    min_ids_by_group,
    stored,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(keys, max_distance):
    pairs = combinations(range(len(keys)), 2)
    return connected_component_labels(
        len(keys),
        [(a, b) for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= max_distance],
    )


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_ids_by_group(ids, group_by_hamming_distance(fingerprints, 4)),
        )
    )


def generate_near_duplicate_keys(seed, count):
    """Generate keys by flipping 1 to 7 bits of an earlier key, straddling the tested distance thresholds."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return sorted(set(keys))


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
@pytest.mark.parametrize("count", [3, 40, 900])
def test_trie_groups_match_brute_force(count, distance):
    keys = generate_near_duplicate_keys(count, count)
    assert HammingTrie(np.array(keys, np.uint64)).groups(
        distance
    ).tolist() == group_by_hamming_distance(keys, distance)


def test_trie_avoids_all_pairs_comparison_in_dense_cluster():
    assert not HammingTrie(np.arange(300_000, dtype=np.uint64)).groups(4).any()


def test_chunked_fingerprint_matches_reference(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 7)
    for text in (generate_text(1, 3000), "two" + " " * 50 + "words", "A  b\tC\n\nd"):
        assert SimHashConfig().fingerprint(
            text.encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(part_size=20),
        SimHashConfig(subtree_size=1e-7),
        SimHashConfig(max_distance=0),
    ],
)
def test_linked_fingerprint_components_match_brute_force(spark, settings):
    keys = generate_near_duplicate_keys(5, 400)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges_df = link_fingerprints(
        spark.createDataFrame([(key,) for key in signed_keys], "node bigint"), settings
    )
    actual = connected_component_labels(
        len(keys),
        [(signed_keys.index(a), signed_keys.index(b)) for a, b in edges_df.collect()],
    )
    assert actual == group_by_hamming_distance(keys, settings.max_distance)


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 2000)
    near_duplicates = [(10 + i, f"{base_text} {generate_text(i, i)}") for i in range(8)]
    return [
        *edge_case_documents(),
        *near_duplicates,
        *((100 + i, generate_text(2, 50)) for i in range(40)),
        (7, generate_text(3, 30_000)),
    ]


def test_groups_match_reference_with_edge_cases_and_hot_keys(
    spark, rows, split_small_keys
):
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_rows((a, b % 2**64, c) for a, b, c in actual) == sorted_rows(
        reference_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [900, None, 904, 905, 905, -(2**63), 2**63 - 1, 10, 100, 7]
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    expected = [
        (a, f"{b:016x}", c)
        for a, b, c in reference_groups(stored(tiny_dir, "documents", "doc_id", "text"))
    ]
    assert sorted_rows(
        queries.simhash_groups(spark, tiny_dir).collect()
    ) == sorted_rows(expected)
