"""Test near-duplicate pairs from the pivot index against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from cellmeter.llm.embedding_dedup import find_near_duplicate_vectors
from cellmeter.llm.pivot_index import PivotIndex
from tests.llm.corpus import make_df, connected_component_labels, sorted_rows


def embeddings(spark, rows):
    return make_df(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.vecdot(vectors, orthogonal)[:, None]
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return adjacency.sum(axis=1), connected_component_labels(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )


@pytest.mark.parametrize(
    "dimension, count", [(3, 100), (16, 700), (64, 1500), (384, 500)]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, count):
    rng = np.random.default_rng(dimension)
    base = l2_normalize(rng.standard_normal((count, dimension)))
    vectors = np.concatenate(
        [base, 3 * rotate_vectors(rng, base, 0.9001), rotate_vectors(rng, base, 0.8999)]
    )
    rows = (
        find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
        .orderBy("vec_id")
        .collect()
    )
    actual, (expected, _) = np.array(
        [row.n_links for row in rows]
    ), brute_force_duplicates(vectors)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


@pytest.mark.parametrize("options", [{}, {"part_size": 300}, {"recall": 1}])
def test_matches_brute_force_on_large_cluster_duplicates_and_chain(spark, options):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((300, 32)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    cluster = rotate_vectors(rng, np.repeat(base[:1], 700, axis=0), 0.995)
    vectors = rng.permutation(
        np.concatenate([base, *chain, cluster, cluster[:50], base[5:9]])
    )
    degrees, labels = brute_force_duplicates(vectors)
    expected = [
        (i, int(degrees[i]), labels[i], i == labels[i]) for i in range(len(vectors))
    ]
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), **options
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_shared_pivot_counts_prune_most_unrelated_pairs_in_posting_list():
    index = PivotIndex.calibrated(64, 20_000, 0.9, 0.995)
    signatures = index.describe(np.random.default_rng(5).standard_normal((20_000, 64)))
    posting_list = signatures[(signatures[:, : index.posted] == 0).any(axis=1)]
    assert len(posting_list) < 400
    assert np.triu(index.candidates(posting_list, posting_list, 0), 1).mean() < 0.01


def test_handles_edge_case_vectors(spark, split_small_keys):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        None,
        [],
        [],
        [0, 0],
        [0, -0.0],
        [1, None],
        [1, None],
        [1, nan],
        [1, nan],
        [inf, 1],
        [inf, 1],
    ]
    rows = [
        *enumerate(invalid),
        *[(20, [1, 1]), (20, [1, 1]), (None, [1e300, 1e300]), (21, [1e-300, 1e-300])],
        *[(30, [1, 1, 0]), (None, [-1, -1]), (40, [2]), (41, [5]), (42, [-5])],
    ]
    expected = [
        *((i, 0, i, True) for i in range(len(invalid))),
        *[
            (20, 3, 20, True),
            (20, 3, 20, True),
            (None, 3, 20, False),
            (21, 3, 20, False),
        ],
        *[
            (30, 0, 30, True),
            (None, 0, None, False),
            (40, 1, 40, True),
            (41, 1, 40, False),
            (42, 0, 42, True),
        ],
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows)).collect()
    ) == sorted_rows(expected)
