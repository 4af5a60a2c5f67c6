"""Test graph algorithms and the similarity join against brute-force references."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cellmeter.calls.queries import call_graph_influence
from cellmeter.operators.graph import connected_components, page_rank, propagate_labels
from cellmeter.operators.similarity import find_similar_sets
from cellmeter.specs import load_sql
from tests.builders import table
from tests.compare import assert_rows, collect_rows, run_sql

EDGE_SCHEMA = {"src": "bigint", "dst": "bigint"}


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that a small graph still spans multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def assert_page_rank(scores_df, edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = dict(collect_rows(scores_df))
    assert actual == pytest.approx(dict(zip(nodes, expected, strict=True)), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1)


@pytest.mark.parametrize("is_large", [True, False])
def test_connected_components_of_long_chain_star_and_pairs(
    spark, request, many_tasks, is_large
):
    if is_large:
        request.getfixturevalue("split_small_keys")
    node_ids = Random(0).sample(range(2**62, 2**62 + 10_000), 3000)
    chain = node_ids[:2000]
    star = node_ids[2000:2900]
    paired_nodes = node_ids[2900:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2], strict=True))
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star), *pairs, *pairs]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert_rows(connected_components(table(spark, EDGE_SCHEMA, edges)), expected)


def test_label_propagation(spark, split_small_keys):
    rng = Random(0)
    edges = {tuple(sorted(rng.sample(range(80), 2))) for _ in range(90)} | {
        (0, n) for n in range(40, 80)
    }
    neighbours = defaultdict(set)
    for edge in edges:
        for node in edge:
            neighbours[node].update(edge)
    labels = {node: node for node in neighbours}
    for _ in range(3):
        label_counts = {
            node: Counter(labels[neighbour] for neighbour in neighbours[node])
            for node in neighbours
        }
        labels = {
            node: min((-n, label) for label, n in label_counts[node].items())[1]
            for node in neighbours
        }
    community_sizes = Counter(labels.values())
    expected = [(node, label, community_sizes[label]) for node, label in labels.items()]
    assert_rows(
        propagate_labels(table(spark, EDGE_SCHEMA, edges), iterations=3), expected
    )


def test_page_rank_with_hub_rank_sink_and_dangling_nodes(spark, split_small_keys):
    edges = [(0, leaf, leaf) for leaf in range(10, 60)] + [
        (leaf, 1, 1) for leaf in range(40, 90)
    ]
    edges += [(1, 2, 1), (2, 1, 1), (12, 0, 3), (12, 13, 1)]
    assert_page_rank(
        page_rank(table(spark, {**EDGE_SCHEMA, "weight": "bigint"}, edges)), edges
    )


def test_call_graph_influence_matches_reference_on_sample_data(spark, sample_dir):
    edges = run_sql(load_sql("calling_pairs"), sample_dir)
    assert_page_rank(call_graph_influence(spark, sample_dir), collect_rows(edges))


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(1)])
def test_similarity_join_matches_brute_force_jaccard(
    spark, split_small_keys, threshold
):
    rng = Random(0)
    weights = [1 / rank for rank in range(1, 61)]
    sets = {
        owner: set(rng.choices(range(60), weights, k=rng.randint(2, 14)))
        for owner in range(150)
    }
    sets |= {200: set(range(500)), 201: set(range(250, 600)), 202: set(range(500))}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    members = [(owner, item) for owner, items in sets.items() for item in items] * 2
    assert_rows(
        find_similar_sets(
            table(spark, {"owner": "int", "item": "int"}, members), threshold, 3
        ),
        expected,
    )
