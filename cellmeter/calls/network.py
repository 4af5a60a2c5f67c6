"""Call graph construction and analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame

from cellmeter.operators.graph import connected_components, page_rank, propagate_labels
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.similarity import find_similar_sets


def get_call_edges(events: DataFrame) -> DataFrame:
    """Return one ``src, dst`` edge per call, excluding self-loops and missing numbers."""
    calls = events.filter("cdr_type = 'voice'").selectExpr(
        "msisdn AS src", "other_meta['dest_nr'] AS dst"
    )
    return calls.filter("src != '' AND dst != '' AND src != dst")


def get_reciprocal_edges(events: DataFrame) -> DataFrame:
    """Return one edge per pair of numbers that have called each other. This excludes service lines."""
    calls = get_call_edges(events).selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high", "src < dst AS is_upward"
    )
    pairs = aggregate(
        calls, ["low", "high"], is_mutual="any(is_upward) AND any(NOT is_upward)"
    )
    return pairs.filter("is_mutual").selectExpr("low AS src", "high AS dst")


def find_components(events: DataFrame) -> DataFrame:
    """Find connected components of the reciprocal call graph, each labelled by its smallest MSISDN."""
    return connected_components(get_reciprocal_edges(events)).selectExpr(
        "node AS msisdn", "label AS component_id", "size AS component_size"
    )


def detect_communities(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities, such as families and teams, by label propagation over reciprocal edges."""
    return propagate_labels(get_reciprocal_edges(events), iterations).selectExpr(
        "node AS msisdn", "label AS community_id", "size AS community_size"
    )


def compute_influence_scores(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each number's PageRank, with edges weighted by call count."""
    edges = aggregate(get_call_edges(events), ["src", "dst"], weight="count(*)")
    return page_rank(edges, damping).withColumnRenamed("node", "msisdn")


def find_similar_callers(
    events: DataFrame, threshold: Fraction = Fraction(2, 5), min_destinations: int = 5
) -> DataFrame:
    """Find subscriber pairs whose destination sets meet a Jaccard similarity threshold.

    A match may indicate one person using two numbers.
    """
    destinations = get_call_edges(events).selectExpr("src AS owner", "dst AS item")
    return find_similar_sets(destinations, threshold, min_destinations).selectExpr(
        "owner_a AS msisdn_a",
        "owner_b AS msisdn_b",
        "shared AS shared_numbers",
        "jaccard",
    )
