"""Call graph reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.calls import network, patterns
from cellmeter.sources.tables import load


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the reciprocal call graph."""
    return network.find_components(load(spark, data_dir, "cdr_events"))


def call_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the reciprocal call graph."""
    return network.detect_communities(load(spark, data_dir, "cdr_events"))


def call_graph_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each number in the call graph."""
    return network.compute_influence_scores(load(spark, data_dir, "cdr_events"))


def similar_calling_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs with similar sets of call destinations."""
    return network.find_similar_callers(load(spark, data_dir, "cdr_events"))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who start a call before an earlier one ends."""
    return patterns.overlapping_calls(load(spark, data_dir, "cdr_events"))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter destinations by approximate call count."""
    return patterns.find_frequent_destinations(load(spark, data_dir, "cdr_events"))
