"""Tower reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.tables import load
from cellmeter.towers import mobility, sessions


def tower_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tower sessions, split on a tower change or more than 30 minutes of inactivity."""
    return sessions.tower_sessions(load(spark, data_dir, "cdr_events"))


def tower_sessions_without_gap_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tower sessions with no inactivity timeout."""
    return sessions.tower_sessions(
        load(spark, data_dir, "cdr_events"), max_gap_seconds=None
    )


def tower_handover_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and bounces between towers."""
    return mobility.handover_flows(load(spark, data_dir, "cdr_events"))


def tower_commute_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by their primary night and work towers."""
    return mobility.commute_matrix(load(spark, data_dir, "cdr_events"))
