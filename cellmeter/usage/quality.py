"""Data quality checks and deduplication for unified CDRs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate

USAGE_MEASURE_SQL = (
    "CASE cdr_type WHEN 'voice' THEN duration_sec WHEN 'data' THEN bytes END"
)
"""SQL expression for a record's billable quantity."""

QUALITY_CHECKS = {
    "no_msisdn": "nvl(msisdn, '') = ''",
    "odd_msisdn": "msisdn RLIKE '[^0-9]'",
    "no_tower": "nvl(tower_id, '') = ''",
    "unknown_type": "nvl(cdr_type, '') NOT IN ('voice', 'data', 'sms')",
    "no_measure": f"cdr_type IN ('voice', 'data') AND {USAGE_MEASURE_SQL} IS NULL",
    "negative_measure": f"{USAGE_MEASURE_SQL} < 0",
}


def quality_profile(events: DataFrame) -> DataFrame:
    """Count daily failures of each of the ``QUALITY_CHECKS`` and duplicates by timestamp, MSISDN and type."""
    counts = {"records": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in QUALITY_CHECKS.items()
    }
    counts_by_key = aggregate(events, ["event_ts", "msisdn", "cdr_type"], **counts)
    return aggregate(
        counts_by_key,
        [F.expr("date(event_ts) AS event_date")],
        **{name: f"sum({name})" for name in counts},
        repeated="sum(records - 1)",
    )


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring map entry order, and add each row's occurrence count as ``copies``."""
    normalized = events.withColumn(
        "other_meta", F.expr("sort_array(map_entries(other_meta))")
    )
    deduplicated = aggregate(normalized, events.columns, copies="count(*)")
    return deduplicated.withColumn("other_meta", F.map_from_entries("other_meta"))
