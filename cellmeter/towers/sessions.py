"""Tower sessions: a subscriber's runs of consecutive records on one tower.

These differ from Spark's session windows, which would merge the two sessions on A in A, B, A. The
unit here is the *visit*: ``msisdn, tower_id, first_ts, last_ts, interactions``. A record is a visit
with one interaction. A run that can no longer be split collapses into a single longer visit, which
is how the streaming job stores open sessions between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import SLICE_COLUMN, assign_run_ids, split_hot_keys

MAX_GAP_SECONDS = 1800
MIN_INTERACTIONS = 3

RUN_KEYS = ["msisdn", "run_id", "tower_id"]
VISIT_AGGREGATES = {
    "interactions": "sum(interactions)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
}


def tower_sessions(
    events: DataFrame,
    max_gap_seconds: int | None = MAX_GAP_SECONDS,
    min_interactions: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Return runs of at least ``min_interactions`` records. Shorter runs still consume a ``run_id``."""
    # Visits are already partitioned by slice. Only a hot key's short runs can continue in another
    # task, so all other short runs are dropped before the final shuffle.
    partials = aggregate(
        label_runs(events_to_visits(events), max_gap_seconds),
        [*RUN_KEYS, SLICE_COLUMN],
        **VISIT_AGGREGATES,
    )
    candidates = partials.filter(
        f"interactions >= {min_interactions} OR {SLICE_COLUMN} IS NOT NULL"
    )
    return aggregate_sessions(candidates, min_interactions)


def events_to_visits(events: DataFrame) -> DataFrame:
    """Convert each record to a visit with one interaction."""
    return events.selectExpr(
        "msisdn",
        "tower_id",
        "event_ts AS first_ts",
        "event_ts AS last_ts",
        "1L AS interactions",
    )


def label_runs(visits: DataFrame, max_gap_seconds: int | None) -> DataFrame:
    """Add ``run_id``, numbering each subscriber's runs in order of time, then tower, nulls first.

    A run ends on a tower change or, if ``max_gap_seconds`` is set, an inactivity gap of more than that
    many whole seconds. A record with a null tower also ends a run and is dropped from the output.
    """
    is_run_start = "previous.tower_id IS NULL OR current.tower_id != previous.tower_id"
    if max_gap_seconds is not None:
        gap = "unix_seconds(current.first_ts) - unix_seconds(previous.last_ts)"
        is_run_start += f" OR {gap} > {max_gap_seconds}"
    order_cols = ["first_ts", "tower_id"]
    sliced_visits = split_hot_keys(
        visits, ["msisdn"], "first_ts", sums=["interactions"]
    )
    # Each duplicate of a null-tower record follows another null-tower record, so it also starts a run.
    increment = f"IF({is_run_start}, 1, 0) + IF(current.tower_id IS NULL, current.interactions - 1, 0)"
    runs = assign_run_ids(
        sliced_visits,
        ["msisdn"],
        order_cols,
        ["last_ts", "interactions"],
        F.expr(increment),
    )
    return runs.filter("tower_id IS NOT NULL").drop("current", "previous")


def aggregate_sessions(labelled_visits: DataFrame, min_interactions: int) -> DataFrame:
    """Aggregate visits from ``label_runs`` into sessions of at least ``min_interactions`` records."""
    return (
        aggregate(labelled_visits, RUN_KEYS, **VISIT_AGGREGATES)
        .filter(f"interactions >= {min_interactions}")
        .withColumnsRenamed({"first_ts": "session_start", "last_ts": "session_end"})
    )
