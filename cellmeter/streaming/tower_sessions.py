"""Incrementally update a table of tower sessions as records arrive.

The *watermark* is the latest event time minus the allowed lateness. No earlier records are accepted,
so runs that ended more than the maximum gap before it are closed and appended once. The state for the
next batch is each subscriber's open run up to the watermark, as one visit, plus the records after it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.times import MINUTE
from cellmeter.operators.keyed import aggregate
from cellmeter.schemas import CDR_EVENTS, select_fields
from cellmeter.sources.store import AppendOnlyTable, Store, Table, Update
from cellmeter.sources.topics import stream_parquet
from cellmeter.sources.workspace import checkpoint
from cellmeter.streaming.runner import TableJobSettings, stream_to_store
from cellmeter.towers.sessions import (
    VISIT_AGGREGATES,
    MAX_GAP_SECONDS,
    MIN_INTERACTIONS,
    RUN_KEYS,
    events_to_visits,
    label_runs,
    aggregate_sessions,
)

TOWER_EVENT_SCHEMA = select_fields(CDR_EVENTS, "msisdn", "tower_id", "event_ts")

_SESSION_KEY_SCHEMA = {"msisdn": "string", "tower_id": "string"}
_SESSION_SCHEMA = {
    **_SESSION_KEY_SCHEMA,
    "session_start": "timestamp",
    "session_end": "timestamp",
    "interactions": "bigint",
}

CLOSED_SESSIONS = AppendOnlyTable("closed_sessions", _SESSION_SCHEMA)
OPEN_SESSIONS = Table("open_sessions", _SESSION_SCHEMA)
OPEN_VISITS = Table(
    "open_visits",
    {
        **_SESSION_KEY_SCHEMA,
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "interactions": "bigint",
    },
)
LATE_RECORDS = AppendOnlyTable("late_records", TOWER_EVENT_SCHEMA)


@dataclass(frozen=True, kw_only=True)
class Settings(TableJobSettings):
    """Job settings. Records over ``lateness_seconds`` older than one in an earlier batch go to ``LATE_RECORDS``."""

    max_gap_seconds: int = MAX_GAP_SECONDS
    min_interactions: int = MIN_INTERACTIONS
    lateness_seconds: int = 30 * MINUTE


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream unified CDRs with a non-null MSISDN, timestamp and tower, and return the sessions."""
    events = stream_parquet(
        spark, settings.input_path, TOWER_EVENT_SCHEMA, settings.input_options
    ).dropna()
    return read_sessions(
        stream_to_store(
            events,
            settings,
            lambda batch, update: _process_batch(batch, update, settings),
        )
    )


def read_sessions(store: Store) -> DataFrame:
    """Return all closed and open sessions from a single snapshot of the store."""
    with store.snapshot():
        return store.read_log(CLOSED_SESSIONS).unionByName(store.read(OPEN_SESSIONS))


def _process_batch(batch: DataFrame, update: Update, settings: Settings) -> None:
    open_visits = update.store.read(OPEN_VISITS)
    previous_watermark = _compute_watermark(open_visits, settings)
    if previous_watermark is not None:
        is_late = F.unix_seconds("event_ts") < previous_watermark
        update.append(LATE_RECORDS, batch.filter(is_late))
        batch = batch.filter(~is_late)

    visits = update.cache(open_visits.unionByName(events_to_visits(batch)))
    watermark = _compute_watermark(visits, settings)
    if watermark is None:
        return
    # Don't merge records at or after the watermark: an out-of-order record may still fall between them.
    pending_key = F.expr(
        f"IF(unix_seconds(first_ts) >= {watermark}, first_ts, NULL) AS unsettled"
    )
    labelled_visits = label_runs(visits, settings.max_gap_seconds)
    merged_visits = checkpoint(
        aggregate(labelled_visits, [*RUN_KEYS, pending_key], **VISIT_AGGREGATES)
    )

    is_open = F.unix_seconds("last_ts") >= watermark - settings.max_gap_seconds
    update.append(
        CLOSED_SESSIONS,
        aggregate_sessions(merged_visits.filter(~is_open), settings.min_interactions),
    )
    update.replace(
        OPEN_SESSIONS,
        aggregate_sessions(merged_visits.filter(is_open), settings.min_interactions),
    )
    update.replace(OPEN_VISITS, merged_visits.filter(is_open))


def _compute_watermark(visits: DataFrame, settings: Settings) -> int | None:
    """Return the watermark in epoch seconds. It never decreases, as the latest visit always stays in state."""
    return visits.selectExpr(
        f"unix_seconds(max(last_ts)) - {settings.lateness_seconds}"
    ).first()[0]
