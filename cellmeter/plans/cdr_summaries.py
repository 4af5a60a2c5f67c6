"""Aggregate unified call records into usage summaries and tower sessions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import METERED_USAGE
from cellmeter.session import run_concurrently
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import read_parquet, replace_parquet
from cellmeter.towers.sessions import MAX_GAP_SECONDS, MIN_INTERACTIONS, tower_sessions
from cellmeter.usage.summaries import coarsen, summarize

INPUT_SCHEMA = {**METERED_USAGE, "tower_id": "string"}
WINDOW_SECONDS = {"summary_15m": 900, "summary_30m": 1800, "summary_1h": 3600}
SESSIONS_TABLE_NAME = "tower_sessions"


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``window_seconds`` maps table names to window sizes. A negative ``max_gap_seconds`` means no limit."""

    window_seconds: Mapping[str, int] = field(default_factory=WINDOW_SECONDS.copy)
    max_gap_seconds: int = MAX_GAP_SECONDS
    min_interactions: int = MIN_INTERACTIONS


def run(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Overwrite each table's directory under ``output_path`` and return the tables by name."""
    events = read_parquet(spark, settings.input_path, INPUT_SCHEMA)
    summaries, sessions = run_concurrently(
        spark,
        lambda: _write_summaries(events, settings),
        lambda: _write_sessions(events, settings),
    )
    return {**summaries, SESSIONS_TABLE_NAME: sessions}


def _write_summaries(events: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Write each summary, rolling up the coarsest earlier one whose window evenly divides its own, if any."""
    summaries: dict[str, DataFrame] = {}
    for name, seconds in sorted(
        settings.window_seconds.items(), key=lambda item: item[1]
    ):
        rollup_sources = [
            source
            for source in summaries
            if seconds % settings.window_seconds[source] == 0
        ]
        summary = (
            coarsen(summaries[rollup_sources[-1]], seconds)
            if rollup_sources
            else summarize(events, seconds)
        )
        summaries[name] = replace_parquet(summary, f"{settings.output_path}/{name}")
    return summaries


def _write_sessions(events: DataFrame, settings: Settings) -> DataFrame:
    max_gap = settings.max_gap_seconds if settings.max_gap_seconds >= 0 else None
    sessions = tower_sessions(events, max_gap, settings.min_interactions)
    return replace_parquet(sessions, f"{settings.output_path}/{SESSIONS_TABLE_NAME}")
