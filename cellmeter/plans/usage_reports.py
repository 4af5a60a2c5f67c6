"""Validate a table of usage requests and build a JSON response for each."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import DAILY_USAGE, USAGE_REQUESTS
from cellmeter.sources.store import Store
from cellmeter.sources.tables import read_parquet, replace_parquet
from cellmeter.usage.daily import DAILY_TABLE, read_daily
from cellmeter.usage.reports import (
    build_usage_responses,
    collect_requested_periods,
    response_document,
)


@dataclass(frozen=True, kw_only=True)
class Settings:
    """``daily_path`` is either a Parquet dataset or a store maintained by an incremental daily usage job."""

    requests_path: str
    daily_path: str
    output_path: str


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the response table, with each JSON body in the ``document`` column."""
    requests = read_parquet(spark, settings.requests_path, USAGE_REQUESTS)
    daily_usage = _read_periods(
        spark, settings.daily_path, collect_requested_periods(requests)
    )
    responses = build_usage_responses(requests, daily_usage).withColumn(
        "document", response_document()
    )
    return replace_parquet(responses, settings.output_path)


def _read_periods(
    spark: SparkSession, path: str, periods: list[tuple[date, date]]
) -> DataFrame:
    """Read daily usage for the requested date ranges, pruning other partitions and row groups."""
    store = Store(spark, path)
    with store.snapshot():
        if store.exists():
            dates = store.partitions(DAILY_TABLE)
            return read_daily(
                store,
                {
                    day
                    for start, end in periods
                    for day in dates
                    if str(start) <= day <= str(end)
                },
            )
    predicate = " OR ".join(
        f"usage_date BETWEEN DATE '{start}' AND DATE '{end}'" for start, end in periods
    )
    return read_parquet(spark, path, DAILY_USAGE).filter(predicate or "false")
