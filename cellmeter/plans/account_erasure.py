"""Propagate account deletions to the stored call records, preserving traffic totals."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.customers.erasure import erase_numbers, erased_numbers
from cellmeter.feeds.changes import ACCOUNTS, valid_changes
from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.schemas import CDR_EVENTS
from cellmeter.settings import BatchSettings
from cellmeter.sources.store import Store, Table
from cellmeter.sources.tables import read_parquet
from cellmeter.sources.topics import read_messages
from cellmeter.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

RECORDS = Table(
    "cdr_events",
    {**CDR_EVENTS, "duration_sec": "bigint", "erasure": "string"},
    partition="nvl(string(date(event_ts)), 'undated')",
)

_REPORT_AGGREGATES = {
    "erased_numbers": "count(number)",
    "subscriber_rows": "count_if(erasure = 'subscriber')",
    "destination_rows": "count_if(erasure = 'destination')",
}
REPORT = Table("report", dict.fromkeys(_REPORT_AGGREGATES, "bigint"))
"""Single-row summary of the latest run. Contains no phone numbers."""


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``input_path`` holds call records, and ``changes_path`` holds the changes since the account export."""

    accounts_path: str
    changes_path: str


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Atomically replace the redacted call records and the report, and return the records.

    Earlier versions still contain the data this run erases: remove them with ``obsolete --keep-versions 1``.
    """
    changes = valid_changes(read_messages(spark, settings.changes_path))
    accounts = read_parquet(spark, settings.accounts_path, ACCOUNTS.schema)
    numbers = checkpoint(erased_numbers(accounts, changes))
    records = erase_numbers(
        read_parquet(spark, settings.input_path, CDR_EVENTS), numbers
    )
    store = Store(spark, settings.output_path)
    with store.update() as update:
        update.replace(RECORDS, records)
        update.replace(
            REPORT,
            aggregate(
                union_by_name(numbers, records.select("erasure")),
                [],
                **_REPORT_AGGREGATES
            ),
        )
    logger.info("erased: %s", store.read(REPORT).first().asDict())
    return store.read(RECORDS)
