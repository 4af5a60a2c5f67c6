"""Incrementally append new hours to the hourly bill, carrying each subscriber's balance forward.

Billed hours are immutable. Late-arriving usage for a billed hour, found in a new input file, is
posted to the ``adjustments`` table instead and applied to the balance before the new hours.
"""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.billing.balances import post
from cellmeter.billing.hourly import hourly_charges
from cellmeter.functions.tariffs import BILLING_TARIFF, Tariff
from cellmeter.functions.times import HOUR
from cellmeter.schemas import METERED_USAGE
from cellmeter.settings import BatchSettings
from cellmeter.sources.landing import create_file_names_df
from cellmeter.sources.store import AppendOnlyTable, Store, Table
from cellmeter.sources.tables import read_parquet

_BILL_ENTRY_SCHEMA = {
    "msisdn": "string",
    "hour_start": "timestamp",
    "hour_cost_zar": "double",
    "hour_voice_seconds": "bigint",
    "hour_data_bytes": "bigint",
    "opening_balance_zar": "double",
    "running_balance_zar": "double",
}
BILL = AppendOnlyTable(
    "hourly_bill",
    {**_BILL_ENTRY_SCHEMA, "bill_date": "date"},
    partition_by=("bill_date",),
)
ADJUSTMENTS = AppendOnlyTable(
    "adjustments", {**_BILL_ENTRY_SCHEMA, "posted_at": "timestamp"}
)
CLOSINGS = Table("closings", {"closed_until": "bigint"})
"""High-water mark of each run: the end of its last billed hour, in epoch seconds."""
INPUT_FILES = Table("input_files", {"file_name": "string"})


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """Hours ending at or before ``until`` (a date or datetime) are billed; ``None`` bills all hours.

    ``until`` defaults to now, so that a future-dated record cannot close earlier hours prematurely.
    ``input_path`` must be append-only. If billed files are missing, the input may have been rewritten
    and would be billed twice, so the job fails. Set ``input_expires`` if old files are deleted by design.
    """

    until: date | None = field(default_factory=lambda: datetime.now(UTC))
    input_expires: bool = False
    tariff: Tariff = BILLING_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Bill the hours after the high-water mark, post late usage as adjustments, and return the full bill."""
    store = Store(spark, settings.output_path)
    tariff = settings.tariff
    usage = read_parquet(spark, settings.input_path, METERED_USAGE)
    new_files = _find_new_files(usage, store.read(INPUT_FILES), settings)
    (closed_until,) = store.read(CLOSINGS).selectExpr("max(closed_until)").first()
    billable, is_late = usage, F.lit(False)
    if settings.until:
        billable = usage.filter(
            f"event_ts < date_trunc('hour', TIMESTAMP '{settings.until}')"
        )
    if closed_until is not None:
        cutoff = F.timestamp_seconds(F.lit(closed_until))
        late = usage.filter(
            _normalize_uri("_metadata.file_path").isin(new_files)
            & (usage.event_ts < cutoff)
        )
        billable = billable.filter(billable.event_ts >= cutoff).unionByName(late)
        is_late = F.col("hour_start") < cutoff

    charges = hourly_charges(billable.dropna(subset=["msisdn", "event_ts"]), tariff)
    with store.update() as update:
        units = tariff.units("hour_voice_seconds", "hour_data_bytes")
        entries = post(update, charges.withColumn("units", units), tariff)
        update.append(
            BILL,
            entries.filter(~is_late).withColumn("bill_date", F.to_date("hour_start")),
        )
        update.append(
            ADJUSTMENTS,
            entries.filter(is_late).withColumn("posted_at", F.current_timestamp()),
        )
        update.add(
            CLOSINGS,
            entries.selectExpr(
                f"unix_seconds(max(hour_start)) + {HOUR} AS closed_until"
            ),
        )
        update.add(INPUT_FILES, create_file_names_df(spark, new_files))
    return store.read_log(BILL).drop("bill_date")


def _find_new_files(
    usage: DataFrame, processed_files: DataFrame, settings: Settings
) -> list[str]:
    current_files = create_file_names_df(usage.sparkSession, usage.inputFiles())
    current_files = current_files.select(_normalize_uri("file_name").alias("file_name"))
    if (
        not settings.input_expires
        and not processed_files.join(current_files, "file_name", "left_anti").isEmpty()
    ):
        raise ValueError(f"files that were billed are gone from {settings.input_path}")
    return [
        name
        for (name,) in current_files.join(
            processed_files, "file_name", "left_anti"
        ).collect()
    ]


def _normalize_uri(uri_col: str) -> Column:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without a host."""
    return F.replace(uri_col, F.lit(":///"), F.lit(":/"))
