"""Rebuild the daily usage table directly from CSV files in the landing zone, without a broker."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.quarantine import accepted, filter_rejected
from cellmeter.feeds.records import decode_records
from cellmeter.functions.numbers import filter_bigint_overflow, filter_within_bigint
from cellmeter.functions.tariffs import LIVE_TARIFF, Tariff
from cellmeter.sources.landing import LandingZone, parse_file_records
from cellmeter.sources.tables import replace_parquet_tables
from cellmeter.sources.workspace import cached
from cellmeter.usage.daily import TOTALS, daily_totals, priced


@dataclass(frozen=True, kw_only=True)
class Settings:
    """The ``daily_usage``, ``quarantine`` and ``overflows`` tables are written under ``output_path``."""

    landing_path: str
    output_path: str
    tariff: Tariff = LIVE_TARIFF


def run(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Overwrite the output tables and return them by name."""
    landing = LandingZone(spark, settings.landing_path)
    records = decode_records(
        parse_file_records(landing.read(landing.files()))
    ).selectExpr(
        "* EXCEPT (fields)",
        "IF(reject_reason IS NULL, NULL, to_json(fields)) AS record",
    )
    with cached(records), cached(
        priced(daily_totals(accepted(records)), settings.tariff)
    ) as daily_usage:
        return replace_parquet_tables(
            settings.output_path,
            daily_usage=filter_within_bigint(daily_usage, TOTALS).selectExpr(
                "*", "current_timestamp() AS last_updated"
            ),
            overflows=filter_bigint_overflow(daily_usage, TOTALS),
            quarantine=filter_rejected(records).select(
                "file_name", "reject_reason", "record"
            ),
        )
