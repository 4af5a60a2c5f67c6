"""Look up a subscriber's usage in the live table maintained by the daily usage stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.store import Store
from cellmeter.usage.daily import DAILY_TABLE, read_daily
from cellmeter.usage.reports import look_up_usage, parse_request_dates, usage_entry

SHOWS_RESULT = True


@dataclass(frozen=True, kw_only=True)
class Settings:
    """``daily_path`` is the stream's output. Times are ``yyyyMMddHHmmss``; only the date part is used."""

    daily_path: str
    msisdn: str
    start_time: str
    end_time: str


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return totals by date and type as of the last committed batch, reading only the requested partitions."""
    request = settings.msisdn, settings.start_time, settings.end_time
    start_date, end_date = map(str, parse_request_dates(*request))
    store = Store(spark, settings.daily_path)
    with store.snapshot():
        dates = [
            day
            for day in store.partitions(DAILY_TABLE)
            if start_date <= day <= end_date
        ]
        usage = look_up_usage(read_daily(store, dates), *request)
    return usage.withColumn("entry", usage_entry()).select(
        "msisdn",
        "usage_date",
        "usage_type",
        "entry.category",
        "entry.measure",
        "entry.total",
    )
