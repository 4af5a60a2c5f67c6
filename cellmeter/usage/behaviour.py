"""Subscriber behaviour analytics: retention, record sizes, top sites and device registrations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.feeds.deliveries import MESSAGE_ID
from cellmeter.functions.numbers import EXACT_INTEGER_TYPE
from cellmeter.operators.keyed import (
    aggregate,
    aggregate_sketches,
    union_by_name,
    top_per_key,
)
from cellmeter.operators.ordered import add_running_aggregates, split_known_hot_keys
from cellmeter.operators.skew import HotKeys, skewed_join
from cellmeter.sources.workspace import checkpoint
from cellmeter.usage.quality import USAGE_MEASURE_SQL

MIN_VALID_DATE = date(2000, 1, 1)
"""Records dated before this come from equipment whose clock was reset."""


def retention_cohorts(
    events: DataFrame, start_date: date = MIN_VALID_DATE
) -> DataFrame:
    """Compute daily retention for cohorts of subscribers grouped by first active date."""
    daily_activity = (
        events.filter((events.msisdn != "") & (events.event_ts >= start_date))
        .selectExpr("msisdn", "date(event_ts) AS active_date")
        .distinct()
        .withColumn(
            "cohort_date", F.min("active_date").over(Window.partitionBy("msisdn"))
        )
    )
    cohorts = aggregate(
        daily_activity,
        ["cohort_date", F.expr("datediff(active_date, cohort_date) AS day_no")],
        active_subscribers="count(*)",
    )
    cohort_size = F.max("active_subscribers").over(Window.partitionBy("cohort_date"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_subscribers / cohort_size AS retention"
    )


def size_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the daily p50, p95 and p99 of call duration and data record size using sketches.

    The rank error is at most ``1 / accuracy`` of the day's record count.
    """
    measurements = events.selectExpr(
        "date(event_ts) AS event_date", "cdr_type", f"{USAGE_MEASURE_SQL} AS measure"
    ).dropna()
    keys = ["event_date", "cdr_type"]
    return aggregate_sketches(
        measurements,
        keys,
        records="count(*)",
        found=f"percentile_approx(measure, array(0.5, 0.95, 0.99), {accuracy})",
    ).selectExpr(
        *keys, "records", "found[0] AS p50", "found[1] AS p95", "found[2] AS p99"
    )


def top_sites(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` web hosts by total bytes for each data type."""
    host_sql = r"regexp_extract(other_meta['website_url'], r'(?i)\Ahttps?://(?:www\.)?([^/?#:]*)')"
    visits = events.filter("cdr_type = 'data'").selectExpr(
        "nvl(other_meta['data_type'], 'unknown') AS data_type",
        f"lower({host_sql}) AS host",
        "msisdn",
        "bytes",
    )
    measures = {
        "total_bytes": "sum(nvl(bytes, 0))",
        "records": "count(*)",
        "subscribers": "count(DISTINCT msisdn)",
    }
    sites = aggregate(visits.filter("host != ''"), ["data_type", "host"], **measures)
    ranked = top_per_key(
        sites, ["data_type"], [F.desc("total_bytes"), "host"], limit, "site_rank"
    )
    return ranked.select("data_type", "site_rank", "host", *measures)


def usage_around_device_registration(
    device_images: DataFrame, accounts: DataFrame, usage: DataFrame, hours: int = 72
) -> DataFrame:
    """Return the account's data usage in the ``hours`` before and after each device registration.

    Both values are differences of the MSISDN's running byte total. This avoids a range join, so the
    cost per MSISDN grows with the sum of its registrations and usage records rather than their product.
    """
    account_msisdns = accounts.selectExpr(
        "account_id", "nullif(phone_number, '') AS msisdn"
    )
    device_inserts = checkpoint(
        device_images.filter("cdc_operation = 'c'")
        .selectExpr(
            *MESSAGE_ID,
            "device_id",
            "device_type",
            "broker_ts AS added_at",
            "account_id",
        )
        .distinct()
    )
    registrations = checkpoint(
        skewed_join(device_inserts, account_msisdns, ["account_id"], "left").drop(
            "account_id"
        )
    )
    boundaries = (
        registrations.filter("msisdn IS NOT NULL")
        .selectExpr(
            *MESSAGE_ID, "msisdn", "added_at", "explode(array(-1, 0, 1)) AS side"
        )
        .withColumn("event_ts", F.expr(f"timestampadd(HOUR, side * {hours}, added_at)"))
    )
    data_usage = usage.filter("cdr_type = 'data' AND event_ts IS NOT NULL")
    timeline = union_by_name(
        data_usage.selectExpr("msisdn", "event_ts", "true AS is_usage", "bytes"),
        boundaries.selectExpr(
            "msisdn", "event_ts", "false AS is_usage", *MESSAGE_ID, "side"
        ),
    )
    hot_keys = HotKeys.find(timeline, ["msisdn"], "event_ts")
    running_totals = add_running_aggregates(
        hot_keys.join(
            split_known_hot_keys(timeline, hot_keys, sums=["bytes"]),
            registrations.select("msisdn").distinct(),
            "left_semi",
        ),
        ["msisdn"],
        ["event_ts", "is_usage"],
        {"earlier": (F.sum, F.col("bytes").cast(EXACT_INTEGER_TYPE))},
    )

    def running_total_at(side: int) -> str:
        return f"nvl(max(earlier) FILTER (WHERE side = {side}), 0)"

    usage_totals = aggregate(
        running_totals.filter("NOT is_usage"),
        MESSAGE_ID,
        bytes_before=f"bigint({running_total_at(0)} - {running_total_at(-1)})",
        bytes_after=f"bigint({running_total_at(1)} - {running_total_at(0)})",
    )
    return registrations.join(usage_totals, MESSAGE_ID, "left").fillna(
        0, ["bytes_before", "bytes_after"]
    )
