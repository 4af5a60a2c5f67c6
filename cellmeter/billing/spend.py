"""Subscriber spend analysis: statements, rankings, peaks, alerts and revenue breakdowns.

Amounts are compared in a tariff's exact units, so ties and limits never depend on rounding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.customers.dimensions import number_owners
from cellmeter.functions.tariffs import BILLING_TARIFF, MONEY_TYPE, Tariff
from cellmeter.functions.times import HOUR
from cellmeter.operators.keyed import aggregate, union_by_name, top_per_key
from cellmeter.operators.ordered import (
    add_running_aggregates,
    split_hot_keys,
    split_known_hot_keys,
    through_ties,
)
from cellmeter.operators.skew import HotKeys
from cellmeter.sources.workspace import checkpoint
from cellmeter.usage.summaries import RECORD_BYTES, RECORD_SECONDS

_TOTAL_AGGREGATES = {
    name: f"sum({name})" for name in ("records", "voice_seconds", "data_bytes")
}


def filter_attributable_usage(usage: DataFrame) -> DataFrame:
    """Return records with a non-empty MSISDN and a non-null event timestamp."""
    return usage.filter("msisdn != '' AND event_ts IS NOT NULL")


def aggregate_spend(
    usage: DataFrame, keys: Sequence[Column | str], tariff: Tariff
) -> DataFrame:
    """Sum ``records``, ``voice_seconds`` and ``data_bytes`` per key and add the exact cost in ``units``."""
    totals = aggregate(_compute_usage_measures(usage), keys, **_TOTAL_AGGREGATES)
    return totals.withColumn("units", tariff.units("voice_seconds", "data_bytes"))


def build_monthly_statements(
    usage: DataFrame, accounts: DataFrame, tariff: Tariff = BILLING_TARIFF
) -> DataFrame:
    """Build monthly subscriber statements in whole cents, with balances and the billing account."""
    month = F.trunc("event_ts", "month").alias("month_start")
    charges = {
        "voice_zar": tariff.voice_charge("voice_seconds"),
        "data_zar": tariff.data_charge("data_bytes"),
    }
    cumulative_window = Window.partitionBy("msisdn").orderBy("month_start")
    return (
        aggregate_spend(filter_attributable_usage(usage), ["msisdn", month], tariff)
        .withColumns(charges)
        .withColumn(
            "owed", F.sum(F.expr("voice_zar + data_zar")).over(cumulative_window)
        )
        .join(number_owners(accounts), "msisdn", "left")
        .selectExpr(
            "msisdn",
            "month_start",
            "account_id",
            "email",
            "voice_seconds",
            "data_bytes",
            *charges,
            f"CAST(owed - voice_zar - data_zar AS {MONEY_TYPE}) AS opening_zar",
            f"CAST(owed AS {MONEY_TYPE}) AS closing_zar",
        )
    )


def get_top_spenders(
    usage: DataFrame, limit: int = 10, tariff: Tariff = BILLING_TARIFF
) -> DataFrame:
    """Return each day's top spenders and their share of that day's total subscriber spend."""
    daily_spend = aggregate_spend(
        filter_attributable_usage(usage),
        [F.expr("date(event_ts) AS usage_date"), "msisdn"],
        tariff,
    )
    top_spenders = top_per_key(
        daily_spend, ["usage_date"], [F.desc("units"), "msisdn"], limit, "spend_rank"
    )
    daily_totals = aggregate(daily_spend, ["usage_date"], day_units="sum(units)")
    return top_spenders.join(daily_totals, "usage_date").select(
        "usage_date",
        "spend_rank",
        "msisdn",
        tariff.to_zar(F.col("units")).alias("spend_zar"),
        F.expr("try_divide(double(units), double(day_units)) AS day_share"),
    )


def get_peak_spend(
    usage: DataFrame, hours: int = 24, tariff: Tariff = BILLING_TARIFF
) -> DataFrame:
    """Return each subscriber's peak spend over a rolling window of ``hours`` clock hours.

    ``peak_hour`` is the last hour of that window.
    """
    hour_no = F.expr(f"floor(unix_seconds(event_ts) / {HOUR}) AS hour_no")
    rolling_window = (
        Window.partitionBy("msisdn").orderBy("hour_no").rangeBetween(1 - hours, 0)
    )
    rolling_spend = aggregate_spend(
        filter_attributable_usage(usage), ["msisdn", hour_no], tariff
    ).withColumns(
        {
            "spent": F.sum("units").over(rolling_window),
            "records": F.sum("records").over(rolling_window),
        }
    )
    peaks = aggregate(
        rolling_spend,
        ["msisdn"],
        peak="max(struct(spent, -hour_no AS earliness, records))",
        total="sum(units)",
    )
    return peaks.select(
        "msisdn",
        F.expr(f"timestamp_seconds(-peak.earliness * {HOUR}) AS peak_hour"),
        tariff.to_zar(F.col("peak.spent")).alias("peak_spend_zar"),
        F.col("peak.records").alias("peak_records"),
        tariff.to_zar(F.col("total")).alias("total_spend_zar"),
    )


def find_limit_breaches(
    usage: DataFrame,
    opening_balances: DataFrame,
    limits: Sequence[int],
    tariff: Tariff = BILLING_TARIFF,
) -> DataFrame:
    """Find when each subscriber's balance first reaches or exceeds each limit, in ZAR.

    ``opening_balances`` holds the balances before this usage, as ``msisdn, units``.
    """
    measures = _compute_usage_measures(filter_attributable_usage(usage))
    hot_keys = HotKeys.find(measures, ["msisdn"], "event_ts")
    running_sums = {
        name: (F.sum, F.col(name)) for name in ("voice_seconds", "data_bytes")
    }
    cumulative_spend = add_running_aggregates(
        split_known_hot_keys(measures, hot_keys, sums=list(_TOTAL_AGGREGATES)),
        ["msisdn"],
        ["event_ts"],
        running_sums,
        through_ties,
    ).select("msisdn", "event_ts", tariff.units(*running_sums).alias("spent"))
    balances = hot_keys.join(cumulative_spend, opening_balances, "left").selectExpr(
        "msisdn", "event_ts", "spent + nvl(units, 0) AS balance"
    )
    thresholds = ", ".join(
        f"{limit}, {tariff.units_to_reach(limit)}" for limit in limits
    )
    with_limits = balances.selectExpr(
        "*", f"explode(map({thresholds})) AS (limit_zar, threshold)"
    )
    return aggregate(
        with_limits.filter("balance >= threshold").withColumn(
            "balance", tariff.to_zar(F.col("balance"))
        ),
        ["msisdn", "limit_zar"],
        reached_at="min(event_ts)",
        balance_zar="min_by(balance, event_ts)",
    )


def aggregate_spend_by_owner(
    usage: DataFrame, ownership: DataFrame, tariff: Tariff = BILLING_TARIFF
) -> DataFrame:
    """Aggregate record counts and cost by MSISDN and the account that owned it at event time.

    ``ownership`` is the result of ``build_ownership_history``.
    """
    timeline = union_by_name(
        _compute_usage_measures(filter_attributable_usage(usage)).selectExpr(
            "* EXCEPT (event_ts)", "unix_micros(event_ts) AS since"
        ),
        checkpoint(ownership).selectExpr(
            "msisdn", "since", "struct(since, account_id) AS owner"
        ),
    )
    sliced = split_hot_keys(timeline, ["msisdn"], "since", sums=list(_TOTAL_AGGREGATES))
    with_owner = add_running_aggregates(
        sliced, ["msisdn"], ["since"], {"owner": (F.max, F.col("owner"))}, through_ties
    )
    totals = aggregate(with_owner, ["msisdn", "owner.account_id"], **_TOTAL_AGGREGATES)
    cost = tariff.cost("voice_seconds", "data_bytes").alias("cost_zar")
    return totals.filter("records > 0").select("msisdn", "account_id", "records", cost)


def compute_revenue_breakdown(
    usage: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    tariff: Tariff = BILLING_TARIFF,
) -> DataFrame:
    """Aggregate revenue by customer state and latest device type, with subtotals and a grand total."""
    subscriber_spend = (
        aggregate_spend(usage, ["msisdn"], tariff)
        .join(users.select("msisdn", "state"), "msisdn", "left")
        .join(
            devices.filter("is_latest").select("msisdn", "device_type"),
            "msisdn",
            "left",
        )
    )
    revenue_cube = subscriber_spend.cube("state", "device_type").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'state_device', 'state', 'device', 'total') AS level"
        ),
        F.count("msisdn").alias("subscribers"),
        F.sum("records").alias("records"),
        tariff.to_zar(F.sum("units")).alias("revenue_zar"),
    )
    return revenue_cube.select(
        "level", "state", "device_type", "subscribers", "records", "revenue_zar"
    )


def _compute_usage_measures(usage: DataFrame) -> DataFrame:
    """Compute the additive measures for each usage record."""
    return usage.selectExpr(
        "msisdn",
        "event_ts",
        "1 AS records",
        f"{RECORD_SECONDS} AS voice_seconds",
        f"{RECORD_BYTES} AS data_bytes",
    )
