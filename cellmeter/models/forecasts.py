"""Forecast tower load and trading ranges. Models are fitted with aggregations and scale accordingly."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.forex.candles import build_candles
from cellmeter.functions.times import HOUR, window_start
from cellmeter.operators.keyed import aggregate
from cellmeter.sources.workspace import checkpoint

# Traffic is bursty, so each hour of the day is smoothed with its neighbouring hours.
_NEIGHBOUR_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}


def forecast_tower_load(
    events: DataFrame,
    train_from: date,
    cutoff: date,
    horizon_hours: int = 72,
    prior_days: int = 4,
) -> DataFrame:
    """Return each tower's forecast and actual hourly record counts for ``horizon_hours`` from ``cutoff``.

    The forecast is the tower's smoothed mean for that hour of the day, shrunk towards the network-wide
    hourly profile with a prior weight of ``prior_days`` days. Training uses only records in
    ``[train_from, cutoff)``.
    """
    train_days = (cutoff - train_from).days
    if train_days < 1:
        raise ValueError("training must cover at least one day")
    cutoff_ts = f"TIMESTAMP '{cutoff}'"
    in_period = f"event_ts >= TIMESTAMP '{train_from}' AND event_ts < {cutoff_ts} + INTERVAL {horizon_hours} HOURS"
    hourly_loads = checkpoint(
        aggregate(
            events.filter(f"tower_id IS NOT NULL AND {in_period}"),
            ["tower_id", window_start("event_ts", HOUR).alias("hour_start")],
            records="count(*)",
        )
    )
    profiles = _estimate_hourly_profiles(
        hourly_loads.filter(f"hour_start < {cutoff_ts}"), train_days, prior_days
    )
    return (
        profiles.filter(f"hour < {horizon_hours}")
        .withColumn("hour", F.expr(f"explode(sequence(hour, {horizon_hours - 1}, 24))"))
        .withColumn("hour_start", F.expr(f"timestampadd(HOUR, hour, {cutoff_ts})"))
        .join(
            hourly_loads.filter(f"hour_start >= {cutoff_ts}"),
            ["tower_id", "hour_start"],
            "left",
        )
        .selectExpr(
            "tower_id",
            "hour_start",
            "nvl(records, 0) AS actual_records",
            "forecast_records",
        )
    )


def _estimate_hourly_profiles(
    hourly_loads: DataFrame, train_days: int, prior_days: int
) -> DataFrame:
    """Estimate ``forecast_records`` for every tower and ``hour`` of the day."""
    weights = ", ".join(
        f"{shift}, {weight}" for shift, weight in _NEIGHBOUR_WEIGHTS.items()
    )
    smoothed_loads = aggregate(
        hourly_loads.selectExpr("*", f"explode(map({weights})) AS (shift, weight)"),
        ["tower_id", F.expr("pmod(hour(hour_start) + shift, 24) AS hour")],
        own_records=f"sum(records * weight) / {sum(_NEIGHBOUR_WEIGHTS.values())}",
    )
    network_totals = dict(
        aggregate(smoothed_loads, ["hour"], records="sum(own_records)").collect()
    )
    hourly_shares = [
        network_totals.get(hour, 0) / (sum(network_totals.values()) or 1)
        for hour in range(24)
    ]
    forecast_sql = f"(nvl(own_records, 0) + {prior_days} * daily_mean * share) / {train_days + prior_days}"
    return (
        aggregate(hourly_loads, ["tower_id"], daily_mean=f"sum(records) / {train_days}")
        .select("*", F.posexplode(F.lit(hourly_shares)).alias("hour", "share"))
        .join(smoothed_loads, ["tower_id", "hour"], "left")
        .selectExpr("tower_id", "hour", f"{forecast_sql} AS forecast_records")
    )


def forecast_price_range(
    prices: DataFrame, cutoff: date, lookback: int = 24
) -> DataFrame:
    """Return the predicted and actual range, (high - low) / low, of each hourly candle from ``cutoff`` on.

    The prediction is the rolling median range of the pair's previous ``lookback`` candles, which tracks
    changes in volatility, times an hour-of-day seasonal factor. The factor is fitted before the cutoff and
    shrunk towards 1 for small samples. Both parts use medians to be robust to mistyped prices.
    """
    # Window partitions stay small: a pair has at most 8,784 hourly candles a year, however often it is quoted.
    pair_window = Window.partitionBy("pair").orderBy("window_start")
    ranges = build_candles(prices.filter("price > 0"), HOUR).selectExpr(
        "pair",
        "window_start",
        "hour(window_start) AS hour",
        "(high - low) / low AS actual_range",
    )
    features = checkpoint(
        ranges.withColumns(
            {
                "previous_range": F.lag("actual_range").over(pair_window),
                "level": F.percentile("actual_range", 0.5).over(
                    pair_window.rowsBetween(-lookback, -1)
                ),
            }
        ).filter("previous_range IS NOT NULL")
    )
    seasonal_factors = aggregate(
        features.filter(f"window_start < DATE '{cutoff}' AND level > 0"),
        ["hour"],
        factor=f"pow(percentile_approx(actual_range / level, 0.5), count(*) / (count(*) + {lookback}))",
    )
    return (
        features.filter(f"window_start >= DATE '{cutoff}'")
        .join(
            F.broadcast(seasonal_factors), "hour", "left"
        )  # Safe to broadcast: at most 24 rows.
        .selectExpr(
            "pair",
            "window_start",
            "actual_range",
            "previous_range",
            "level * nvl(factor, 1) AS predicted_range",
        )
    )
