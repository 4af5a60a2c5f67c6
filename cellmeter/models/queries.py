"""Queries that fit models to a data directory. Forecasts include actuals from the cutoff onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellmeter.models.anomalies import compute_anomaly_scores
from cellmeter.models.forecasts import forecast_price_range, forecast_tower_load
from cellmeter.models.inactivity import predict_inactivity_risk
from cellmeter.models.segments import segment_subscribers
from cellmeter.sources.tables import load

TRAIN_FROM = date(2024, 2, 19)
CUTOFF = date(2024, 3, 1)


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five usage segments."""
    return segment_subscribers(load(spark, data_dir, "cdr_events"))


def subscriber_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each active subscriber's probability of being inactive for the next three days."""
    return predict_inactivity_risk(load(spark, data_dir, "cdr_events"), cutoff)


def tower_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = TRAIN_FROM,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each tower's hourly load for the next three days."""
    return forecast_tower_load(load(spark, data_dir, "cdr_events"), train_from, cutoff)


def fx_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast the price range of each currency pair's next hourly candle."""
    return forecast_price_range(load(spark, data_dir, "fx_prices"), cutoff)


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage anomaly scores for each subscriber."""
    return compute_anomaly_scores(load(spark, data_dir, "cdr_events"))


def hosted_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage anomaly scores for each subscriber of the hosted brand."""
    return compute_anomaly_scores(load(spark, data_dir, "hosted_cdr_events"))
