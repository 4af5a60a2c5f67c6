"""Test models against simple baselines on held-out days, and check for data leakage."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest

from cellmeter.models import queries
from cellmeter.models.anomalies import compute_anomaly_scores
from cellmeter.models.forecasts import forecast_price_range, forecast_tower_load
from cellmeter.models.inactivity import predict_inactivity_risk
from cellmeter.models.queries import CUTOFF, TRAIN_FROM
from cellmeter.models.segments import segment_subscribers
from cellmeter.sources.tables import load
from tests.builders import at, make_events
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def distances_to_means(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(100):
        distances = distances_to_means(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_k_means_runs(spark, data_dir):
    result = to_pandas(queries.subscriber_segments(spark, data_dir))
    points = np.column_stack(
        [
            np.log(result.records),
            result[["voice_share", "data_share", "night_share"]],
            np.log1p(result[["mean_seconds", "mean_bytes"]]),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = distances_to_means(points, result.segment)
    assert set(result.segment) == {0, 1, 2, 3, 4}
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    cost = distances[np.arange(len(points)), result.segment].sum()
    assert cost <= 1.15 * min(k_means_cost(points, seed) for seed in range(10))


@pytest.mark.parametrize("subscribers", [1, 3])
def test_subscribers_with_identical_usage_share_a_segment(spark, subscribers):
    events_df = make_events(spark, [{"msisdn": str(i)} for i in range(subscribers)])
    assert_rows(segment_subscribers(events_df).select("segment"), [(0,)] * subscribers)


def test_inactivity_auc_is_near_or_above_recency_baseline(spark, large_dir):
    result = to_pandas(queries.subscriber_inactivity_model(spark, large_dir))
    recency_auc = area_under_curve(
        -result.last_seen.astype("int64"), result.went_silent
    )
    assert (
        area_under_curve(result.silence_probability, result.went_silent)
        >= recency_auc - 0.02
    )
    assert result.silence_probability.mean() == pytest.approx(
        result.went_silent.mean(), abs=0.1
    )


def test_inactivity_risk_ignores_events_at_or_after_cutoff(spark, sample_dir):
    events_df = load(spark, sample_dir, "cdr_events")
    pre_cutoff_risk_df = predict_inactivity_risk(
        events_df.where(events_df.event_ts < CUTOFF), CUTOFF
    )
    assert_rows(
        predict_inactivity_risk(events_df, CUTOFF).drop("went_silent"),
        pre_cutoff_risk_df.drop("went_silent"),
    )


def test_inactivity_risk_without_training_data(spark):
    risk_df = predict_inactivity_risk(
        make_events(spark, [{"event_ts": at(5)}]), date(2024, 2, 20)
    )
    assert_rows(risk_df, [("100", at(5), True, 0.5)])


def test_tower_forecast_beats_per_tower_mean_baseline(spark, data_dir):
    result = to_pandas(queries.tower_traffic_forecast(spark, data_dir))
    tower_means = run_sql(
        """SELECT tower_id, count(*) / (11 * 24) FROM cdr_events
           WHERE event_ts >= '2024-02-19' AND event_ts < '2024-03-01' GROUP BY ALL""",
        data_dir,
    )
    baseline_error = np.linalg.norm(
        result.tower_id.map(dict(collect_rows(tower_means))) - result.actual_records
    )
    assert (
        np.linalg.norm(result.forecast_records - result.actual_records)
        <= 0.97 * baseline_error
    )


def test_tower_forecast_ignores_events_at_or_after_cutoff(spark, sample_dir):
    events_df = load(spark, sample_dir, "cdr_events")
    full_forecast_df, pre_cutoff_forecast_df = (
        forecast_tower_load(df, TRAIN_FROM, CUTOFF).drop("actual_records")
        for df in (events_df, events_df.where(events_df.event_ts < CUTOFF))
    )
    assert_rows(full_forecast_df, pre_cutoff_forecast_df)


def test_range_forecast_beats_persistence_baseline(spark, data_dir):
    result = to_pandas(queries.fx_range_forecast(spark, data_dir))
    model_error, baseline_error = (
        (result[column] - result.actual_range).abs().clip(upper=0.01).mean()
        for column in ("predicted_range", "previous_range")
    )
    assert model_error <= 0.95 * baseline_error


def test_range_forecast_has_no_lookahead_bias(spark, sample_dir):
    prices_df = load(spark, sample_dir, "fx_prices")
    noon = "TIMESTAMP '2024-03-01 12:00:00'"
    perturbed_df = prices_df.selectExpr(
        "pair", "ts", f"IF(ts >= {noon}, price * price, price) AS price", "volume"
    )
    original_forecast_df, perturbed_forecast_df = (
        forecast_price_range(df, CUTOFF)
        .where(f"window_start <= {noon}")
        .drop("actual_range")
        for df in (prices_df, perturbed_df)
    )
    assert_rows(original_forecast_df, perturbed_forecast_df)


OBSERVED_SQL = {
    "subscriber_segments": "subscriber_profiles",
    "subscriber_inactivity_model": "actual_silences",
    "tower_traffic_forecast": "actual_tower_loads",
    "fx_range_forecast": "actual_ranges",
}


def test_injected_anomalies_score_highest_with_expected_signal(spark):
    rng = Random(0)

    def generate_normal_events(subscriber, day):
        for _ in range(rng.randint(8, 12) * (50 if subscriber == 0 else 1)):
            is_call = rng.random() < 0.5
            yield {
                "msisdn": str(subscriber),
                "event_ts": at(days=day, hours=rng.randint(9, 17)),
                "cdr_type": "voice" if is_call else "data",
                "duration_sec": rng.randint(30, 200),
                "bytes": rng.randint(10**6, 10**7),
                "tower_id": rng.choice("AB"),
                "other_meta": {"dest_nr": rng.choice("xyz") if is_call else None},
            }

    anomalies = {
        (1, "record_size"): lambda i: {"bytes": 10**10},
        (2, "towers"): lambda i: {"tower_id": "far away"},
        (3, "hours"): lambda i: {"event_ts": at(days=7, hours=2)},
        (4, "destinations"): lambda i: {"other_meta": {"dest_nr": f"premium {i}"}},
        (5, "bad_measures"): lambda i: {"bytes": -1, "duration_sec": None},
        (6, "record_size"): lambda i: {"bytes": 0},
    }
    daily_events = {
        key: list(generate_normal_events(*key)) for key in product(range(40), range(14))
    }
    for (subscriber, _), make_overrides in anomalies.items():
        daily_events[subscriber, 7] = [
            row | make_overrides(i) for i, row in enumerate(daily_events[subscriber, 7])
        ]

    burst_call = {
        "msisdn": "new",
        "event_ts": at(days=7, hours=3),
        "duration_sec": 1800,
    }
    daily_events["new", 7] = [
        burst_call | {"other_meta": {"dest_nr": str(i)}} for i in range(2000)
    ]

    scores_df = compute_anomaly_scores(
        make_events(spark, [row for rows in daily_events.values() for row in rows])
    )
    top_scores_df = scores_df.orderBy(scores_df.anomaly_score.desc()).limit(
        len(anomalies) + 1
    )
    expected = [
        (str(subscriber), at(days=7).date(), signal) for subscriber, signal in anomalies
    ]
    assert_rows(
        top_scores_df.where("msisdn != 'new'").select(
            "msisdn", "event_date", "main_signal"
        ),
        expected,
    )
