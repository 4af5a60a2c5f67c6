"""Subscriber segmentation by usage, for designing tariffs and bundles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.session import run_concurrently
from cellmeter.sources.workspace import checkpoint

PROFILE_AGGREGATES = {
    "records": "count(*)",
    "voice_share": "count_if(cdr_type = 'voice') / count(*)",
    "data_share": "count_if(cdr_type = 'data') / count(*)",
    "night_share": "count_if(hour(event_ts) <= 5) / count(*)",
    "mean_seconds": "nvl(avg(IF(cdr_type = 'voice' AND duration_sec > 0, duration_sec, NULL)), 0)",
    "mean_bytes": "nvl(avg(IF(cdr_type = 'data' AND bytes > 0, bytes, NULL)), 0)",
}

# Volumes span orders of magnitude, so log-transform them to keep the heaviest users from dominating.
_FEATURES_SQL = """array(ln(records), voice_share, data_share, night_share,
                     log1p(mean_seconds), log1p(mean_bytes))"""


def segment_subscribers(
    events: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each subscriber's ``PROFILE_AGGREGATES`` and ``segment`` from the lowest-cost k-means run."""
    valid_events = events.filter("msisdn != '' AND event_ts IS NOT NULL")
    profiles = checkpoint(aggregate(valid_events, ["msisdn"], **PROFILE_AGGREGATES))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))

    raw_df = profiles.withColumn("raw", array_to_vector(F.expr(_FEATURES_SQL)))
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(raw_df)
        .transform(raw_df)
    )
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = partial(
        KMeans,
        k=num_segments,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    fit_jobs = (partial(k_means(seed=seed).fit, scaled_df) for seed in range(num_runs))
    best_model = min(
        run_concurrently(events.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df).select(
        "msisdn", *PROFILE_AGGREGATES, "segment"
    )
