"""Predict which active subscribers are about to become inactive."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.times import DAY
from cellmeter.operators.keyed import aggregate
from cellmeter.sources.workspace import checkpoint

# Features: recency, activity level, and recency scaled by the subscriber's usual daily activity.
_FEATURES_SQL = """array(quiet_days, log1p(quiet_days * 24), ln(records), double(active_days),
                     log1p(quiet_days * records / active_days))"""


def predict_inactivity_risk(
    events: DataFrame,
    cutoff: date,
    history_days: int = 7,
    horizon_days: int = 3,
    training_cutoffs: int = 3,
) -> DataFrame:
    """Predict each recently active subscriber's probability of no events in the horizon from ``cutoff``.

    A logistic regression is trained on earlier cutoffs whose label windows all end by this one.
    ``training_cutoffs`` bounds the training set: one row per subscriber for each of that many
    consecutive days. Events before the earliest history window are not read.
    ``went_silent`` is the observed outcome, returned for evaluation; it is not a feature.
    """
    cutoff_offsets = [0, *range(horizon_days, horizon_days + training_cutoffs)]
    examples = checkpoint(
        _build_examples(events, cutoff, cutoff_offsets, history_days, horizon_days)
    )
    examples = examples.withColumn("features", array_to_vector(F.expr(_FEATURES_SQL)))
    training_df = examples.filter("shift > 0").selectExpr(
        "features", "double(went_silent) AS label"
    )
    scoring_df = examples.filter("shift = 0")

    num_examples, num_inactive = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_inactive < num_examples:
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_inactive + 1) / (num_examples + 2))
    return scoring_df.select(
        "msisdn", "last_seen", "went_silent", probability.alias("silence_probability")
    )


def _build_examples(
    events: DataFrame,
    cutoff: date,
    cutoff_offsets: list[int],
    history_days: int,
    horizon_days: int,
) -> DataFrame:
    """Build one example per cutoff (``shift`` days earlier) and subscriber active in its history window."""
    day_no = F.expr(f"datediff(event_ts, DATE '{cutoff}') AS day_no")
    daily_activity = aggregate(
        events.filter(
            f"""msisdn != '' AND event_ts >= DATE '{cutoff}' - {history_days + max(cutoff_offsets)}
                AND event_ts < DATE '{cutoff}' + {horizon_days}"""
        ),
        ["msisdn", day_no],
        day_records="count(*)",
        latest="max(event_ts)",
    )
    windowed_activity = daily_activity.withColumn(
        "shift", F.explode(F.lit(cutoff_offsets))
    ).filter(f"day_no + shift BETWEEN {-history_days} AND {horizon_days - 1}")
    history_filter = "FILTER (WHERE day_no + shift < 0)"
    examples = aggregate(
        windowed_activity,
        ["msisdn", "shift"],
        last_seen=f"max(latest) {history_filter}",
        records=f"sum(day_records) {history_filter}",
        active_days=f"count(*) {history_filter}",
        went_silent="every(day_no + shift < 0)",
    )
    inactive_seconds_sql = (
        f"unix_seconds(timestamp(DATE '{cutoff}' - shift)) - unix_seconds(last_seen)"
    )
    return examples.filter("active_days > 0").selectExpr(
        "*", f"({inactive_seconds_sql}) / {DAY} AS quiet_days"
    )
