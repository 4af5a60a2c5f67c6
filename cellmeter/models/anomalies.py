"""Detect anomalous subscriber-days, which may indicate fraud or metering faults.

Each day is compared with the subscriber's median day, so a few outliers cannot mask each other. The
shorter a subscriber's history, the more the baseline shrinks towards the population, so even a number
that is active on only one day gets a score. Every signal is converted to a z-score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.sources.workspace import checkpoint
from cellmeter.usage.quality import QUALITY_CHECKS

_SUBSCRIBER_DAY_KEY = ["msisdn", "event_date"]

# Daily totals, compared on a log scale.
_VOLUME_SIGNALS = {
    "record_count": "count(*)",
    "call_time": "sum(IF(cdr_type = 'voice', greatest(duration_sec, 0), 0))",
    "data_volume": "sum(IF(cdr_type = 'data', greatest(bytes, 0) / 1e6, 0))",
    "bad_measures": f"count_if({QUALITY_CHECKS['no_measure']} OR {QUALITY_CHECKS['negative_measure']})",
}
# Per-record measures. The daily mean drops when a meter fails and spikes when it reports the wrong unit.
_SIZE_SIGNALS = {
    "call_length": "IF(cdr_type = 'voice' AND duration_sec >= 0, log1p(duration_sec), NULL)",
    "record_size": "IF(cdr_type = 'data' AND bytes >= 0, log1p(bytes), NULL)",
}
# Categorical features, compared by daily distinct count and by the activity on rarely used values.
_CATEGORICAL_SIGNALS = {
    "hours": "string(hour(event_ts))",
    "towers": "tower_id",
    "destinations": "other_meta['dest_nr']",
}
SIGNALS = (
    *_VOLUME_SIGNALS,
    *_SIZE_SIGNALS,
    *_CATEGORICAL_SIGNALS,
    *(f"distinct_{name}" for name in _CATEGORICAL_SIGNALS),
)

# Prior weight, in days, for shrinking a subscriber's variance towards that of the typical subscriber.
_PRIOR_DAYS = 8
# Variance floor. Without it, any small change in a signal that is nearly always zero would be flagged.
_MIN_VARIANCE = 0.1
# With fewer days than this, a single outlier would shift a subscriber's quartiles.
_MIN_DAYS_FOR_QUARTILES = 5
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Compute a z-score for each of the ``SIGNALS``, plus an overall score, per subscriber and active day.

    Higher traffic, new or more varied categorical values, and unusual record sizes count as anomalous;
    low activity does not. ``anomaly_score`` is the largest such z-score, and ``main_signal`` names its
    signal if the score is positive.
    """
    dated_events = events.filter("msisdn != '' AND event_ts IS NOT NULL").selectExpr(
        "*", "date(event_ts) AS event_date"
    )
    agg_exprs = {name: f"log1p({total})" for name, total in _VOLUME_SIGNALS.items()}
    for name, measure in _SIZE_SIGNALS.items():
        agg_exprs |= {name: f"avg({measure})", f"{name}_records": f"count({measure})"}
    volumes = aggregate(
        dated_events, _SUBSCRIBER_DAY_KEY, records="count(*)", **agg_exprs
    )
    daily_signals = checkpoint(
        volumes.join(_compute_categorical_signals(dated_events), _SUBSCRIBER_DAY_KEY)
    )

    baselines = checkpoint(
        aggregate(
            daily_signals,
            ["msisdn"],
            **{f"{name}_usual": _usual(name) for name in SIGNALS},
        )
    )
    population = aggregate(
        baselines,
        [],
        **{name: _population_stats_sql(f"{name}_usual") for name in SIGNALS},
    ).first()
    scored = daily_signals.join(baselines, "msisdn").selectExpr(
        *_SUBSCRIBER_DAY_KEY,
        "records",
        *(f"{_z_score_sql(name, *population[name])} AS {name}_z" for name in SIGNALS),
    )
    score_exprs = (
        f"struct({'abs' if name in _SIZE_SIGNALS else ''}({name}_z) AS z, '{name}' AS signal)"
        for name in SIGNALS
    )
    return scored.withColumn(
        "alarm", F.expr(f"greatest({', '.join(score_exprs)})")
    ).selectExpr(
        *scored.columns,
        "greatest(alarm.z, 0) AS anomaly_score",
        "IF(alarm.z > 0, alarm.signal, NULL) AS main_signal",
    )


def _compute_categorical_signals(dated_events: DataFrame) -> DataFrame:
    """Compute each categorical feature's distinct count and novelty per subscriber-day.

    Novelty counts records, down-weighting values that the subscriber also used on other days.
    """
    map_entries = ", ".join(
        f"'{name}', {expr}" for name, expr in _CATEGORICAL_SIGNALS.items()
    )
    values = dated_events.selectExpr(
        *_SUBSCRIBER_DAY_KEY, f"explode(map({map_entries})) AS (habit, value)"
    ).dropna()
    value_counts = aggregate(
        values, [*_SUBSCRIBER_DAY_KEY, "habit", "value"], records="count(*)"
    ).withColumn(
        "days_used", F.count("*").over(Window.partitionBy("msisdn", "habit", "value"))
    )
    novelty = {
        name: f"log1p(sum(IF(habit = '{name}', records / pow(days_used, 2), 0)))"
        for name in _CATEGORICAL_SIGNALS
    }
    distinct_counts = {
        f"distinct_{name}": f"log1p(count_if(habit = '{name}'))"
        for name in _CATEGORICAL_SIGNALS
    }
    return aggregate(value_counts, _SUBSCRIBER_DAY_KEY, **novelty, **distinct_counts)


def _usual(signal: str) -> str:
    """Build SQL for a subscriber's baseline statistics. Group size is bounded at one row per calendar day."""
    robust_stddev = f"(percentile({signal}, 0.75) - percentile({signal}, 0.25)) / {_STANDARD_NORMAL_IQR}"
    return f"""struct(count({signal}) AS days, median({signal}) AS middle, variance({signal}) AS variance,
                      IF(count({signal}) < {_MIN_DAYS_FOR_QUARTILES}, NULL, pow({robust_stddev}, 2)) AS robust_variance)"""


def _population_stats_sql(baseline_col: str) -> str:
    """Build SQL for the population mean, typical within-subscriber variance and between-subscriber variance."""
    return f"""array(nvl(avg({baseline_col}.middle), 0),
                     greatest(percentile_approx({baseline_col}.variance, 0.5), {_MIN_VARIANCE}D),
                     greatest(variance({baseline_col}.middle), {_MIN_VARIANCE}D))"""


def _z_score_sql(
    signal: str, mean: float, within_var: float, between_var: float
) -> str:
    """Build SQL for a day's z-score against the subscriber's baseline, shrunk towards the population."""
    baseline_col = f"{signal}_usual"
    other_days = f"({baseline_col}.days - 1)"
    # Weight of the population mean, expressed as an equivalent number of the subscriber's own days.
    prior_weight = within_var / between_var
    expected = f"({baseline_col}.middle * {other_days} + {prior_weight * mean}D) / ({other_days} + {prior_weight}D)"
    subscriber_var = f"greatest({baseline_col}.robust_variance, {within_var}D)"
    variance = f"({subscriber_var} * {other_days} + {_PRIOR_DAYS * within_var}D) / ({other_days} + {_PRIOR_DAYS})"
    score = f"({signal} - {expected}) / sqrt({variance} * (1 + 1 / ({other_days} + {prior_weight}D)))"
    if signal in _SIZE_SIGNALS:
        # Dampen the score for small samples, since one or two unusual records can occur by chance.
        score += f" * {signal}_records / ({signal}_records + 2)"
    return f"IF({signal} IS NULL, 0, {score})"
