"""Decode and price call and data messages, and incrementally update subscribers' daily totals."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.feeds.deliveries import ingest_batch
from cellmeter.feeds.quarantine import accepted
from cellmeter.feeds.records import TOPIC_PATTERN, decode_messages
from cellmeter.functions.tariffs import LIVE_TARIFF, Tariff
from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.sources.store import AppendOnlyTable, Update
from cellmeter.sources.topics import subscribe
from cellmeter.streaming.runner import TopicJobSettings, stream_to_store
from cellmeter.usage.daily import DAILY_TABLE, read_daily, usage_layer

logger = logging.getLogger(__name__)

_COUNTERS = {
    "messages": "count(outcome)",
    "data_records": "count_if(outcome = 'data')",
    "voice_records": "count_if(outcome = 'voice')",
    "writes": "count_if(outcome != 'failure')",
    "failures": "count_if(outcome = 'failure')",
    "duplicates": "count(is_delivery) - count(outcome)",
}
METRICS = AppendOnlyTable("metrics", dict.fromkeys(_COUNTERS, "bigint"))
"""One row per micro-batch. ``writes`` counts records added to the table; ``failures`` counts rejected records."""


@dataclass(frozen=True, kw_only=True)
class Settings(TopicJobSettings):
    """Job settings. ``output_path`` may point to a table created by the ``daily_merge`` job."""

    tariff: Tariff = LIVE_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Consume both call record topics and return the daily table. Records are never dropped for arriving late."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        decoded_df = ingest_batch(update, batch_df, decode_messages, unused=["fields"])
        update.add(DAILY_TABLE, usage_layer(accepted(decoded_df), settings.tariff))
        metrics_df = _compute_metrics(batch_df, decoded_df)
        update.append(METRICS, metrics_df)
        if logger.isEnabledFor(logging.INFO):
            logger.info("batch %d: %s", update.load.number, metrics_df.first().asDict())

    messages_df = subscribe(spark, settings.source, TOPIC_PATTERN)
    return read_daily(stream_to_store(messages_df, settings, process_batch))


def _compute_metrics(batch_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    metric_inputs_df = union_by_name(
        batch_df.selectExpr("true AS is_delivery"),
        decoded_df.selectExpr("IF(reject_reason IS NULL, feed, 'failure') AS outcome"),
    )
    return aggregate(metric_inputs_df, [], **_COUNTERS)
