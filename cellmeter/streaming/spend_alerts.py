"""Alert once per limit when a subscriber's cumulative spend first reaches it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.billing.spend import (
    filter_attributable_usage,
    find_limit_breaches,
    aggregate_spend,
)
from cellmeter.functions.numbers import EXACT_INTEGER_TYPE
from cellmeter.functions.tariffs import BILLING_TARIFF, Tariff
from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.schemas import METERED_USAGE
from cellmeter.sources.store import AppendOnlyTable, Table, Update
from cellmeter.sources.topics import stream_parquet
from cellmeter.sources.workspace import checkpoint
from cellmeter.streaming.runner import TableJobSettings, stream_to_store

ALERTS = AppendOnlyTable(
    "alerts",
    {
        "msisdn": "string",
        "limit_zar": "int",
        "reached_at": "timestamp",
        "balance_zar": "double",
    },
)
BALANCES = Table(
    "balances",
    {"msisdn": "string", "units": EXACT_INTEGER_TYPE, "alerted_zar": "int"},
    sort_by=("msisdn",),
    combine=lambda df: aggregate(
        df, ["msisdn"], units="sum(units)", alerted_zar="max(alerted_zar)"
    ),
)
"""Subscriber balances. Only the highest alerted limit is stored, since it implies all lower ones."""


@dataclass(frozen=True, kw_only=True)
class Settings(TableJobSettings):
    """Job settings. Balances are stored in exact tariff units, so ``tariff`` must not change once they exist."""

    limits_zar: Sequence[int] = (50, 200, 1000)
    tariff: Tariff = BILLING_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream billable usage, assumed to arrive in event-time order, and return the alerts."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        usage = update.cache(batch)
        balances = update.cache(
            update.store.read(BALANCES, keys=usage.select("msisdn").distinct())
        )
        breaches = find_limit_breaches(
            usage,
            balances.select("msisdn", "units"),
            settings.limits_zar,
            settings.tariff,
        )
        alerts = checkpoint(
            breaches.join(
                balances.select("msisdn", "alerted_zar"), "msisdn", "left"
            ).filter("alerted_zar IS NULL OR limit_zar > alerted_zar")
        )
        balance_updates = union_by_name(
            aggregate_spend(usage, ["msisdn"], settings.tariff).select(
                "msisdn", "units"
            ),
            alerts.selectExpr("msisdn", "limit_zar AS alerted_zar"),
        )
        update.append(ALERTS, alerts)
        update.add(BALANCES, BALANCES.combine(balance_updates))

    stream = stream_parquet(
        spark, settings.input_path, METERED_USAGE, settings.input_options
    )
    return stream_to_store(
        filter_attributable_usage(stream), settings, process_batch
    ).read_log(ALERTS)
