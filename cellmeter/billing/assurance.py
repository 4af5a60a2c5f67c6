"""Revenue assurance: reconcile network usage with billed usage and compare tariffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.tariffs import BILLING_TARIFF, LIVE_TARIFF, Tariff
from cellmeter.operators.keyed import aggregate
from cellmeter.usage.quality import USAGE_MEASURE_SQL


def reconcile(
    network: DataFrame, billed: DataFrame, tariff: Tariff = BILLING_TARIFF
) -> DataFrame:
    """Return mismatches between network and billed usage per subscriber, day and CDR type.

    A negative ``unbilled_zar`` indicates overbilling. The inputs are unioned and aggregated rather
    than joined, so key matching is null-safe.
    """
    keys = ["msisdn", "usage_date", "cdr_type"]

    def select_quantities(records: DataFrame, is_billed: bool) -> DataFrame:
        return records.filter("cdr_type IN ('voice', 'data')").selectExpr(
            "msisdn",
            "date(event_ts) AS usage_date",
            "cdr_type",
            f"nvl({USAGE_MEASURE_SQL}, 0) AS quantity",
            f"{is_billed} AS is_billed",
        )

    totals = aggregate(
        select_quantities(network, False).unionByName(select_quantities(billed, True)),
        keys,
        network_records="count_if(NOT is_billed)",
        billed_records="count_if(is_billed)",
        network_quantity="sum(IF(is_billed, 0, quantity))",
        billed_quantity="sum(IF(is_billed, quantity, 0))",
    )
    unbilled_quantity = F.expr("network_quantity - billed_quantity")
    unbilled_cost = F.when(
        F.expr("cdr_type = 'voice'"), tariff.voice_cost(unbilled_quantity)
    ).otherwise(tariff.data_cost(unbilled_quantity))
    return totals.filter(
        "network_records != billed_records OR network_quantity != billed_quantity"
    ).withColumn("unbilled_zar", unbilled_cost)


def compare_gigabyte_rates(
    daily_usage: DataFrame,
    binary: Tariff = LIVE_TARIFF,
    decimal: Tariff = BILLING_TARIFF,
) -> DataFrame:
    """Compare each subscriber's stored monthly data cost with binary and decimal gigabyte pricing."""
    monthly_usage = aggregate(
        daily_usage,
        ["msisdn", F.trunc("usage_date", "month").alias("month_start")],
        data_bytes="sum(nvl(total_up_bytes, 0) + nvl(total_down_bytes, 0))",
        stored_zar="sum(nvl(data_cost, 0))",
    )
    costs = {
        "binary_zar": binary.data_cost("data_bytes"),
        "decimal_zar": decimal.data_cost("data_bytes"),
    }
    return (
        monthly_usage.filter("data_bytes != 0")
        .withColumns(costs)
        .selectExpr("*", "decimal_zar - binary_zar AS difference_zar")
    )
