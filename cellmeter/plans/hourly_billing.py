"""Compute hourly charges and running balances per subscriber, enriched with customer, device and FX data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.billing.hourly import enrich, hourly_bill
from cellmeter.customers.dimensions import DEVICE_DETAILS
from cellmeter.forex.rates import rate_column
from cellmeter.functions.tariffs import BILLING_TARIFF, Tariff
from cellmeter.plans.billing_dimensions import DimensionTables
from cellmeter.schemas import ACCOUNTS, ADDRESSES, DEVICES, METERED_USAGE, select_fields
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import read_parquet, read_table, replace_parquet

USER_COLUMNS = {
    "msisdn": "string",
    **select_fields(ACCOUNTS, "account_id", "owner_name", "email"),
    **select_fields(ADDRESSES, "city", "state"),
}
DEVICE_COLUMNS = {
    "msisdn": "string",
    **select_fields(DEVICES, "device_id", *DEVICE_DETAILS),
    "is_latest": "boolean",
}


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``tables`` identifies the dimension tables written by the ``billing_dimensions`` job."""

    tables: DimensionTables = DimensionTables()
    tariff: Tariff = BILLING_TARIFF


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the hourly bill."""
    tables = settings.tables
    rate_columns = {"hour_start": "timestamp"} | {
        rate_column(pair): "double" for pair in tables.pairs
    }
    bill = enrich(
        hourly_bill(
            read_parquet(spark, settings.input_path, METERED_USAGE), settings.tariff
        ),
        users=read_table(spark, tables.users, USER_COLUMNS, tables.location),
        devices=read_table(spark, tables.devices, DEVICE_COLUMNS, tables.location),
        rates=read_table(spark, tables.rates, rate_columns, tables.location),
    )
    return replace_parquet(bill, settings.output_path)
