"""Build the user, device and exchange rate tables that hourly billing joins to."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter.customers.dimensions import subscriber_devices, users
from cellmeter.forex.rates import MAIN_PAIRS, hourly_rates
from cellmeter.schemas import ACCOUNTS, ADDRESSES, DEVICES, FX_PRICES
from cellmeter.session import run_concurrently
from cellmeter.sources.tables import read_parquet, replace_table


@dataclass(frozen=True, kw_only=True)
class DimensionTables:
    """Catalog names of the dimension tables, and the currency pairs included in the rate table.

    Data is stored under ``location``, or in the catalog's warehouse directory if it is not set.
    """

    users: str = "prepared.crm_users"
    devices: str = "prepared.crm_devices"
    rates: str = "prepared.forex_hourly_rates"
    pairs: Sequence[str] = MAIN_PAIRS
    location: str | None = None


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Input paths for the three CRM exports and the FX prices, plus the output tables."""

    accounts_path: str
    addresses_path: str
    devices_path: str
    prices_path: str
    tables: DimensionTables = DimensionTables()


def run(spark: SparkSession, settings: Settings) -> None:
    """Overwrite all three dimension tables concurrently."""
    steps = (replace_users, replace_devices, replace_rates)
    run_concurrently(spark, *(partial(step, spark, settings) for step in steps))


def replace_users(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite the user dimension, which has one account and address per MSISDN."""
    accounts = read_parquet(spark, settings.accounts_path, ACCOUNTS)
    addresses = read_parquet(spark, settings.addresses_path, ADDRESSES)
    return replace_table(
        users(accounts, addresses), settings.tables.users, settings.tables.location
    )


def replace_devices(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite the device dimension, which lists the devices for each MSISDN."""
    accounts = read_parquet(spark, settings.accounts_path, ACCOUNTS)
    devices = subscriber_devices(
        accounts, read_parquet(spark, settings.devices_path, DEVICES)
    )
    return replace_table(devices, settings.tables.devices, settings.tables.location)


def replace_rates(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite the table of hourly closing rates."""
    rates = hourly_rates(
        read_parquet(spark, settings.prices_path, FX_PRICES), settings.tables.pairs
    )
    return replace_table(rates, settings.tables.rates, settings.tables.location)
