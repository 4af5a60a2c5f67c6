"""Billing reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.billing import assurance, spend
from cellmeter.customers.history import build_ownership_history
from cellmeter.sources.tables import load


def monthly_subscriber_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly subscriber statements, exact to the cent."""
    usage = load(spark, data_dir, "billable_usage")
    return spend.build_monthly_statements(usage, load(spark, data_dir, "crm_accounts"))


def top_spenders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten subscribers by spend for each day."""
    return spend.get_top_spenders(load(spark, data_dir, "billable_usage"))


def peak_24h_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's peak spend over a rolling 24-hour window."""
    return spend.get_peak_spend(load(spark, data_dir, "billable_usage"))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between network usage and billed usage."""
    network = load(spark, data_dir, "cdr_events")
    return assurance.reconcile(network, load(spark, data_dir, "billable_usage"))


def tariff_rerating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerate stored data usage with binary and decimal gigabyte pricing."""
    return assurance.compare_gigabyte_rates(load(spark, data_dir, "daily_usage_store"))
