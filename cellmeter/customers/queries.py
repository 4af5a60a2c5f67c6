"""Customer reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.customers.audits import (
    find_integrity_violations,
    group_linked_accounts,
    find_inconsistent_changes,
)
from cellmeter.customers.history import build_account_history
from cellmeter.feeds.deliveries import deduplicate_deliveries
from cellmeter.sources.tables import load


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to the same customer."""
    return group_linked_accounts(load(spark, data_dir, "crm_accounts"))
