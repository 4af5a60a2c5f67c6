"""Identify the phone numbers of closed accounts and redact them from call records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.customers.replicas import apply_changes, from_export
from cellmeter.feeds.changes import ACCOUNTS, image_field, row_images
from cellmeter.operators.joins import broadcast_if_small
from cellmeter.operators.keyed import union_by_name
from cellmeter.operators.skew import HotKeys, skewed_join
from cellmeter.sources.workspace import checkpoint


def erased_numbers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ``number`` ever assigned to a closed account and not in use by an active account.

    An account is closed if its latest valid event in ``changes`` is a delete.
    """
    changes = checkpoint(
        changes.filter(f"source_table = '{ACCOUNTS.name}'").drop("msg_key", "msg_value")
    )
    accounts = checkpoint(
        apply_changes(
            from_export(snapshot, ACCOUNTS), row_images(changes, ACCOUNTS), ACCOUNTS
        ).selectExpr(
            "account_id", "phone_number AS number", "cdc_operation <=> 'd' AS is_closed"
        )
    )
    phone_number_sql = image_field(
        "IF(op = 'd', before, after)", "phone_number", "string"
    )
    number_history = union_by_name(
        snapshot.selectExpr("account_id", "phone_number AS number"),
        changes.selectExpr("row_key AS account_id", f"{phone_number_sql} AS number"),
    )
    closed_numbers = skewed_join(
        number_history,
        accounts.filter("is_closed").select("account_id"),
        ["account_id"],
    )
    active_numbers = accounts.filter("NOT is_closed").select("number").distinct()
    return (
        closed_numbers.filter("number != ''")
        .select("number")
        .distinct()
        .join(active_numbers, "number", "left_anti")
    )


def erase_numbers(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """Redact ``numbers`` from call records and add an ``erasure`` column with the redaction type.

    A ``subscriber`` erasure nulls ``msisdn`` and ``other_meta``. A ``destination`` erasure removes
    only the ``dest_nr`` entry. All rows are retained, with timestamps, towers and measures unchanged.
    """
    flagged = events.withColumn("dest_nr", F.expr("other_meta['dest_nr']"))
    hot_keys_by_column = {
        name: HotKeys.find(flagged, [name]) for name in ("msisdn", "dest_nr")
    }
    lookup = broadcast_if_small(numbers)
    for name, hot_keys in hot_keys_by_column.items():
        flagged = hot_keys.join(
            flagged,
            lookup.selectExpr(f"number AS {name}", f"true AS {name}_erased"),
            "left",
        )
    return flagged.withColumns(
        {
            "msisdn": F.expr("IF(msisdn_erased, NULL, msisdn)"),
            "other_meta": F.expr("""CASE WHEN msisdn_erased THEN NULL
                        WHEN dest_nr_erased THEN map_filter(other_meta, (name, value) -> name != 'dest_nr')
                        ELSE other_meta END"""),
            "erasure": F.expr("""CASE WHEN msisdn_erased THEN 'subscriber'
                        WHEN dest_nr_erased THEN 'destination'
                        ELSE 'none' END"""),
        }
    ).select(*events.columns, "erasure")
