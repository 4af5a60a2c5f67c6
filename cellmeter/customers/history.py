"""Build account and number ownership history from an exported snapshot and subsequent CDC events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.feeds.changes import CHANGE_ORDER
from cellmeter.operators.intervals import resolve_overlapping_intervals
from cellmeter.operators.keyed import aggregate, latest_per_key, union_by_name
from cellmeter.operators.ordered import (
    SLICE_COLUMN,
    assign_run_ids,
    split_hot_keys,
    add_lagged_rows,
)
from cellmeter.sources.workspace import checkpoint

MIN_EPOCH_MICROS = -(2**63) + 1
MAX_EPOCH_MICROS = 2**63 - 1


def build_account_history(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's owner, email and phone number.

    ``valid_from`` is null for the snapshot version and ``valid_to`` is null for the current version.
    Deleting and recreating an account starts a new version, even if its values are unchanged.
    """
    # Snapshot rows have null ordering columns, so they sort before all changes.
    states = union_by_name(images, snapshot).selectExpr(
        "account_id",
        *CHANGE_ORDER,
        "broker_ts",
        "IF(cdc_operation = 'd', NULL, struct(owner_name, email, phone_number)) AS content",
    )
    has_changed_sql = "current.content IS DISTINCT FROM previous.content"
    versioned = assign_run_ids(
        split_hot_keys(checkpoint(states), ["account_id"], "msg_offset"),
        ["account_id"],
        CHANGE_ORDER,
        ["content"],
        starts_run=F.expr(f"current.content IS NOT NULL AND {has_changed_sql}"),
    )
    # Each state change closes the previous version and, unless it is a delete, opens a new one.
    version_bounds = versioned.filter(has_changed_sql).selectExpr(
        "account_id",
        "broker_ts",
        "content",
        """inline(array(
            struct(true AS opens, IF(content IS NULL, NULL, run_id) AS version_no),
            struct(false AS opens,
                   IF(previous.content IS NULL, NULL, run_id - int(content IS NOT NULL))
                   AS version_no)))""",
    )
    return aggregate(
        version_bounds.filter("version_no IS NOT NULL"),
        ["account_id", "version_no"],
        content="max(content) FILTER (WHERE opens)",
        valid_from="max(broker_ts) FILTER (WHERE opens)",
        valid_to="max(broker_ts) FILTER (WHERE NOT opens)",
        is_current="every(opens)",
    ).select(
        "account_id", "version_no", "content.*", "valid_from", "valid_to", "is_current"
    )


def build_ownership_history(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """Build the ownership history of each phone number, as ``msisdn, since, account_id``.

    ``since`` is in epoch microseconds, and each row is valid until the next row for that number.
    Changes take effect at their broker timestamp. If several accounts have a number at the same
    time, the most recently modified one owns it, with ties broken by highest account ID.
    ``account_id`` is null while the number is unassigned.
    """
    states = union_by_name(images, snapshot).selectExpr(
        "account_id",
        f"nvl(unix_micros(broker_ts), {MIN_EPOCH_MICROS}) AS since",
        "phone_number",
        "modified_ts",
        *CHANGE_ORDER,
    )
    # Add a sentinel at the maximum timestamp so every interval can be derived from consecutive states.
    with_sentinels = checkpoint(states).withColumn(
        "since", F.expr(f"explode(array(since, {MAX_EPOCH_MICROS}))")
    )
    effective_states = latest_per_key(
        split_hot_keys(with_sentinels, ["account_id"], "since"),
        ["account_id", SLICE_COLUMN, "since"],
        CHANGE_ORDER,
    )
    ownership_intervals = (
        add_lagged_rows(
            effective_states, ["account_id"], ["since"], ["phone_number", "modified_ts"]
        )
        .filter("previous.phone_number != ''")
        .selectExpr(
            "previous.phone_number AS msisdn",
            "previous.since AS since",
            "since AS until",
            "struct(previous.modified_ts, account_id) AS claim",
        )
    )
    return resolve_overlapping_intervals(
        checkpoint(ownership_intervals), "msisdn"
    ).select("msisdn", "since", "claim.account_id")
