"""Audit customer tables for referential integrity, shared numbers, duplicates and missing CDC events."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from cellmeter.feeds.changes import CHANGE_ORDER, ENTITIES, Entity, image_field
from cellmeter.feeds.deliveries import MESSAGE_ID
from cellmeter.operators.graph import connected_components
from cellmeter.operators.keyed import aggregate, union_by_name
from cellmeter.operators.ordered import split_hot_keys, add_lagged_rows
from cellmeter.operators.skew import skewed_join
from cellmeter.sources.workspace import checkpoint


def find_integrity_violations(
    accounts: DataFrame, addresses: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return violations that would leave a bill without a customer or device, as ``finding, entity_id``."""
    accounts_with_devices = devices.select("account_id").distinct()
    account_counts = aggregate(
        accounts.filter("phone_number != ''"), ["phone_number"], holders="count(*)"
    )
    violations = {
        "account_without_address": accounts.join(addresses, "account_id", "left_anti"),
        "account_without_device": accounts.join(
            accounts_with_devices, "account_id", "left_anti"
        ),
        "missing_number": accounts.filter("nvl(phone_number, '') = ''"),
        "shared_number": skewed_join(
            accounts, account_counts.filter("holders > 1"), ["phone_number"]
        ),
        "address_without_account": addresses.join(accounts, "account_id", "left_anti"),
    }
    orphaned_devices = skewed_join(devices, accounts, ["account_id"], "left_anti")
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS finding", "account_id AS entity_id")
            for name, df in violations.items()
        ),
        orphaned_devices.selectExpr(
            "'device_without_account' AS finding", "device_id AS entity_id"
        ),
    )


def group_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Group accounts linked by a shared phone number or email address, directly or transitively.

    Phone numbers are normalised to digits, and email addresses are trimmed and lowercased. Each
    account links only to the lowest account ID per contact, which avoids a quadratic number of
    edges for widely shared contacts.
    """
    contacts = accounts.selectExpr(
        "account_id",
        """explode(map('number', regexp_replace(phone_number, '[^0-9]', ''),
                       'mailbox', lower(trim(email)))) AS (kind, contact)""",
    ).filter("contact != ''")
    contact_groups = aggregate(
        contacts, ["kind", "contact"], dst="min(account_id)", holders="count(*)"
    )
    edges = skewed_join(
        contacts, contact_groups.filter("holders > 1"), ["kind", "contact"]
    )
    components = connected_components(edges.selectExpr("account_id AS src", "dst"))
    return accounts.join(
        components, accounts.account_id == components.node, "left"
    ).selectExpr(
        "account_id", "nvl(label, account_id) AS group_id", "nvl(size, 1) AS group_size"
    )


def find_inconsistent_changes(
    snapshots: Mapping[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Find CDC events that conflict with the row state derived from the snapshot and earlier events.

    ``changes`` must be valid and deduplicated. ``problem`` is ``created_twice``, ``missing_row`` or
    ``stale_row``, each of which indicates a missing event. ``stale_row`` means that an update's
    before-image or a snapshot read differs from the previous state in ``differing_fields``.
    """
    keys = ["source_table", "row_key"]

    def build_image_sql(image: str) -> str:
        field_to_sql = partial(image_field, image)
        cases = (
            f"WHEN '{entity.name}' THEN {_canonical_row_sql(entity, field_to_sql)}"
            for entity in ENTITIES
        )
        return f"IF({image} IS NULL, NULL, CASE source_table {' '.join(cases)} END)"

    change_states = changes.selectExpr(
        *keys,
        *CHANGE_ORDER,
        "op",
        f"IF(op = 'd', NULL, {build_image_sql('after')}) AS leaves",
        f"IF(op = 'u', {build_image_sql('before')}, NULL) AS found",
    )
    snapshot_states = (
        snapshots[entity.name].selectExpr(
            f"'{entity.name}' AS source_table",
            f"{entity.key} AS row_key",
            f"{_canonical_row_sql(entity, lambda name, _: name)} AS leaves",
        )
        for entity in ENTITIES
    )
    # Snapshot rows have a null offset, so they sort before all changes to the same key.
    history = split_hot_keys(
        checkpoint(union_by_name(change_states, *snapshot_states)), keys, "msg_offset"
    )
    differing_fields_sql = """array_compact(zip_with(
        previous.leaves, IF(op = 'r', leaves, found),
        (had, has) -> IF(had.value <=> has.value, NULL, had.name)))"""
    problem_sql = """CASE WHEN op = 'c' THEN IF(previous.leaves IS NULL, NULL, 'created_twice')
                      WHEN previous.leaves IS NULL THEN 'missing_row'
                      WHEN differing != '' THEN 'stale_row' END"""
    return (
        add_lagged_rows(history, keys, CHANGE_ORDER, ["leaves"])
        .filter("op IS NOT NULL")
        .selectExpr("*", f"array_join({differing_fields_sql}, ',') AS differing")
        .selectExpr(
            *MESSAGE_ID,
            *keys,
            "op",
            f"{problem_sql} AS problem",
            "differing AS differing_fields",
        )
        .filter("problem IS NOT NULL")
    )


def _canonical_row_sql(entity: Entity, field_to_sql: Callable[[str, str], str]) -> str:
    """Build SQL that encodes a row as an array of name/value structs, sorted by name.

    Values are cast to strings so that the result has the same type for every table.
    """
    fields = (
        f"struct('{name}' AS name, string({field_to_sql(name, data_type)}) AS value)"
        for name, data_type in sorted(entity.schema.items())
    )
    return f"array({', '.join(fields)})"
