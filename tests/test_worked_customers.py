"""Tests for customer queries using small synthetic inputs and hand-computed results."""

from tests.builders import at, change, make_message_rows
from tests.compare import assert_rows

# MSISDN 100 resolves to account 3: it ties with account 2 on timestamp and has the higher ID. Nulls sort as oldest.
CUSTOMERS = {
    "crm_accounts": [
        (2, "Bo", "bo@x", "100", at(5)),
        (3, "Cy", "cy@x", "100", at(5)),
        (4, "Di", None, "100", None),
        (5, "Ed", None, "+100", None),
        (6, "Fay", None, "", at(9)),
    ],
    "crm_addresses": [
        (2, "1 Lost St", "Old", "S2"),
        (5, "5 Main St", "New", "S5"),
        (9,),
    ],
    "crm_devices": [
        (30, 3, "a", "phone", "os", at(1)),
        (31, 3, "b", "tablet", "os", at(1)),
        (32, 3, "c", "watch", "os", None),
        (20, 2, "d", "phone", "os", at(9)),
        (90, 9),
        (91, None),
    ],
}


def account(op, account_id, owner_name=None, number=None, before=None):
    return change(
        "accounts",
        op,
        {"account_id": account_id, "owner_name": owner_name, "phone_number": number},
        before,
    )


def make_change_messages(*payloads):
    """Build CDC messages in reverse order with one duplicate, since only offsets should determine precedence."""
    rows = make_message_rows("crm", payloads)
    return rows[::-1] + rows[:1]


def test_user_dimension(query):
    users_df = query("user_dimension", **CUSTOMERS).select(
        "msisdn", "account_id", "owner_name", "city"
    )
    assert_rows(users_df, [("100", 3, "Cy", None), ("+100", 5, "Ed", "New")])


def test_device_dimension(query):
    devices_df = query("device_dimension", **CUSTOMERS).select(
        "device_id", "msisdn", "account_id", "is_latest"
    )
    assert_rows(
        devices_df, [(30, "100", 3, False), (31, "100", 3, True), (32, "100", 3, False)]
    )


def test_billing_enrichment_preserves_row_count_and_amounts(query):
    usage = [
        (at(0), "100", "voice", 60),
        (at(3600), "100", "voice", 120),
        (at(0), "+100", "sms"),
        (None, None, "sms"),
    ]
    prices = [
        ("QORZAR", at(3599), 2.0),
        ("QORZAR", at(3599), 3.0),
        ("VELQOR", at(3600), 4.0),
    ]
    billing_df = query(
        "job_hourly_billing", billable_usage=usage, fx_prices=prices, **CUSTOMERS
    )
    assert_rows(
        billing_df.select(
            "msisdn",
            "running_balance_zar",
            "account_id",
            "state",
            "device_id",
            "qorzar_rate",
            "velqor_rate",
        ),
        [
            ("100", 1.0, 3, None, 31, 3.0, None),
            ("100", 3.0, 3, None, 31, None, 4.0),
            ("+100", 0.0, 5, "S5", None, 3.0, None),
            (None, 0.0, None, None, None, None, None),
        ],
    )


def test_linked_accounts(query):
    contacts = [
        (1, "a@x", "+1 00"),
        (2, " B@X ", "100"),
        (3, "b@x", ""),
        (4, "100", "n/a"),
    ]
    contacts += [(5, " ", None), (6, "", "-")]
    groups_df = query(
        "linked_account_groups",
        crm_accounts=[(key, None, *contact) for key, *contact in contacts],
    )
    assert_rows(
        groups_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )


def test_erasure_skips_reassigned_phone_numbers(query):
    change_log = make_change_messages(
        account("u", 1, number="101"),
        account("d", 1, number="102"),
        account("u", 2, number="101"),
    )
    call_pairs = [
        ("100", "7"),
        ("102", None),
        ("101", "100"),
        ("101", "101"),
        (None, "102"),
    ]
    records = [
        {
            "msisdn": msisdn,
            "bytes": index,
            "other_meta": {"dest_nr": dest_nr, "note": "n"},
        }
        for index, (msisdn, dest_nr) in enumerate(call_pairs)
    ]
    accounts = [(1, "A", None, "100"), (2, "B", None, "102")]
    erased_df = query(
        "job_closed_account_erasure",
        cdr_events=records,
        crm_accounts=accounts,
        crm_messages=change_log,
    )
    assert_rows(
        erased_df.select("bytes", "msisdn", "meta_entries", "erasure"),
        [
            (0, None, None, "subscriber"),
            (1, None, None, "subscriber"),
            (2, "101", [("note", "n")], "destination"),
            (3, "101", [("dest_nr", "101"), ("note", "n")], "none"),
            (4, None, [("note", "n")], "destination"),
        ],
    )
