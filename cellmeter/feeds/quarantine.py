"""Quarantine handling for messages rejected by a decoder.

Decoders keep every row and add ``reject_reason``, which is null for valid rows. This lets a single
pass feed both the job and the quarantine table, from which messages are repaired and replayed.
"""

from pyspark.sql import DataFrame

from cellmeter.sources.store import AppendOnlyTable

QUARANTINE_SCHEMA = {
    "topic": "string",
    "partition_no": "int",
    "msg_offset": "bigint",
    "reject_reason": "string",
    "msg_value": "string",
}
QUARANTINE_LOG = AppendOnlyTable("quarantine", QUARANTINE_SCHEMA)


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the rows that passed decoder validation."""
    return decoded.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed decoder validation."""
    return decoded.filter("reject_reason IS NOT NULL")


def to_quarantine_records(decoded: DataFrame) -> DataFrame:
    """Project rejected messages to ``QUARANTINE_SCHEMA``.

    Tombstones are excluded because they have no payload to repair.
    """
    return decoded.filter("reject_reason != 'tombstone'").select(*QUARANTINE_SCHEMA)


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Drop message keys and null the raw payloads of valid messages to reduce cache size.

    Only quarantined messages need their raw payload after decoding.
    """
    return decoded.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "IF(reject_reason IS NULL, NULL, msg_value) AS msg_value",
    )
