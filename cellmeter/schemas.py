"""Input table schemas, and helpers to validate and cast DataFrames against them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

CDR_EVENTS = {
    "event_ts": "timestamp",
    "msisdn": "string",
    "cdr_type": "string",
    "call_type": "string",
    "duration_sec": "int",
    "bytes": "bigint",
    "tower_id": "string",
    "other_meta": "map<string,string>",
}
METERED_USAGE = {
    "event_ts": "timestamp",
    "msisdn": "string",
    "cdr_type": "string",
    "duration_sec": "bigint",
    "bytes": "bigint",
}
BILLABLE_USAGE = {**METERED_USAGE, "unit_price_zar": "double"}
OPTIONAL_USAGE_COLUMNS = ("unit_price_zar",)
FX_PRICES = {"pair": "string", "ts": "timestamp", "price": "double", "volume": "double"}
CDR_FILES = {"file_name": "string", "landed_at": "timestamp", "file_text": "string"}
MESSAGES = {
    "topic": "string",
    "partition_no": "int",
    "msg_offset": "bigint",
    "broker_ts": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}
SEQUENCED_MESSAGES = {"arrival_seq": "bigint", **MESSAGES}
ACCOUNTS = {
    "account_id": "bigint",
    "owner_name": "string",
    "email": "string",
    "phone_number": "string",
    "modified_ts": "timestamp",
}
ADDRESSES = {
    "account_id": "bigint",
    "street_address": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "country": "string",
    "modified_ts": "timestamp",
}
DEVICES = {
    "device_id": "bigint",
    "account_id": "bigint",
    "device_name": "string",
    "device_type": "string",
    "device_os": "string",
    "modified_ts": "timestamp",
}
DAILY_USAGE = {
    "msisdn": "string",
    "usage_date": "date",
    "usage_type": "string",
    "total_up_bytes": "bigint",
    "total_down_bytes": "bigint",
    "total_call_seconds": "bigint",
    "data_cost": "double",
    "voice_cost": "double",
    "last_updated": "timestamp",
}
USAGE_REQUESTS = {
    "request_id": "bigint",
    "msisdn": "string",
    "start_time": "string",
    "end_time": "string",
}

INPUT_TABLES = {
    "cdr_events": CDR_EVENTS,
    "billable_usage": BILLABLE_USAGE,
    "fx_prices": FX_PRICES,
    "cdr_files": CDR_FILES,
    "cdr_messages": SEQUENCED_MESSAGES,
    "tick_messages": MESSAGES,
    "crm_messages": MESSAGES,
    "crm_accounts": ACCOUNTS,
    "crm_addresses": ADDRESSES,
    "crm_devices": DEVICES,
    "daily_usage_store": DAILY_USAGE,
    "usage_requests": USAGE_REQUESTS,
    "hosted_cdr_events": CDR_EVENTS,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: list[str]):
        super().__init__(f"input lacks required columns: {', '.join(missing)}")
        self.missing = missing


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema containing only the named fields."""
    return {name: schema[name] for name in names}


def conform_to_schema(
    df: DataFrame, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Match columns by name, cast them to their declared types and drop undeclared ones.

    Missing ``optional`` columns are filled with nulls; other missing columns raise ``MissingColumnsError``.
    """
    input_columns = set(df.columns)
    missing = [
        name for name in schema if name not in input_columns and name not in optional
    ]
    if missing:
        raise MissingColumnsError(missing)
    if df.dtypes == list(schema.items()):
        return df
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
