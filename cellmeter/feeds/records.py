"""Parse, validate, rate and unify voice and data CDRs from broker messages or file rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.feeds.deliveries import deduplicate_deliveries
from cellmeter.feeds.quarantine import accepted
from cellmeter.functions.fields import (
    json_text_sql,
    with_json_fields,
    with_pushdown_barrier,
)
from cellmeter.functions.numbers import parse_integer
from cellmeter.functions.tariffs import LIVE_TARIFF, Tariff
from cellmeter.functions.times import parse_iso_time
from cellmeter.operators.keyed import aggregate
from cellmeter.schemas import MESSAGES

TOPIC_PATTERN = "cdr[-_](data|voice)"


def feed_from_topic() -> Column:
    """Map the topic to ``data``, ``voice`` or null. Producers use either a hyphen or an underscore."""
    return F.expr("""CASE replace(topic, '-', '_') WHEN 'cdr_data' THEN 'data'
                                         WHEN 'cdr_voice' THEN 'voice' END""")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``feed`` and a string-valued ``fields`` map to each message, matching rows read from files.

    Booleans, arrays and objects become null, except in timestamp fields, where they are kept so
    that they are rejected as malformed rather than missing.
    """
    fallback_sql = "IF(name IN ('event_datetime', 'start_time'), value, NULL)"
    text_fields_sql = f"transform_values(fields, (name, value) -> coalesce({json_text_sql('value')}, {fallback_sql}))"
    parsed_df = with_json_fields(
        messages.withColumn("feed", feed_from_topic()), "msg_value"
    )
    return parsed_df.withColumn("fields", F.expr(text_fields_sql))


def time_text() -> Column:
    """Return the raw timestamp string from the feed-specific field."""
    return F.expr("fields[IF(feed = 'data', 'event_datetime', 'start_time')]")


def decode_records(raw_df: DataFrame) -> DataFrame:
    """Cast and validate rows that have ``feed`` and ``fields`` columns.

    Adds ``msisdn, event_ts, usage_type, up_bytes, down_bytes, call_seconds, reject_reason``. A
    missing count defaults to 0 and a missing type to the feed's default; an explicit null is invalid.
    """

    def parse_count(feed: str, field_name: str) -> Column:
        is_present_sql = f"feed = '{feed}' AND map_contains_key(fields, '{field_name}')"
        return F.when(
            F.expr(is_present_sql), parse_integer(F.expr(f"fields['{field_name}']"))
        ).otherwise(0)

    usage_type_sql = """CASE
        WHEN feed = 'data'
        THEN IF(map_contains_key(fields, 'data_type'), fields['data_type'], 'unknown')
        ELSE IF(map_contains_key(fields, 'call_type'), fields['call_type'], 'voice')
    END"""
    reject_reason_sql = """CASE
        WHEN fields IS NULL THEN 'bad_json'
        WHEN feed IS NULL THEN 'unknown_topic'
        WHEN up_bytes IS NULL OR down_bytes IS NULL OR call_seconds IS NULL THEN 'bad_count'
        WHEN nvl(msisdn, '') = '' OR nvl(time_text, '') = '' OR usage_type IS NULL
            THEN 'missing_field'
        WHEN event_ts IS NULL THEN 'bad_time'
    END"""
    typed_df = with_pushdown_barrier(
        raw_df.withColumn("time_text", time_text()),
        {
            "msisdn": F.expr("fields['msisdn']"),
            "event_ts": parse_iso_time("time_text", ignore_offset=True),
            "usage_type": F.expr(usage_type_sql),
            "up_bytes": parse_count("data", "up_bytes"),
            "down_bytes": parse_count("data", "down_bytes"),
            "call_seconds": parse_count("voice", "call_duration_sec"),
        },
    )
    return typed_df.withColumn("reject_reason", F.expr(reject_reason_sql)).drop(
        "time_text"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse broker messages, then cast and validate them with ``decode_records``."""
    return decode_records(parse_messages(messages))


def get_valid_records(deliveries: DataFrame) -> DataFrame:
    """Deduplicate and decode raw deliveries, returning only the valid records."""
    return accepted(decode_messages(deduplicate_deliveries(deliveries)))


def rate_records(records: DataFrame, tariff: Tariff = LIVE_TARIFF) -> DataFrame:
    """Add each record's ``data_cost`` and ``voice_cost``."""
    return records.withColumns(
        {
            "data_cost": tariff.data_cost(F.expr("double(up_bytes) + down_bytes")),
            "voice_cost": tariff.voice_cost("call_seconds"),
        }
    )


def to_unified_schema(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project both feeds onto the ``CDR_EVENTS`` schema, with feed-specific fields in ``other_meta``.

    If the sum of the byte counts overflows a bigint, they also go into ``other_meta`` and ``bytes`` is null.
    """
    data_meta_sql = """'data_type', usage_type,
                 'ip_address', fields['ip_address'],
                 'website_url', fields['website_url']"""
    return records.selectExpr(
        "event_ts",
        "msisdn",
        "feed AS cdr_type",
        "IF(feed = 'voice', usage_type, NULL) AS call_type",
        "IF(feed = 'voice', call_seconds, NULL) AS duration_sec",
        "IF(feed = 'data', try_add(up_bytes, down_bytes), NULL) AS bytes",
        "fields['tower_id'] AS tower_id",
        f"""CASE WHEN feed = 'voice' THEN map('dest_nr', fields['dest_nr'])
                 WHEN try_add(up_bytes, down_bytes) IS NOT NULL THEN map({data_meta_sql})
                 ELSE map({data_meta_sql}, 'up_bytes', string(up_bytes), 'down_bytes', string(down_bytes))
            END AS other_meta""",
        *passthrough_cols,
    )


def decode_unified(messages: DataFrame) -> DataFrame:
    """Decode messages to the unified schema, keeping the message columns and ``reject_reason``.

    The unified columns are valid only where ``reject_reason`` is null. A record whose byte total
    overflows a bigint is rejected, so that it is not counted as zero usage.
    """
    reject_reason_sql = "nvl(reject_reason, IF(cdr_type = 'data' AND bytes IS NULL, 'count_overflow', NULL))"
    unified_df = to_unified_schema(
        decode_messages(messages), *MESSAGES, "reject_reason"
    )
    return unified_df.withColumn("reject_reason", F.expr(reject_reason_sql))


def compute_ingest_metrics(decoded_df: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts for the decoded output of ``deduplicate_deliveries``."""
    return aggregate(
        decoded_df,
        [],
        deliveries="nvl(sum(deliveries), 0)",
        duplicates="nvl(sum(deliveries - 1), 0)",
        messages="count(*)",
        data_records="count_if(reject_reason IS NULL AND feed = 'data')",
        voice_records="count_if(reject_reason IS NULL AND feed = 'voice')",
        rejected="count(reject_reason)",
    )
