"""Serialise rows as outgoing JSON messages with columns ``topic, msg_key, msg_value``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.numbers import is_finite
from cellmeter.functions.times import MESSAGE_TIME_FORMAT, MINUTE_FORMAT
from cellmeter.schemas import CDR_EVENTS, FX_PRICES

PRICE_TOPIC = "fx-prices"

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT}


def build_file_record_messages(records: DataFrame) -> DataFrame:
    """Build null-keyed messages from raw landing records, including the source file name.

    Each message's offset is the ``first_offset`` of its file chunk plus its ``record_no``.
    """
    return records.selectExpr(
        "concat('cdr-', feed) AS topic",
        "string(NULL) AS msg_key",
        "to_json(fields) AS msg_value",
        "first_offset + record_no AS msg_offset",
        "file_name",
    )


def cdr_messages(events: DataFrame) -> DataFrame:
    """Build voice and data CDR messages, keyed by MSISDN so each subscriber maps to one partition."""
    return events.filter("cdr_type IN ('voice', 'data')").select(
        F.expr("concat('cdr-', cdr_type) AS topic"),
        F.col("msisdn").alias("msg_key"),
        F.to_json(F.struct(*CDR_EVENTS), _JSON_OPTIONS).alias("msg_value"),
    )


def build_price_messages(prices: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Build messages for finite prices, keyed by currency pair and minute.

    Non-finite volumes become null because JSON cannot represent them.
    """
    valid_prices = prices.dropna(subset=["pair", "ts"]).filter(is_finite("price"))
    return valid_prices.withColumn(
        "volume", F.when(is_finite("volume"), F.col("volume"))
    ).select(
        F.lit(topic).alias("topic"),
        F.concat_ws("-", "pair", F.date_format("ts", MINUTE_FORMAT)).alias("msg_key"),
        F.to_json(F.struct(*FX_PRICES), _JSON_OPTIONS).alias("msg_value"),
    )
