"""Read and write message topics, backed by Kafka or by Parquet folders that emulate it.

Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.schemas import (
    MESSAGES,
    SEQUENCED_MESSAGES,
    Schema,
    conform_to_schema,
    to_ddl,
)
from cellmeter.session import use_utc
from cellmeter.sources.files import Folder

FILE_TRACKING_OPTIONS = {"maxFileAge": "36500d"}
"""By default, Spark's file source ignores files more than a week older than the latest file."""

EXPLICIT_OFFSET_PARTITION = -1
"""Sentinel ``partition_no`` for messages with producer-assigned offsets. No broker uses this value."""

_OUTGOING_COLUMNS = ("topic", "msg_key", "msg_value")


@dataclass(frozen=True, kw_only=True)
class Broker:
    """Broker connection settings. Set exactly one of ``bootstrap_servers`` and ``path``.

    ``options`` are passed to Spark's source or sink, such as ``maxOffsetsPerTrigger`` for Kafka or
    ``maxFilesPerTrigger`` for a folder.
    """

    bootstrap_servers: str | None = None
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.path is None):
            raise ValueError("give either bootstrap_servers or path")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored messages with the ``MESSAGES`` schema, keeping ``arrival_seq`` if present."""
    use_utc(spark)
    return _conform_messages(spark.read.parquet(path))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, failing if any ``schema`` columns are missing."""
    return conform_to_schema(
        _read_file_stream(spark, path, schema, options or {}), schema
    )


def subscribe(spark: SparkSession, broker: Broker, topic_pattern: str) -> DataFrame:
    """Stream messages from the earliest offset, with the ``MESSAGES`` schema.

    A folder is assumed to contain only the subscribed topics. Its ``arrival_seq`` column, if present,
    is kept as the tiebreaker between conflicting deliveries of the same message.
    """
    if broker.path:
        return _conform_messages(
            _read_file_stream(spark, broker.path, MESSAGES, broker.options)
        )
    use_utc(spark)
    options = {
        "kafka.bootstrap.servers": broker.bootstrap_servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        **broker.options,
    }
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish(messages_df: DataFrame, broker: Broker) -> None:
    """Append ``topic, msg_key, msg_value`` rows to their topics. Other columns become headers.

    An optional ``msg_offset`` column identifies each message to consumers instead of the broker-assigned
    offset. Such messages can be republished without being double-counted, and can be consumed from a folder.
    """
    output_df, options = _prepare_sink_write(messages_df, broker)
    output_df.write.save(mode="append", **options)


def read_published(
    spark: SparkSession, path: str, body_schema: Schema, headers: Sequence[str] = ()
) -> DataFrame:
    """Read the messages published to a folder, parsing each JSON value into a ``body`` struct."""
    columns = dict.fromkeys([*_OUTGOING_COLUMNS, *headers], "string")
    messages_df = spark.read.schema(to_ddl(columns)).parquet(path)
    return messages_df.select(
        *columns, F.from_json("msg_value", to_ddl(body_schema)).alias("body")
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``MESSAGES`` schema."""
    offset_header = "get(filter(headers, header -> header.key = 'msg_offset'), 0).value"
    explicit_offset = (
        f"try_cast(string({offset_header}) AS bigint)"
        if "headers" in kafka_df.columns
        else "NULL"
    )
    return kafka_df.selectExpr(
        "topic",
        f"IF({explicit_offset} IS NULL, `partition`, {EXPLICIT_OFFSET_PARTITION}) AS partition_no",
        f"nvl({explicit_offset}, `offset`) AS msg_offset",
        "`timestamp` AS broker_ts",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema expected by Spark's Kafka sink."""
    columns = [
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    ]
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.encode(F.col(name).cast("string"), "utf-8").alias("value"),
        )
        for name in messages_df.columns
        if name not in _OUTGOING_COLUMNS
    ]
    return messages_df.select(
        *columns, *([F.array(*headers).alias("headers")] if headers else [])
    )


def _conform_messages(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df, SEQUENCED_MESSAGES if "arrival_seq" in df.columns else MESSAGES
    )


def _prepare_sink_write(
    messages_df: DataFrame, broker: Broker
) -> tuple[DataFrame, dict]:
    if broker.path:
        if "msg_offset" in messages_df.columns:
            broker_metadata = {
                "partition_no": F.lit(EXPLICIT_OFFSET_PARTITION),
                "broker_ts": F.current_timestamp(),
            }
            messages_df = messages_df.withColumns(broker_metadata)
        parquet_options = {
            "format": "parquet",
            "path": broker.path,
            "partitionBy": ["topic"],
        }
        return messages_df, {**parquet_options, **broker.options}
    kafka_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": broker.bootstrap_servers,
    }
    return to_kafka_columns(messages_df), {**kafka_options, **broker.options}


def _read_file_stream(
    spark: SparkSession, path: str, schema: Schema, options: Mapping[str, str]
) -> DataFrame:
    """Stream the files at ``path``, inferring their schema or using ``schema`` if there are none yet."""
    use_utc(spark)
    try:
        source_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = to_ddl(schema)
    # The file source requires a folder or a glob pattern, so express a single file as a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = (
        f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path
    )
    return (
        spark.readStream.schema(source_schema)
        .options(**{**FILE_TRACKING_OPTIONS, **options})
        .parquet(pattern)
    )
