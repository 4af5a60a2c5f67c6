"""Tumbling windows that are emitted once, when the watermark closes them."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.times import DAY
from cellmeter.operators.keyed import aggregate
from cellmeter.session import overriding

_YEARS_BEFORE_EPOCH = 2000


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Keep window state in RocksDB instead of on the heap for queries started inside this context.

    A backlog is processed as one batch, since splitting it would make most of its rows late. All of
    its windows are therefore open at once.
    """
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return overriding(spark, {"spark.sql.streaming.stateStore.providerClass": provider})


def aggregate_closed_windows(
    stream: DataFrame,
    time_col: str,
    window_seconds: Sequence[int],
    lateness_seconds: int,
    keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Aggregate by ``window_seconds, window_start`` and ``keys``, with one state store for all window sizes."""
    # Spark's watermark starts at 1970 and would drop earlier timestamps, caused by clock resets, as
    # late. Shift event time forward by a multiple of every window size so the boundaries stay aligned.
    window_lcm = lcm(*window_seconds)
    shift_seconds = (_YEARS_BEFORE_EPOCH * 365 * DAY // window_lcm + 1) * window_lcm
    shifted = stream.filter(f"{time_col} IS NOT NULL").selectExpr(
        "*",
        f"timestamp_micros(unix_micros({time_col}) + {shift_seconds * 10**6}) AS shifted_ts",
    )
    watermarked = shifted.withWatermark("shifted_ts", f"{lateness_seconds} seconds")
    # Spark's window function takes a single size, and one branch per size would re-read the source.
    # Group by window end instead, copying the event-time metadata so the watermark closes each window.
    epoch_seconds = "unix_seconds(shifted_ts)"
    window_end = F.expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, window_seconds) + window_seconds)"
    )
    windowed = watermarked.withColumn(
        "window_seconds", F.explode(F.lit(list(window_seconds)))
    ).select(
        *stream.columns,
        "window_seconds",
        window_end.alias(
            "window_end", metadata=watermarked.schema["shifted_ts"].metadata
        ),
    )
    return aggregate(
        windowed, ["window_seconds", "window_end", *keys], **measures
    ).selectExpr(
        "window_seconds",
        f"timestamp_seconds(unix_seconds(window_end) - window_seconds - {shift_seconds}) AS window_start",
        *keys,
        *measures,
    )
