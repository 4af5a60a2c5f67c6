"""Helpers for processing text in Arrow UDFs and splitting long texts into bounded chunks."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellmeter.sources.workspace import ship_library

CHUNK_BYTES = 1 << 20

WORD_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
"""``bytes.translate`` table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces."""

_WHITE_SPACE = re.compile(rb"\s")


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_key() -> Column:
    """Build a key that distinguishes documents even when ``doc_id`` is null or duplicated.

    The key sorts by ``doc_id``, nulls last. Only rows with the same ``doc_id`` and ``text`` share a key.
    """
    return F.expr(
        f"struct(nvl(bigint(doc_id), {2**63 - 1}) AS id, xxhash64(doc_id, text) AS hash)"
    )


def batched_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row of a batch. Returned tuples become structs."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return F.arrow_udf(apply, spark_type)


def chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of about ``CHUNK_BYTES``, splitting only before whitespace."""
    start = 0
    while start < len(text):
        whitespace = _WHITE_SPACE.search(text, start + CHUNK_BYTES)
        end = whitespace.start() if whitespace else len(text)
        yield text[start:end]
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
