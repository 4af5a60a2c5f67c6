"""Build, read and write WARC 1.1 (ISO 28500) records as DataFrame rows.

A record is the concatenation of its ``header`` (the WARC header and any HTTP header, byte for byte),
its ``payload``, and ``RECORD_END``.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.sources.workspace import ship_library

RECORD_END = "\r\n\r\n"

# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:\s*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")


def sha1_base32(payload: Column | str) -> Column:
    """Return the Base32 SHA-1 payload digest that WARC tools expect, without the ``sha1:`` prefix."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit("(.{10})"))
    digits = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def record_id(record_key: Column) -> Column:
    """Derive a deterministic version 8 UUID from a struct, so that a retried task writes the same record."""
    digest = F.sha2(F.to_json(record_key), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def build_header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting fields whose value is null."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def get_header_field(header_col: str, name: str) -> Column:
    """Extract a field from the WARC header, ignoring any HTTP header. Returns null if missing or empty."""
    warc_header = F.substring_index(F.col(header_col).cast("string"), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write ``header, payload`` rows to a new directory of gzipped WARC files, named as Spark text part files."""
    # Spark's text writer copies bytes unchanged, even if they are not valid UTF-8.
    lines = records.select(F.concat("header", "payload").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, "gzip", RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``header, payload`` row per record.

    A single task holds each file's raw bytes in memory and decompresses them record by record. A corrupt
    file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(*batch.columns, strict=True):
                raw_bytes = content.as_py()
                stream = (
                    gzip.open(io.BytesIO(raw_bytes))
                    if raw_bytes[:2] == b"\x1f\x8b"
                    else io.BytesIO(raw_bytes)
                )
                for header, payload in _records(stream, file_path.as_py()):
                    records.append({"header": header, "payload": payload})
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records)
                        records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def _records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.strip():
            continue
        while (line := stream.readline()).strip():
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{file_path} has a damaged record header: {header[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{file_path} has a record that does not end where it says: {header[:200]!r}"
            )
        http_header_size = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + line + block[:http_header_size], block[http_header_size:]
