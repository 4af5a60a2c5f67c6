"""Read the call record CSV files that network elements upload to the landing zone.

Spark's file sources skip names starting with ``_`` or ``.``, treat ``[`` and ``{`` as glob syntax and
fail on ``:``, and its CSV source cannot handle headers that vary between files. The folder is therefore
listed without globbing, and executors open the files through Arrow's file systems (a mounted disk, HDFS,
S3, GCS or Azure). Each file is then parsed against its own header using Spark expressions.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.fields import (
    CSV_VALUES_PATTERN,
    split_csv_records,
    csv_values,
    zip_to_map,
    with_pushdown_barrier,
)
from cellmeter.session import use_utc
from cellmeter.sources.files import Folder
from cellmeter.sources.workspace import ship_library

PART_BYTES = 4 << 20

# In-progress uploads use a different suffix, such as .csv.tmp.
_COMPLETED_FILE_SUFFIX = ".csv"
_TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 128 << 10
_URI_PATTERN = re.compile("([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_LINE_PATTERN = rf"{CSV_VALUES_PATTERN}\r?\n".encode()
_HEADER_PATTERN = re.compile(rb"(?:\r?\n)*+" + _LINE_PATTERN)
_COMPLETE_LINES_PATTERN = re.compile(rb"(?:%b)*+" % _LINE_PATTERN)


class LandingZone:
    """A flat folder of files that are immutable once they have their final name."""

    def __init__(self, spark: SparkSession, path: str):
        use_utc(spark)
        ship_library(spark)
        self._spark = spark
        scheme, host, self._path = _URI_PATTERN.fullmatch(
            Folder(spark, path).path
        ).groups("")
        self._file_system = f"{scheme.replace('s3a', 's3')}://{host}/"

    def files(self) -> dict[str, int]:
        """Return the size in bytes of each ``.csv`` file, keyed by file name."""
        fs, root = FileSystem.from_uri(self._file_system)
        entries = fs.get_file_info(FileSelector(root.rstrip("/") + self._path))
        completed_files = (
            file
            for file in entries
            if file.is_file and file.path.endswith(_COMPLETED_FILE_SUFFIX)
        )
        return {file.base_name: file.size for file in completed_files}

    def read(
        self, file_sizes: Mapping[str, int], part_bytes: int = PART_BYTES
    ) -> DataFrame:
        """Read the given subset of ``files`` into the columns ``file_name, part_no, file_text``.

        Large files are split into parts at record boundaries, with the header repeated in each part.
        """
        fs_uri, path = self._file_system, self._path

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(fs_uri)
            parts, buffered_bytes = [], 0
            for name in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                with fs.open_input_stream(
                    f"{root.rstrip('/')}{path}/{name}", compression=None
                ) as stream:
                    for part_no, text in enumerate(_parts(stream, part_bytes)):
                        parts.append(
                            {"file_name": name, "part_no": part_no, "file_text": text}
                        )
                        buffered_bytes += len(text) + _FILE_OPEN_COST_BYTES
                        if buffered_bytes >= 4 * PART_BYTES:
                            yield pa.RecordBatch.from_pylist(parts)
                            parts, buffered_bytes = [], 0
            if parts:
                yield pa.RecordBatch.from_pylist(parts)

        file_names_df = create_file_names_df(self._spark, file_sizes)
        num_tasks = (
            sum(file_sizes.values()) + _FILE_OPEN_COST_BYTES * len(file_sizes)
        ) // _TASK_BYTES
        if num_tasks > self._spark.sparkContext.defaultParallelism:
            file_names_df = file_names_df.repartition(num_tasks, "file_name")
        parts_df = file_names_df.mapInArrow(
            read_files, "file_name string, part_no bigint, file_text binary"
        )
        return parts_df.withColumn("file_text", F.col("file_text").cast("string"))


def create_file_names_df(spark: SparkSession, file_names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(file_names), pa.string())})
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Filter to ``.csv`` files and replace ``file_text`` with ``feed``, ``header`` and a ``records`` array.

    Files whose name contains "voice" (case-insensitive) belong to the voice feed, all others to the data feed.
    """
    lines_df = with_pushdown_barrier(
        files_df.filter(files_df.file_name.endswith(_COMPLETED_FILE_SUFFIX)),
        {"lines": split_csv_records("file_text")},
    )
    return lines_df.withColumns(
        {
            "feed": F.expr("IF(contains(lower(file_name), 'voice'), 'voice', 'data')"),
            "header": csv_values(F.get("lines", 0)),
            "records": F.expr("slice(lines, 2, size(lines))"),
        }
    ).drop("file_text", "lines")


def explode_records(split_df: DataFrame) -> DataFrame:
    """Explode ``split_files`` output to one row per record, with ``fields`` and a per-part ``record_no``."""
    return (
        split_df.selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (record_no, record)"
        )
        .withColumn("cells", csv_values(F.col("record")))
        .withColumn("fields", zip_to_map("header", "cells"))
        .drop("header", "record", "cells")
    )


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse the ``.csv`` files in ``file_name, file_text`` into one ``file_name, feed, fields`` row per record."""
    return explode_records(split_files(files_df)).select("file_name", "feed", "fields")


def _parts(stream: BinaryIO, part_bytes: int) -> Iterator[bytes]:
    """Split a CSV stream at record boundaries, repeating the header in each part.

    Quoted values may contain line breaks, so boundaries are found by scanning from the start.
    """
    buffer = stream.read(part_bytes)
    while chunk := stream.read(part_bytes):
        if header := _HEADER_PATTERN.match(buffer):
            boundary = _COMPLETE_LINES_PATTERN.match(buffer).end()
            yield buffer[:boundary]
            buffer = header[0] + buffer[boundary:]
        buffer += chunk
    yield buffer
