"""Manage intermediate results, using the cluster's shared folder so that they survive executor loss."""

import atexit
import io
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from cellmeter.session import overriding, is_local_mode
from cellmeter.sources.files import Folder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_PERSIST_LOCK = Lock()
_SHIP_LIBRARY_LOCK = Lock()
_CONTEXTS_WITH_LIBRARY = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster gets an error, because
    its executors do not share a disk.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(SHARED_FOLDER_CONF, None)
    if configured_dir:
        if not (
            current_dir and current_dir.startswith(Folder(spark, configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="cellmeter-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that Python tasks can import it on executors where it is not installed."""

    def add_to_archive(
        package: Traversable, archive_path: str, archive: ZipFile
    ) -> None:
        for entry in package.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{archive_path}/{entry.name}", archive)
            elif entry.name.endswith(".py"):
                archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())

    with _SHIP_LIBRARY_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
            return
        buffer = io.BytesIO()
        folder = Folder(spark, new_temp_path(spark, "library"))
        with ZipFile(buffer, "w") as archive:
            add_to_archive(files("cellmeter"), "cellmeter", archive)
        folder.create("cellmeter-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/cellmeter-tasks.zip")
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def persist_coalesced(rows: DataFrame) -> DataFrame:
    """Persist a DataFrame, allowing adaptive query execution to coalesce small shuffle partitions."""
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Keep the minimum low, as persisted rows are expensive: 1 MB of shuffled JSON takes a second to decode.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    with _PERSIST_LOCK, overriding(rows.sparkSession, coalesce_conf):
        return rows.persist()


def materialize(cached_df: DataFrame) -> DataFrame:
    """Eagerly populate a DataFrame's cache so that concurrent writes do not each compute it."""
    cached_df.select().write.format("noop").mode("append").save()
    return cached_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield materialize(persist_coalesced(rows))
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is read several times or whose plan grows in a loop."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def truncate_lineage(rows: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the state of an iterative self-join.

    A checkpoint inherits the optimizer's size estimate, which each self-join squares until the
    estimate itself is slow to compute. Every fourth iteration rebuilds the DataFrame from its RDD to reset it.
    """
    checkpointed_df = checkpoint(rows)
    spark = rows.sparkSession
    if iteration % 4:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_df._jdf.javaRDD(), checkpointed_df._jdf.schema()
        ),
        spark,
    )
