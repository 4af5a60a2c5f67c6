"""Read and write Parquet datasets and catalog tables."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import INPUT_TABLES, Schema, conform_to_schema, to_ddl
from cellmeter.session import run_concurrently, use_utc
from cellmeter.sources.files import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of the ``INPUT_TABLES`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the ``INPUT_TABLES`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a dataset and conform it to ``schema``, raising an error that lists any missing required columns.

    Columns declared as int but stored as bigint are not downcast.
    """
    use_utc(spark)
    df = spark.read.parquet(path)
    widened_types = {
        name: dtype
        for name, dtype in df.dtypes
        if (schema.get(name), dtype) == ("int", "bigint")
    }
    return conform_to_schema(df, {**schema, **widened_types}, optional_columns)


def read_table(
    spark: SparkSession, name: str, schema: Schema, location: str | None = None
) -> DataFrame:
    """Read a catalog table and conform it to ``schema``, raising an error that lists any missing columns.

    Without a metastore the catalog is session-scoped, so a table missing from it is
    re-registered from the ``location`` that was passed to ``replace_table``.
    """
    use_utc(spark)
    if location and not spark.catalog.tableExists(name):
        _ensure_database_exists(spark, name)
        spark.catalog.createTable(name, _table_folder(spark, location, name), "parquet")
    return conform_to_schema(spark.table(name), schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def cluster_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return rows.hint("rebalance", *columns)


def replace_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a job's output dataset and return a DataFrame that reads it back."""
    output_df = cluster_for_write(rows, partition_by) if partition_by else rows
    output_df.write.parquet(path, "overwrite", list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_parquet_tables(
    output_dir: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Run ``replace_parquet`` concurrently, writing each table to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(replace_parquet, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def replace_table(rows: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Overwrite a catalog table, creating its database if needed, and return it as a DataFrame.

    Files are written to a subfolder of ``location`` if given, otherwise to the warehouse directory.
    """
    spark = rows.sparkSession
    _ensure_database_exists(spark, name)
    options = {"path": _table_folder(spark, location, name)} if location else {}
    rows.write.saveAsTable(name, "parquet", "overwrite", **options)
    return spark.table(name)


def _ensure_database_exists(spark: SparkSession, table_name: str) -> None:
    database = table_name.rpartition(".")[0]
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def _table_folder(spark: SparkSession, location: str, name: str) -> str:
    # Use an absolute path: the catalog resolves relative paths against the warehouse directory.
    return f"{Folder(spark, location).path}/{name}"
