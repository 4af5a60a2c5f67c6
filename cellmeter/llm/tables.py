"""Load and validate the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.tables import table_path

# Required columns per table. Additional columns are allowed.
CORPUS_TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` as stored, raising a ``ValueError`` that lists any missing columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [
        column for column in CORPUS_TABLES[name] if column not in df.columns
    ]:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return df
