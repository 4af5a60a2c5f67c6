"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cellmeter.session import is_local_mode

DATABASE_URL_CONF = "spark.cellmeter.databaseUrl"


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in ``spark.cellmeter.databaseUrl``.

    If unset, local mode falls back to the in-memory Derby database bundled with Spark. That database
    is only visible within its own process, so the setting is required on a cluster.
    """
    url = spark.conf.get(DATABASE_URL_CONF, None)
    if url:
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_CONF} to a database that all executors reach"
        )
    return "jdbc:derby:memory:cellmeter;create=true"


@dataclass(frozen=True, kw_only=True)
class DatabaseTable:
    """A table and its connection settings. ``options`` (user, password) are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    table: str
    connections: int = 8
    rows_per_request: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, column_types: str | None = None) -> None:
        """Insert rows in parallel, creating the table with ``column_types`` if it does not exist.

        Each task is one transaction, but a task that fails just after committing is retried. Include
        a unique key so that readers can distinguish retry duplicates from rows with equal values.
        """
        # Repartition explicitly: the sink's own coalesce would limit upstream work to one task per connection.
        df.repartition(self.connections).write.format("jdbc").mode("append").options(
            url=self.url,
            dbtable=self.table,
            batchsize=self.rows_per_request,
            **({"createTableColumnTypes": column_types} if column_types else {}),
            **self.options,
        ).save()

    def read(
        self,
        spark: SparkSession,
        partition_column: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read the full table in parallel, splitting ``partition_column`` into ranges between the bounds."""
        return spark.read.load(
            format="jdbc",
            url=self.url,
            dbtable=self.table,
            fetchsize=self.rows_per_request,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
            **self.options,
        )
