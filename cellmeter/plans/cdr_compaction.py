"""Remove exact duplicates from the unified call records and rewrite them partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import CDR_EVENTS
from cellmeter.settings import BatchSettings
from cellmeter.sources.tables import read_parquet, replace_parquet
from cellmeter.usage.quality import deduplicate_with_counts


@dataclass(frozen=True, kw_only=True)
class Settings(BatchSettings):
    """``output_path`` must differ from ``input_path``."""


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite and return the compacted table. Rows with a null ``event_ts`` get their own partition."""
    deduplicated = deduplicate_with_counts(
        read_parquet(spark, settings.input_path, CDR_EVENTS)
    )
    events_with_date = deduplicated.selectExpr("*", "date(event_ts) AS event_date")
    return replace_parquet(events_with_date, settings.output_path, ["event_date"])
