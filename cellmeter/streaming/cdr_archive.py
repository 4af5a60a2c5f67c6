"""Archive both raw call record feeds for audit and replay, deduplicated and partitioned by feed and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.feeds.deliveries import MESSAGE_ID, claim_new_messages
from cellmeter.feeds.records import TOPIC_PATTERN, feed_from_topic
from cellmeter.schemas import MESSAGES, select_fields
from cellmeter.sources.store import AppendOnlyTable, Update
from cellmeter.sources.topics import subscribe
from cellmeter.streaming.runner import TopicJobSettings, stream_to_store

ARCHIVE = AppendOnlyTable(
    "archive",
    {
        **select_fields(MESSAGES, *MESSAGE_ID),
        "feed": "string",
        "archive_date": "date",
        **MESSAGES,
    },
    partition_by=("feed", "archive_date"),
)

Settings = TopicJobSettings


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Archive every message unchanged, valid or not, and return the archive."""
    messages_df = subscribe(spark, settings.source, TOPIC_PATTERN).filter(
        feed_from_topic().isNotNull()
    )
    return stream_to_store(messages_df, settings, _process_batch).read_log(ARCHIVE)


def _process_batch(batch: DataFrame, update: Update) -> None:
    partition_columns = {
        "feed": feed_from_topic(),
        "archive_date": F.to_date("broker_ts"),
    }
    update.append(
        ARCHIVE, claim_new_messages(update, batch).withColumns(partition_columns)
    )
