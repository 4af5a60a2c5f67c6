"""Message deduplication and offset tracking.

A broker may deliver messages more than once and out of order. A message is identified by its topic,
partition and offset, so an identical payload at a different offset is a distinct message.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.feeds.quarantine import (
    QUARANTINE_LOG,
    to_quarantine_records,
    clear_valid_payloads,
)
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import (
    before_row,
    add_running_aggregates,
    split_hot_keys,
    add_lagged_rows,
)
from cellmeter.operators.skew import HotKeys
from cellmeter.sources.store import Table, Update
from cellmeter.sources.workspace import materialize

PARTITION_KEY = ["topic", "partition_no"]
MESSAGE_ID = [*PARTITION_KEY, "msg_offset"]

_BITMAP_WORD_KEY = [*PARTITION_KEY, "word_no"]
_WORD_INDEX_SQL = "shiftright(msg_offset, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(msg_offset & 63))"

SEEN_OFFSETS = Table(
    "seen_offsets",
    {"topic": "string", "partition_no": "int", "word_no": "bigint", "bits": "bigint"},
    partition="shiftright(word_no, 20)",
    combine=lambda df: aggregate(df, _BITMAP_WORD_KEY, bits="bit_or(bits)"),
)
"""Bitmap of all ingested offsets, with one bit per message packed into 64-bit words.

Each batch reads only the offset ranges it touches, so redeliveries are detected however late they
arrive, at a cost that does not grow with history.
"""


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by message ID and add a ``deliveries`` count.

    Keeps the row with the lowest ``arrival_seq``. If that column is absent, duplicates are assumed
    to be identical.
    """
    agg_template = (
        "min_by({}, arrival_seq)"
        if "arrival_seq" in deliveries.columns
        else "any_value({})"
    )
    agg_exprs = {
        name: agg_template.format(name)
        for name in deliveries.columns
        if name not in MESSAGE_ID
    }
    # Spark uses sort-based aggregation for strings, which is fastest with a high-cardinality key first.
    return aggregate(deliveries, MESSAGE_ID[::-1], **agg_exprs, deliveries="count(*)")


def claim_new_messages(update: Update, deliveries: DataFrame) -> DataFrame:
    """Return messages not yet ingested into the store. They are marked as seen when ``update`` commits."""
    batch_bitmap = aggregate(
        deliveries.withColumn("word_no", F.expr(_WORD_INDEX_SQL)),
        _BITMAP_WORD_KEY,
        bits=f"bit_or({_BIT_MASK_SQL})",
    )
    update.add(SEEN_OFFSETS, update.cache(batch_bitmap))
    seen_bitmap = update.store.read(
        SEEN_OFFSETS,
        update.store.touched(SEEN_OFFSETS, batch_bitmap),
        batch_bitmap.select(*_BITMAP_WORD_KEY),
    )
    return (
        deduplicate_deliveries(deliveries)
        .withColumn("word_no", F.expr(_WORD_INDEX_SQL))
        .join(seen_bitmap, _BITMAP_WORD_KEY, "left")
        .filter(f"nvl(bits, 0) & {_BIT_MASK_SQL} = 0")
        .drop("word_no", "bits")
    )


def ingest_batch(
    update: Update,
    batch: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    unused: Sequence[str] = (),
) -> DataFrame:
    """Decode a batch, skipping redeliveries and quarantining invalid messages.

    The result is cached, without the ``unused`` columns.
    """
    decoded = update.cache(
        clear_valid_payloads(decode(claim_new_messages(update, batch))).drop(*unused)
    )
    update.append(QUARANTINE_LOG, to_quarantine_records(decoded))
    return materialize(decoded)


def classify_by_high_water_mark(deliveries: DataFrame) -> DataFrame:
    """Classify deliveries by simulating a consumer that skips offsets at or below its high-water mark.

    ``kept`` deliveries are processed and ``redelivered`` ones are correctly skipped as duplicates.
    ``overtaken`` ones are first deliveries that arrived after a higher offset and would be lost.
    """
    arrivals = deliveries.select("arrival_seq", *MESSAGE_ID)
    with_high_water_mark = add_running_aggregates(
        split_hot_keys(arrivals, PARTITION_KEY, "arrival_seq"),
        PARTITION_KEY,
        ["arrival_seq"],
        {"highest": (F.max, F.col("msg_offset"))},
        frame=before_row,
    )
    delivery_stats = aggregate(
        arrivals, MESSAGE_ID, first_seq="min(arrival_seq)", copies="count(*)"
    )
    hot_keys = HotKeys.find(arrivals, MESSAGE_ID)
    return hot_keys.join(
        with_high_water_mark, delivery_stats.filter("copies > 1"), "left"
    ).selectExpr(
        "arrival_seq",
        *MESSAGE_ID,
        "greatest(highest, -1) AS high_water",
        """CASE WHEN msg_offset > greatest(highest, -1) THEN 'kept'
                WHEN arrival_seq > first_seq THEN 'redelivered'
                ELSE 'overtaken' END AS verdict""",
    )


def find_offset_gaps(
    deliveries: DataFrame, source_column: str = "source_table"
) -> DataFrame:
    """Find missing ranges between the lowest and highest offset of each source, topic and partition."""
    keys = [source_column, *PARTITION_KEY]
    offsets = split_hot_keys(deliveries.select(*keys, "msg_offset"), keys, "msg_offset")
    return (
        add_lagged_rows(offsets, keys, ["msg_offset"])
        .filter("previous.msg_offset + 1 < msg_offset")
        .selectExpr(
            *keys,
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous.msg_offset AS missing_messages",
        )
    )
