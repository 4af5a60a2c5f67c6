"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of ``length`` bytes. Sharding by document would require comparing every pair
of shards, so text is partitioned by content instead:

1. A window's *anchor* (minimizer) is its minimum n-gram hash, so equal windows share an anchor. A
   *segment* is a run of consecutive windows with the same anchor. If an anchor occurs only once in the
   corpus, its windows are unique.
2. The remaining segments are sorted by anchor and split into shards. Within each shard, a suffix array
   and its longest common prefix (LCP) array identify duplicate windows.
3. A skewed anchor, whose text exceeds one shard, is salted across several. Those shards emit sorted runs
   of the 128-bit digests of its distinct windows, which are range-partitioned and merged by binary search.

Every window is covered, and both compute and shuffle volume scale linearly with the size of the text.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from cellmeter.llm.suffix_arrays import MAX_BYTES, build_lcp_array, build_suffix_array
from cellmeter.llm.texts import batched_udf, merge_spans, row_key, utf8
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import skewed_join
from cellmeter.sources.workspace import checkpoint

_WINDOWS_PER_BLOCK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte range ``[start, end)`` of the document keyed by ``id, hash``.
_SPAN_DTYPE = np.dtype(
    [("digest", "S16"), ("id", "i8"), ("hash", "i8"), ("start", "i4"), ("end", "i4")]
)
# A window already reported as a duplicate keeps its digest for cross-shard matching, but not its location.
_REPORTED = np.zeros((), _SPAN_DTYPE)
_RUN_SCHEMA = pa.schema([("range_no", pa.int64()), ("spans", pa.binary())])


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``length`` is the minimum duplicate length. The other fields limit task size and do not affect results."""

    length: int = 400
    shard_bytes: int = 1 << 18
    windows_per_range: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.length <= MAX_BYTES - _WINDOWS_PER_BLOCK
            or not 0 < self.shard_bytes <= MAX_BYTES
        ):
            raise ValueError(
                f"length and shard_bytes must be positive and fit {MAX_BYTES} bytes"
            )


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each ``doc_id, text`` row.

    A UTF-8 byte is removed if any window covering it also occurs elsewhere, in the same document or
    another, so every copy of a duplicate is removed. Spans are maximal byte ranges ``[start, end)``.
    ``kept`` is binary; ``text`` is its string form, with U+FFFD replacing partially removed characters.
    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate rows
    match each other. Other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), "doc_id", utf8("text").alias("bytes"))
    split_by_anchor_udf = batched_udf(
        partial(_split_by_anchor, length=settings.length),
        "array<struct<anchor bigint, occurrences int, start int, size int>>",
    )
    segments_by_doc = checkpoint(
        texts.select("key", split_by_anchor_udf("bytes").alias("stretches"))
    )
    segments = segments_by_doc.selectExpr("key", "inline(stretches)")
    anchors = checkpoint(
        aggregate(
            segments, ["anchor"], occurrences="sum(occurrences)", total="sum(size)"
        )
        .where("occurrences > 1")
        .selectExpr(
            "anchor", "total", f"int(ceil(total / {settings.shard_bytes})) AS shards"
        )
    )
    candidates_by_doc = aggregate(
        skewed_join(segments, anchors, ["anchor"]),
        ["key"],
        wanted="collect_set(struct(anchor, shards, start, size))",
    )
    (skewed_bytes,) = (
        anchors.where("shards > 1").selectExpr("nvl(sum(total), 0)").first()
    )
    num_ranges = skewed_bytes // settings.windows_per_range + 1

    # Both joins use the same columns of ``texts``, so Spark shuffles it only once.
    salted_segments = (
        texts.join(candidates_by_doc, "key", "left")
        .selectExpr("*", "inline(wanted)")
        .selectExpr(
            "anchor",
            "pmod(hash(doc_id, key, start), shards) AS salt",
            "shards > 1 AS is_spread",
            "key.*",
            "start",
            "substring(bytes, start + 1, size) AS bytes",
        )
    )
    duplicates = (
        salted_segments.repartition("anchor", "salt")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, settings=settings, ranges=num_ranges),
            from_arrow_schema(_RUN_SCHEMA),
        )
        .groupBy("range_no")
        .applyInArrow(
            _merge_runs, "id bigint NOT NULL, hash bigint NOT NULL, start int, end int"
        )
    )
    spans = aggregate(
        duplicates,
        [F.struct("id", "hash").alias("key")],
        spans="collect_set(array(start, end))",
    )
    remove_spans_udf = batched_udf(
        _remove_spans,
        "struct<removed array<struct<start bigint, end bigint>>, kept binary>",
    )
    return (
        texts.join(spans, "key", "left")
        .withColumn(
            "cut",
            remove_spans_udf(F.expr("IF(spans IS NULL, X'', bytes)"), F.col("spans")),
        )
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "cut.removed",
            "IF(spans IS NULL, bytes, cut.kept) AS kept",
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _split_by_anchor(text: bytes, length: int) -> list[tuple[int, ...]]:
    """Return the anchor, anchor occurrence count, start offset and byte size of each segment of a text."""
    ngram_size = 1 << max(length.bit_length() - 3, 0)
    ngrams_per_window = length - ngram_size + 1
    segments = []
    for block_start in range(0, len(text) - length + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_ngrams(
            text[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1],
            ngram_size,
        )
        min_hashes, covered = hashes, 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        boundaries = np.flatnonzero(
            np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
        )
        starts = boundaries[:-1]
        anchors = min_hashes[boundaries[:-1]]
        # Each n-gram in a segment either ends one of its windows or appears earlier in the first window.
        leading_matches = (
            sliding_window_view(hashes, ngrams_per_window)[starts, :-1]
            == anchors[:, None]
        )
        occurrences = leading_matches.sum(axis=1) + np.add.reduceat(
            hashes[-len(min_hashes) :] == min_hashes, starts
        )
        columns = (
            anchors,
            occurrences,
            block_start + starts,
            boundaries[1:] - starts + length - 1,
        )
        segments += zip(*(column.tolist() for column in columns), strict=True)
    return segments


def _hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes (a power of two). Collisions only affect performance."""
    width = min(ngram_size, 8)
    hashes = (
        np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=1)
        * _HASH_MULTIPLIER
    )
    while width < ngram_size:
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
        ) * _HASH_MULTIPLIER
        width *= 2
    return hashes.view(np.int64)


def _search_shards(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig, ranges: int
) -> Iterator[pa.RecordBatch]:
    """For each shard in a partition, yield its duplicate spans and one sorted run per digest range."""
    for shard in _split_into_shards(batches, settings.shard_bytes):
        duplicates, distinct = _search_shard(shard, settings.length)
        distinct = distinct[np.argsort(distinct["digest"])]
        span_range_ids = (
            distinct["digest"].astype("S4").view(">u4").astype(np.uint64) * ranges >> 32
        )
        range_ids = np.unique(span_range_ids)
        runs = (
            distinct[a:b].tobytes()
            for a, b in pairwise([*np.searchsorted(span_range_ids, range_ids), None])
        )
        # Emit confirmed duplicates alongside the runs, under a negative, shard-specific range id.
        passthrough_id = -1 - (
            int.from_bytes(xxh3_128_digest(duplicates.tobytes())) >> 66
        )
        yield pa.record_batch(
            [[passthrough_id, *range_ids.tolist()], [duplicates.tobytes(), *runs]],
            _RUN_SCHEMA,
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split segments sorted by anchor into shards, at anchor boundaries unless one anchor fills a shard."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        anchors = rows["anchor"].to_numpy()
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(rows["bytes"]).to_numpy())]
        )
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + shard_bytes, "right") - 1
        ) < len(rows):
            anchor_boundary = np.searchsorted(anchors, anchors[end])
            end = anchor_boundary if anchor_boundary > start else max(end, start + 1)
            yield rows[start:end]
            start = end
        pending_batches = rows[start:].to_batches() if start < len(rows) else []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _search_shard(shard: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's duplicate spans, and one span per distinct window that may occur in other shards."""
    text = b"".join(shard["bytes"].to_pylist())
    sizes = pc.binary_length(shard["bytes"]).to_numpy()
    ends = np.cumsum(sizes)

    def build_spans(first_windows: np.ndarray, last_windows: np.ndarray) -> np.ndarray:
        segment_idx = np.searchsorted(ends, first_windows, "right")
        spans = np.zeros(len(first_windows), _SPAN_DTYPE)
        spans["id"], spans["hash"] = (
            shard["id"].to_numpy()[segment_idx],
            shard["hash"].to_numpy()[segment_idx],
        )
        spans["start"] = (
            first_windows + (shard["start"].to_numpy() - ends + sizes)[segment_idx]
        )
        spans["end"] = spans["start"] + last_windows - first_windows + length
        return spans

    suffix_array = build_suffix_array(text, length)
    group_ids = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length, dtype=np.int32
    )
    is_window = (np.repeat(ends - length, sizes) >= np.arange(len(text)))[suffix_array]
    windows = suffix_array[is_window]
    group_ids = group_ids[is_window]
    is_group_start = np.concatenate([[True], group_ids[1:] != group_ids[:-1], [True]])

    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[windows] = ~(is_group_start[:-1] & is_group_start[1:])
    continues = np.concatenate([[False], is_duplicate[1:] & is_duplicate[:-1], [False]])
    continues[ends] = False
    duplicates = build_spans(
        np.flatnonzero(is_duplicate & ~continues[:-1]),
        np.flatnonzero(is_duplicate & ~continues[1:]),
    )

    distinct_starts = windows[is_group_start[:-1]]
    distinct_starts = np.sort(
        distinct_starts[
            np.repeat(shard["is_spread"].to_numpy(), sizes)[distinct_starts]
        ]
    )
    distinct = build_spans(distinct_starts, distinct_starts)
    distinct[is_duplicate[distinct_starts]] = _REPORTED
    distinct["digest"] = [
        xxh3_128_digest(text[start : start + length])
        for start in distinct_starts.tolist()
    ]
    return duplicates, distinct


def _merge_runs(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """Return spans whose digest occurs in multiple sorted runs of a range. Confirmed duplicates pass through."""
    runs = deque(
        np.frombuffer(run.as_buffer(), _SPAN_DTYPE).copy() for run in rows["spans"]
    )
    duplicates = [np.zeros(0, _SPAN_DTYPE)]
    if key[0].as_py() < 0:
        duplicates, runs = list(runs), ()
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        positions = np.searchsorted(left["digest"], right["digest"])
        in_both = left["digest"].take(positions, mode="clip") == right["digest"]
        matches = np.concatenate([left[positions[in_both]], right[in_both]])
        duplicates.append(matches[matches["end"] > 0])
        left["end"][positions[in_both]] = 0
        runs.append(np.insert(left, positions[~in_both], right[~in_both]))
    spans = np.concatenate(duplicates)
    return pa.table({name: spans[name] for name in ("id", "hash", "start", "end")})


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    if not spans:
        return [], text
    starts, ends = (offsets.tolist() for offsets in merge_spans(*np.array(spans).T))
    remaining_text = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, None], strict=True)
    )
    return list(zip(starts, ends, strict=True)), remaining_text
