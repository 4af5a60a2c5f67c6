"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: ASCII letters are lowercased, and words are
runs of letters, digits and non-ASCII characters. Each sliding window (word n-gram) of an item becomes
a pattern in the automaton, which scans each document once without a shuffle.
"""

from collections.abc import Iterable
from functools import partial

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.texts import WORD_BYTES, batched_udf, chunks, merge_spans, utf8
from cellmeter.sources.workspace import checkpoint

WINDOW_WORDS = 10

AUTOMATON_BYTES = 4_000_000
"""Target bytes of window data per automaton. A Python worker needs about 50 times as much memory."""

_WORD_PATTERN = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FINDING_SCHEMA = """struct<
    n_words bigint,
    item_ids array<string>,
    spans array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>
>"""


def build_item_windows(
    items: DataFrame,
    text_cols: Iterable[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Build distinct ``item_id, window`` n-gram rows from ``text_cols``, such as a question and an answer.

    Text shorter than ``window_words`` yields a single window. Null text or text with no words yields none.
    """
    lowercased = F.translate("field", _UPPER, _UPPER.lower())
    return (
        items.select(
            F.col("item_id").cast("string"),
            F.explode(F.array(*text_cols)).alias("field"),
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN)).alias("words"),
        )
        .filter("size(words) > 0")
        .withColumn(
            "first",
            F.expr(
                f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1)))"
            ),
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {window_words}), ' ') AS window"
        )
        .distinct()
    )


def find_contamination(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``item_ids`` and ``spans`` for each ``doc_id, text`` row.

    ``windows`` comes from ``build_item_windows``. ``item_ids`` lists the matched items in lexicographic
    order; an item with a null id still contributes to ``spans``. Each span is a maximal run of matched
    words, covering words ``[first_word, end_word)`` and code points ``[start, end)`` of the original
    text. Null text has no words, duplicate rows are scanned separately, and other columns are ignored.

    Windows exceeding ``automaton_bytes`` in total are sharded across automata, with one scan per shard.
    """
    return _scan_documents(
        docs.select("doc_id", "text"), windows, automaton_bytes
    ).select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _scan_documents(docs, windows, automaton_bytes)
        .filter("size(found.spans) = 0")
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int
) -> DataFrame:
    windows = checkpoint(windows)
    (total_bytes,) = windows.selectExpr(
        "nvl(sum(octet_length(concat_ws(' ', window, item_id))), 0)"
    ).first()
    num_shards = total_bytes // automaton_bytes + 1
    result_df = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast(_FINDING_SCHEMA).alias("found")
    )
    for shard in range(num_shards):
        shard_windows = windows.filter(
            F.pmod(F.xxhash64("item_id", "window"), num_shards) == shard
        )
        result_df = (checkpoint(result_df) if shard else result_df).withColumn(
            "found", _accumulate_matches(shard_windows)
        )
    return result_df


def _accumulate_matches(windows: DataFrame) -> Column:
    # The automaton reads bytes as Latin-1 characters. Pad patterns with spaces to match whole words only.
    automaton = ahocorasick.Automaton()
    for window, item_ids in (
        windows.groupBy("window").agg(F.collect_list("item_id")).collect()
    ):
        automaton.add_word(
            f" {window} ".encode().decode("latin-1"), (window.count(" ") + 1, item_ids)
        )
    automaton.make_automaton()
    broadcast_automaton = windows.sparkSession.sparkContext.broadcast(automaton)
    return batched_udf(partial(_scan, broadcast_automaton), _FINDING_SCHEMA)(
        utf8("row.text"), F.col("found")
    )


def _scan(automaton: Broadcast, text: bytes, earlier: dict | None) -> tuple:
    """Scan ``text`` with the automaton and merge its matches with ``earlier`` results from previous shards."""
    delimited_text = text.translate(WORD_BYTES)
    normalised_chunks = filter(
        None, (b" ".join(chunk.split()) for chunk in chunks(delimited_text))
    )
    normalised = b" ".join([b"", *normalised_chunks, b""]).decode("latin-1")
    item_ids = set(earlier["item_ids"]) if earlier else set()
    word_spans = (
        [(span["first_word"], span["end_word"]) for span in earlier["spans"]]
        if earlier
        else []
    )

    prev_position, end_word = 0, 0
    for position, (num_words, matched_ids) in (
        automaton.value.iter(normalised) if len(automaton.value) else ()
    ):
        end_word += normalised.count(" ", prev_position, position)
        prev_position = position
        first_word = end_word - num_words
        if word_spans and first_word <= word_spans[-1][1] <= end_word:
            first_word = min(first_word, word_spans.pop()[0])
        word_spans.append((first_word, end_word))
        item_ids.update(matched_ids)
    return (
        normalised.count(" ") - 1,
        sorted(item_ids),
        _merge_and_locate_spans(delimited_text, word_spans) if word_spans else [],
    )


def _merge_and_locate_spans(
    delimited_text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge word spans and add their start and end code point offsets in the original text."""
    first_words, end_words = merge_spans(*np.array(word_spans).T)
    text = np.frombuffer(delimited_text, np.uint8)
    word_boundaries = np.flatnonzero(
        np.diff(text != ord(" "), prepend=False, append=False)
    )
    byte_offsets = np.stack(
        [word_boundaries[2 * first_words], word_boundaries[2 * end_words - 1]]
    )
    continuation_bytes = np.flatnonzero(text >> 6 == 0b10)
    starts, ends = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    return list(
        map(tuple, np.column_stack([first_words, end_words, starts, ends]).tolist())
    )
