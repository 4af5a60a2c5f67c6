"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, segments and tokens that contribute to the loss. It is
filled greedily with the example that fits and whose demand vector has the largest dot product with the
remaining capacity. Examples are hash-partitioned into pools that are packed independently, which also
shuffles the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from math import ceil
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter.llm.tokens import (
    ID_BYTES,
    Vocabulary,
    tokenize_documents,
    tokenize_instructions,
)
from cellmeter.session import get_shuffle_partitions
from cellmeter.sources.workspace import ship_library

EXAMPLES_PER_POOL = 2_000

_MAX_BUFFERED_PIECES = 4_000
_MAX_BUFFERED_TOKENS = 6_000_000
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "loss_tokens", "doc_tokens")
    ]
    + [("ids", pa.binary()), ("loss_mask", pa.binary())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    An example is split only if it exceeds these limits on its own. If ``max_padding`` is set, a gap of
    more tokens than that is also filled with a prefix of an example when no whole example fits.
    """

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes | None

    def part(self, start: int, end: int) -> "_Piece":
        mask = self.loss_mask and self.loss_mask[start:end]
        loss_tokens = end - start - (mask.count(0) if mask else 0)
        ids = self.ids[ID_BYTES * start : ID_BYTES * end]
        return _Piece(
            self.doc_id,
            self.start + start,
            end - start,
            loss_tokens,
            self.doc_tokens,
            ids,
            mask,
        )

    def longest_part(
        self, start: int, max_tokens: int, max_loss_tokens: int
    ) -> "_Piece":
        """Return the longest slice beginning at ``start`` that stays within both limits."""
        if self.loss_mask:
            cumulative_loss_tokens = np.cumsum(
                np.frombuffer(self.loss_mask[start : start + max_tokens], np.uint8) != 0
            )
            return self.part(
                start,
                start
                + int(
                    np.searchsorted(cumulative_loss_tokens, max_loss_tokens, "right")
                ),
            )
        return self.part(
            start, min(start + max_tokens, start + max_loss_tokens, self.length)
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(max_padding=16),
) -> DataFrame:
    """Tokenize and ``pack`` rows of ``doc_id, text`` for pre-training. Null text yields only the end token."""
    return pack(
        tokenize_documents(docs, vocabulary),
        limits,
        docs.count() // EXAMPLES_PER_POOL + 1,
    )


def pack_instructions(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize and ``pack`` rows of ``doc_id, prompt, response``. Only the response contributes to the loss."""
    num_pools = examples.count() // EXAMPLES_PER_POOL + 1
    return pack(tokenize_instructions(examples, vocabulary), limits, num_pools)


def pack(examples: DataFrame, limits: SequenceLimits, num_pools: int) -> DataFrame:
    """Pack ``doc_id, ids, loss_mask`` examples into sequences, returning one row per piece.

    Each token belongs to exactly one piece. A piece has a ``doc_id``, a ``start`` and ``length`` within
    its example's ``doc_tokens``, its ``ids``, ``loss_mask`` and ``loss_tokens``, and its ``offset`` in
    sequence ``sequence_id``. Offsets are contiguous; sequence ids are not. A null mask means all tokens
    contribute to the loss, and an example without tokens yields no pieces. Duplicate rows and null
    document ids are packed normally. The result depends only on the input rows and ``num_pools``, so
    task retries are deterministic.
    """

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_rows = (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        )
        rows = ([value.as_py() for value in row] for row in arrow_rows)
        for pool, pool_rows in groupby(rows, itemgetter(0)):
            sequence_ids = count(pool << 32)
            for pieces in _batch_pieces(
                piece
                for _, *example in pool_rows
                for piece in _split_example(*example, limits)
            ):
                packed_rows = [
                    (*piece, sequence_id, offset)
                    for sequence, sequence_id in zip(
                        _fill_sequences(pieces, limits), sequence_ids, strict=False
                    )
                    for offset, piece in sequence
                ]
                yield pa.record_batch(
                    list(map(list, zip(*packed_rows, strict=True))), _PIECE_SCHEMA
                )

    spark = examples.sparkSession
    ship_library(spark)
    return (
        examples.selectExpr(
            "bigint(doc_id) AS doc_id", "nvl(ids, X'') AS ids", "loss_mask"
        )
        .withColumn("draw", F.xxhash64("doc_id", "ids", "loss_mask"))
        .withColumn("pool", F.pmod("draw", num_pools))
        .repartitionById(
            min(num_pools, get_shuffle_partitions(spark)), F.col("pool").cast("int")
        )
        .sortWithinPartitions("pool", "draw")
        .select("pool", "doc_id", "ids", "loss_mask")
        .mapInArrow(pack_pools, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return the padded ``ids`` and ``loss_mask`` and the ordered ``segment_lengths`` per ``sequence_id``."""
    mask_expr = "nvl(loss_mask, rpad(X'', int(length), X'01')) AS loss_mask"
    sorted_pieces = F.sort_array(
        F.collect_list(F.expr(f"struct(offset, length, ids, {mask_expr})"))
    )
    concat_field = "aggregate(pieces.{}, X'', (all, next) -> concat(all, next))".format
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            f"rpad({concat_field('ids')}, {ID_BYTES * limits.tokens}, X'{pad_hex}') AS ids",
            f"rpad({concat_field('loss_mask')}, {limits.tokens}, X'00') AS loss_mask",
            "pieces.length AS segment_lengths",
        )
    )


def _split_example(
    doc_id: int | None, ids: bytes, loss_mask: bytes | None, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    length = len(ids) // ID_BYTES
    if loss_mask is not None and len(loss_mask) != length:
        raise ValueError(
            f"example {doc_id} has {length} ids but a loss mask for {len(loss_mask)}"
        )
    example = _Piece(doc_id, 0, length, length, length, ids, loss_mask)
    start = 0
    while start < length:
        piece = example.longest_part(start, limits.tokens, limits.loss_tokens)
        start += piece.length
        yield piece


def _batch_pieces(pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
    """Batch pieces to bound memory use and the cost of each greedy step, regardless of pool size."""
    batch, num_tokens = [], 0
    for piece in pieces:
        batch.append(piece)
        num_tokens += piece.length
        if len(batch) >= _MAX_BUFFERED_PIECES or num_tokens >= _MAX_BUFFERED_TOKENS:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch


def _fill_sequences(
    pieces: list[_Piece], limits: SequenceLimits
) -> Iterator[list[tuple[int, _Piece]]]:
    """Fill sequences one at a time, yielding each as a list of ``(offset, piece)`` pairs.

    Every piece uses one segment, so the dot product alone would defer short pieces to the end, where they
    hit the segment limit. Each sequence therefore reserves capacity for those that later ones cannot hold.
    """
    pieces = sorted(pieces, key=attrgetter("length"))
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pieces], float
    ).T.copy()
    is_pending = np.ones(len(pieces), bool)
    while is_pending.any():
        remaining, sequence = capacity.copy(), []
        later_sequences = ceil((demands @ is_pending / capacity).max()) - 1
        while remaining[1] and is_pending.any():
            tokens_left, _, loss_tokens_left = map(int, remaining)
            fits = (
                is_pending
                & (demands[0] <= tokens_left)
                & (demands[2] <= loss_tokens_left)
            )
            if (
                num_reserved := np.count_nonzero(is_pending)
                - later_sequences * limits.segments
                - 1
            ) > 0:
                reserved = np.flatnonzero(is_pending)[:num_reserved]
                fits_with_reserved = (
                    demands <= (remaining - demands[:, reserved].sum(axis=1))[:, None]
                ).all(axis=0)
                fits_with_reserved[reserved] = True
                fits = (
                    fits & fits_with_reserved
                    if (fits & fits_with_reserved).any()
                    else fits
                )
            scores = (remaining / capacity**2) @ demands
            if fits.any():
                best = np.argmax(scores * fits)
                piece, is_pending[best] = pieces[best], False
            elif (
                limits.max_padding is not None
                and tokens_left > limits.max_padding
                and loss_tokens_left
            ):
                best = np.argmax(scores * is_pending)
                piece = pieces[best].longest_part(0, tokens_left, loss_tokens_left)
                pieces[best] = pieces[best].part(piece.length, pieces[best].length)
                demands[:, best] -= piece.length, 0, piece.loss_tokens
            else:
                break
            sequence.append((limits.tokens - tokens_left, piece))
            remaining -= piece.length, 1, piece.loss_tokens
        yield sequence
