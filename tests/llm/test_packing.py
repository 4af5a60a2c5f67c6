"""Test that sequence packing is lossless and respects all limits. The instruction examples are synthetic."""

import os
import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellmeter.llm import queries
from cellmeter.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack,
    pack_documents,
    pack_instructions,
)
from cellmeter.llm.stages import load_word_vocabulary
from cellmeter.llm.tokens import Vocabulary, tokenize_documents
from cellmeter.session import overriding
from tests.llm.corpus import (
    documents,
    sorted_rows,
    edge_case_documents,
    generate_text,
    stored,
)

EXAMPLE_SCHEMA = "doc_id bigint, ids binary, loss_mask binary"


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequences_within(limits, pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert num_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(getattr(piece, "loss_tokens", 0) for piece in sequence)
            <= limits.loss_tokens
        )
    return list(sequences.values())


def reassemble_pieces(pieces, column):
    bytes_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        bytes_by_doc[piece.doc_id] += piece[column]
    return bytes_by_doc


def test_dot_product_heuristic_pairs_complementary_examples(spark):
    rows = [
        (i, as_bytes(range(5)), bytes(5 - n_loss) + b"\1" * n_loss)
        for i, n_loss in enumerate([1, 1, 1, 5, 5, 5])
    ]
    limits = SequenceLimits(tokens=10, segments=4, loss_tokens=6)
    sequences = sequences_within(
        limits, pack(spark.createDataFrame(rows, EXAMPLE_SCHEMA), limits, 1).collect()
    )
    assert [[piece.loss_tokens for piece in sequence] for sequence in sequences] == [
        [5, 1]
    ] * 3


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(64, 5, 24),
        SequenceLimits(64, 50, 40, max_padding=0),
        SequenceLimits(1, 1, 1),
    ],
)
def test_packing_is_lossless_and_respects_limits(spark, limits):
    rng = random.Random(1)
    lengths = [rng.choice([1, 3, 20, 40, 64, 65, 200]) for _ in range(150)]
    rows = [
        (i, rng.randbytes(4 * n), bytes(rng.choices([0, 1], k=n)))
        for i, n in enumerate(lengths)
    ]
    examples_df = spark.createDataFrame(
        [*rows, (-1, None, None), (-2, b"", b"")], EXAMPLE_SCHEMA
    )
    pieces = pack(examples_df, limits, 2).collect()
    sequences_within(limits, pieces)
    assert reassemble_pieces(pieces, "ids") == {row[0]: row[1] for row in rows}
    assert reassemble_pieces(pieces, "loss_mask") == {row[0]: row[2] for row in rows}
    assert all(piece.loss_tokens == sum(piece.loss_mask) for piece in pieces)
    if limits.max_padding is None:
        ids_within_limits = {
            i
            for i, _, mask in rows
            if len(mask) <= limits.tokens and sum(mask) <= limits.loss_tokens
        }
        assert not any(
            piece.start and piece.doc_id in ids_within_limits for piece in pieces
        )
    assert sorted_rows(
        pack(examples_df.repartition(3), limits, 2).collect()
    ) == sorted_rows(pieces)


def test_packing_is_near_optimal_when_all_limits_are_tight(spark):
    rng = np.random.default_rng(0)
    lengths = np.clip(rng.lognormal(5, 1, 2000), 2, 2000).astype(int)
    loss_tokens = np.maximum(1, (lengths * rng.random(2000)).astype(int))
    rows = [
        (i, bytes(4 * n), bytes(n - k) + b"\1" * k)
        for i, (n, k) in enumerate(zip(lengths, loss_tokens))
    ]
    limits = SequenceLimits(4096, 18, 2100)
    lower_bound = max(
        lengths.sum() / limits.tokens,
        len(rows) / limits.segments,
        loss_tokens.sum() / limits.loss_tokens,
    )
    pieces = pack(spark.createDataFrame(rows, EXAMPLE_SCHEMA), limits, 1).collect()
    assert len(sequences_within(limits, pieces)) <= 1.03 * lower_bound


def test_splits_documents_just_over_half_sequence_length_to_limit_padding(spark):
    examples_df = spark.createDataFrame(
        [(i, as_bytes(range(51)), None) for i in range(100)], EXAMPLE_SCHEMA
    )
    limits = SequenceLimits(100, 8, 100, max_padding=2)
    assert len(sequences_within(limits, pack(examples_df, limits, 1).collect())) <= 52


def test_edge_case_documents_match_full_text_tokenization(spark):
    edge_case_text = (
        "it's I'LL 'd x<|endoftext|>y é ́a J̌ ΟΔΟΣ Σ \x1c\x85  12,3 " + "z" * 3000
    )
    rows = [*edge_case_documents(), (1, edge_case_text), (2, generate_text(2, 20_000))]
    pieces = pack_documents(
        documents(spark, rows), load_word_vocabulary(), SequenceLimits()
    ).collect()
    sequences_within(SequenceLimits(), pieces)
    encode = make_encoder(load_word_vocabulary())
    tokenized_docs = [(doc_id, [*encode(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), as_bytes(ids[start : start + 4096]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    ]
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_word_cache_returns_same_token_ids_across_batches(spark):
    rows = [(i, generate_text(i, 300) + " a~b ~" * (i == 7)) for i in range(20)]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = tokenize_documents(
            documents(spark, rows).coalesce(1), load_word_vocabulary()
        ).collect()
    encode = make_encoder(load_word_vocabulary())
    assert [row.ids for row in actual] == [
        as_bytes([*encode(text), 2]) for _, text in rows
    ]


def test_assembled_loss_mask_covers_only_responses(spark):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    rows = [(1, "Name a  colour.\n", " Blue"), (2, None, None)]
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, prompt string, response string"
    )
    limits = SequenceLimits(16, 4, 8)
    (sequence,) = assemble_sequences(
        pack_instructions(examples_df, vocabulary, limits), limits, pad_id=7
    ).collect()
    prompt_ids, response_ids = map(make_encoder(vocabulary), rows[0][1:])
    ids = [*prompt_ids, *response_ids, 50256, 50256]
    assert sequence.ids == as_bytes(ids + [7] * (16 - len(ids)))
    assert sequence.loss_mask == (
        bytes(len(prompt_ids)) + b"\1" * (len(response_ids) + 2)
    ).ljust(16, b"\0")
    assert sequence.segment_lengths == [len(ids) - 1, 1]


def test_query_covers_all_tokens_with_low_padding(spark, tiny_dir):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    encode = make_encoder(load_word_vocabulary())
    ids_by_doc = {
        doc_id: [*encode(text), 2]
        for doc_id, text in stored(tiny_dir, "documents", "doc_id", "text")
    }
    token_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            as_bytes(ids_by_doc[piece.doc_id][piece.start : token_counts[piece.doc_id]])
        )
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        len(sequences_within(SequenceLimits(), pieces))
        <= sum(token_counts.values()) / 4080 + 1
    )
