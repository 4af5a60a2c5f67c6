"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a trie self-join.

When split into b bit blocks, fingerprints within Hamming distance k match in at least b - k blocks
(Manku, Jain and Das Sarma, 2007). Each such combination of blocks forms the prefix of a binary trie,
whose subtrees are distributed across tasks. Larger corpora use more blocks to keep the subtrees small.
Fingerprints are deduplicated first, and tasks return spanning trees rather than all matching pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cellmeter.llm.grouping import (
    salted_join,
    group_into_tiles,
    with_group_representative,
)
from cellmeter.llm.hamming_trie import HammingTrie
from cellmeter.llm.texts import batched_udf, chunks, row_key, utf8
from cellmeter.operators.keyed import aggregate
from cellmeter.sources.workspace import checkpoint

_CELLS_PER_PART = 8
_MAX_TRIES = 200


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    ``part_size`` limits the fingerprints per task, and ``subtree_size`` is the average number of
    unrelated fingerprints allowed per subtree. Neither affects the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    part_size: int = 400_000
    subtree_size: float = 100

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 63"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

        Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle is
        treated as a single shingle, and text with no words returns zero.
        """
        bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
        for chunk in chunks(text):
            words = (
                words[max(0, len(words) - self.shingle_words + 1) :]
                + chunk.lower().split()
            )
            shingles = zip(
                *(words[offset:] for offset in range(self.shingle_words)), strict=False
            )
            hashes = b"".join(
                map(xxh64_digest, map(b" ".join, shingles), repeat(self.seed))
            )
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
            n_shingles += len(bits)
        if words and not n_shingles:
            return int.from_bytes(
                xxh64_digest(b" ".join(words), self.seed), signed=True
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``doc_id, text`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected. A component's id is its smallest
    ``doc_id``, or null if all its ids are null. Null texts are treated as empty, so they match each other.
    Rows with duplicate or null ids count as separate documents. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    return salted_join(
        fingerprints, _group_fingerprints(fingerprints, settings), "node"
    ).selectExpr("doc_id", "node AS fingerprint", "group_first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` (nulls last) is kept, and identical rows are deduplicated.
    """
    representatives = _group_fingerprints(
        _compute_fingerprints(docs, settings), settings
    ).filter("first = group_first")
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter("copy = 1")
        .join(representatives.select("first.key"), "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``src, dst`` edges spanning each near-duplicate component of the distinct ``node`` fingerprints."""
    n_fingerprints = fingerprints.count()
    layouts = _trie_layouts(n_fingerprints, settings)

    def find_spanning_edges(
        group_key: tuple[pa.Scalar, ...], tile: pa.Table
    ) -> pa.Table:
        prefix_blocks, suffix_blocks = layouts[group_key[0].as_py()]
        nodes = tile["node"].to_numpy()
        trie_keys = np.zeros(len(tile), np.uint64)
        for bits in (*prefix_blocks, *suffix_blocks):
            trie_keys = (
                trie_keys << len(bits)
                | (nodes.view(np.uint64) & _bit_mask(bits)) >> bits.start
            )
        order = np.argsort(trie_keys)
        nodes = nodes[order]
        roots = nodes[
            HammingTrie(trie_keys[order]).groups(
                settings.max_distance, sum(map(len, prefix_blocks))
            )
        ]
        return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)

    masks = (
        np.array([sum(map(_bit_mask, prefix)) for prefix, _ in layouts], np.uint64)
        .view(np.int64)
        .tolist()
    )
    cell_assignments = fingerprints.select(
        "node", F.posexplode(F.lit(masks)).alias("trie", "mask")
    ).selectExpr(
        "node",
        "trie",
        f"pmod(xxhash64(node & mask), {_CELLS_PER_PART * n_fingerprints // settings.part_size + 1}) AS cell",
    )
    return group_into_tiles(
        cell_assignments, ["trie", "cell"], settings.part_size
    ).applyInArrow(find_spanning_edges, "src bigint, dst bigint")


def _trie_layouts(
    n_fingerprints: int, settings: SimHashConfig
) -> list[tuple[Sequence[range], Sequence[range]]]:
    """Return each trie's prefix bit blocks, which must match exactly, and its remaining blocks."""
    distance, n_matching = settings.max_distance, 1
    while (
        n_fingerprints
        > settings.subtree_size * 2 ** (64 * n_matching / (distance + n_matching))
        and 1 < comb(distance + n_matching + 1, distance) <= _MAX_TRIES
        and distance + n_matching < 64
    ):
        n_matching += 1
    boundaries = (
        64 * block // (distance + n_matching)
        for block in range(distance + n_matching + 1)
    )
    blocks = [range(start, end) for start, end in pairwise(boundaries)]
    return [
        (prefix, [bits for bits in blocks if bits not in prefix])
        for prefix in combinations(blocks, n_matching)
    ]


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


def _compute_fingerprints(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    fingerprint = batched_udf(settings.fingerprint, "bigint")(utf8("text"))
    return checkpoint(
        docs.select("doc_id", row_key().alias("key"), fingerprint.alias("node"))
    )


def _group_fingerprints(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row and its group representative, ``group_first``."""
    distinct_fingerprints = checkpoint(
        aggregate(fingerprints, ["node"], first="min(struct(key, doc_id))")
    )
    return with_group_representative(
        distinct_fingerprints, link_fingerprints(distinct_fingerprints, settings)
    )
