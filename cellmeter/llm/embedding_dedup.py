"""Detect near-duplicate embeddings with an inverted pivot index and exact cosine verification.

Identical vectors are indexed once. Each posting list is searched in bounded tiles that return a link
count and one spanning edge per vector, so the pairs in a large cluster are never stored or shuffled.
"""

from collections.abc import Mapping
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.grouping import (
    salted_join,
    group_into_tiles,
    with_group_representative,
)
from cellmeter.llm.pivot_index import PivotIndex
from cellmeter.operators.graph import union_find
from cellmeter.operators.keyed import aggregate
from cellmeter.sources.workspace import checkpoint, ship_library

_BLOCK_SIZE = 512
_IS_VALID_VECTOR_SQL = "forall(vector, x -> nvl(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    part_size: int = 4_000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding`` row.

    Rows are linked only if their double-precision cosine similarity is at least ``min_cosine``. The index
    is calibrated to achieve ``recall`` for pairs exactly at that threshold; a recall of 1 compares all
    pairs. ``n_links`` counts the other rows linked directly. Each connected component is identified by
    its smallest ``vec_id``, and rows with that id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Rows with a duplicate or null id are treated as separate vectors, and
    a row with a null id is never kept. Other columns are ignored. ``part_size`` bounds the vectors per task.
    """
    ship_library(embeddings.sparkSession)
    vectors = embeddings.selectExpr("vec_id", "embedding AS vector")
    distinct_vectors = checkpoint(
        aggregate(
            vectors.filter(_IS_VALID_VECTOR_SQL),
            ["vector"],
            copies="count(*)",
            first="min(vec_id)",
        ).withColumn("node", F.monotonically_increasing_id())
    )
    indexes = {
        dimension: PivotIndex.calibrated(dimension, num_vectors, min_cosine, recall)
        for dimension, num_vectors in distinct_vectors.groupBy(F.size("vector"))
        .count()
        .collect()
    }

    def search(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        dimension, *tile_key = (scalar.as_py() for scalar in key)
        return _search_tile(indexes[dimension], min_cosine, *tile_key, tile)

    matches = checkpoint(
        group_into_tiles(
            _build_postings(distinct_vectors, indexes),
            ["dimension", "pivot"],
            part_size,
        ).applyInArrow(search, "node bigint, links bigint, root bigint")
    )
    link_counts = distinct_vectors.join(
        aggregate(matches, ["node"], links="sum(links)"), "node", "left"
    )
    components = with_group_representative(
        link_counts, matches.selectExpr("node AS src", "root AS dst")
    )
    return (
        salted_join(vectors, components, "vector", "left")
        .selectExpr(
            "vec_id",
            "nvl(links, 0) + nvl(copies - 1, 0) AS n_links",
            "bigint(nvl(group_first, vec_id)) AS component_id",
        )
        .withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
    )


def _build_postings(vectors: DataFrame, indexes: Mapping[int, PivotIndex]) -> DataFrame:
    """Build one posting per vector and ``pivot`` it is indexed under, including its ``nearest`` pivots."""

    @F.arrow_udf("struct<nearest array<int>, posted int>")
    def find_nearest_pivots(batch: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(batch).to_numpy()
        signatures = [None] * len(batch)
        for dimension in np.unique(dimensions):
            index = indexes[dimension]
            row_indices = np.flatnonzero(dimensions == dimension)
            for row_idx, nearest_pivots in zip(
                row_indices,
                index.describe(_rescale_vectors(batch.take(row_indices))),
                strict=True,
            ):
                signatures[row_idx] = nearest_pivots, index.posted
        return pa.array(
            signatures,
            pa.struct({"nearest": pa.list_(pa.int32()), "posted": pa.int32()}),
        )

    signatures_df = checkpoint(
        vectors.select(
            "node", "copies", "vector", find_nearest_pivots("vector").alias("found")
        )
    )
    return signatures_df.selectExpr(
        "node",
        "copies",
        "vector",
        "found.nearest",
        "size(vector) AS dimension",
        "explode(slice(found.nearest, 1, found.posted)) AS `pivot`",
    )


def _search_tile(
    index: PivotIndex,
    min_cosine: float,
    pivot: int,
    low_part: int,
    high_part: int,
    tile: pa.Table,
) -> pa.Table:
    """Return each linked node in a tile with its link count (including duplicate rows) and union-find root."""
    nodes, row_counts, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    vectors = _rescale_vectors(tile["vector"])
    nearest_pivots = _to_matrix(tile["nearest"])
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    def split_into_blocks(part: int) -> list[np.ndarray]:
        indices = np.flatnonzero(parts == part)
        return [
            indices[start : start + _BLOCK_SIZE]
            for start in range(0, len(indices), _BLOCK_SIZE)
        ]

    for left_block, right_block in product(
        split_into_blocks(low_part), split_into_blocks(high_part)
    ):
        if low_part == high_part and left_block[0] > right_block[0]:
            continue
        is_candidate = index.candidates(
            nearest_pivots[left_block], nearest_pivots[right_block], pivot
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1)
            if left_block[0] == right_block[0]
            else is_candidate
        )
        left_idx = left_block[rows]
        right_idx = right_block[columns]
        if len(rows) > 8 * _BLOCK_SIZE:
            dot_products = (vectors[left_block] @ vectors[right_block].T)[rows, columns]
        else:
            dot_products = np.vecdot(vectors[left_idx], vectors[right_idx])
        is_similar = dot_products / (norms[left_idx] * norms[right_idx]) >= min_cosine
        left_idx = left_idx[is_similar]
        right_idx = right_idx[is_similar]
        np.add.at(link_counts, left_idx, row_counts[right_idx])
        np.add.at(link_counts, right_idx, row_counts[left_idx])
        roots = union_find(roots, left_idx, right_idx)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    vectors = _to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
