"""Index vectors by their nearest pivots (Chávez, Figueroa and Navarro, 2008; Tellez et al., 2011).

Pivots are seeded random directions rather than sampled vectors. The probability of finding a pair then
depends only on its angle, not on the rest of the table, and a large cluster of duplicates cannot span so
many pivots that its members stop sharing them. Each task can also generate the pivots locally.
"""

from dataclasses import dataclass, replace
from functools import lru_cache
from math import isqrt

import numpy as np

_MAX_POSTINGS_PER_VECTOR = 12
_SIGNATURE_PIVOTS = 24
_MAX_PIVOT_VALUES = 1 << 24
_SIMILARITIES_PER_STEP = 1 << 21
_TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class PivotIndex:
    """An inverted index that lists each vector under the first ``posted`` pivots of its signature.

    Two vectors in a posting list are candidates if their signatures share at least ``min_shared`` pivots.
    """

    dimension: int
    pivots: int
    posted: int = 1
    min_shared: int = 1

    @classmethod
    def calibrated(
        cls, dimension: int, num_vectors: int, min_cosine: float, recall: float
    ) -> "PivotIndex":
        """Return an index for ``num_vectors`` that reaches ``recall`` on trial pairs at exactly ``min_cosine``.

        Closer pairs have higher recall. The pivot count grows with the square root of the table size,
        which balances signature computation against posting list scans. A single pivot finds every pair.
        """
        pivots = (
            min(8 * isqrt(num_vectors), _MAX_PIVOT_VALUES // dimension)
            if dimension > 1
            else 1
        )
        allowed_misses = int(_TRIAL_PAIRS * (1 - recall) / 2)
        while pivots > 1 and recall < 1:
            index = cls(dimension, pivots)
            left, right = map(
                index.describe, _sample_pairs_at_cosine(min_cosine, dimension)
            )
            matches = left[:, :, None] == right[:, None, :]
            for num_postings in range(
                1, min(_MAX_POSTINGS_PER_VECTOR, isqrt(pivots)) + 1
            ):
                if (
                    np.count_nonzero(
                        ~matches[:, :num_postings, :num_postings].any(axis=(1, 2))
                    )
                    <= allowed_misses
                ):
                    min_shared = np.sort(matches.sum(axis=(1, 2)))[allowed_misses]
                    return replace(
                        index, posted=num_postings, min_shared=int(min_shared)
                    )
            pivots //= 2
        return cls(dimension, 1)

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature: the ids of its nearest pivots by cosine similarity, nearest first."""
        directions = _random_directions(self.dimension, self.pivots)
        signature_size = min(_SIGNATURE_PIVOTS, self.pivots)
        batch_size = _SIMILARITIES_PER_STEP // self.pivots + 1
        signatures = np.empty((len(vectors), signature_size), np.int32)
        for start in range(0, len(vectors), batch_size):
            distances = (
                -vectors[start : start + batch_size].astype(np.float32) @ directions.T
            )
            nearest = np.argpartition(distances, signature_size - 1)[:, :signature_size]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            signatures[start : start + batch_size] = np.take_along_axis(
                nearest, order, 1
            )
        return signatures

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the signature pairs to verify in the posting list of ``pivot``.

        A pair that appears in several posting lists is verified only in the one with the lowest pivot id.
        """
        unique_pivots, local_ids = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        left_ids, right_ids = np.split(local_ids, [len(left)])
        right_rows = np.arange(len(right))[:, None]
        in_signature, in_earlier_list = np.zeros(
            (2, len(unique_pivots), len(right)), np.uint8
        )
        in_signature[right_ids, right_rows] = 1
        in_earlier_list[right_ids[:, : self.posted], right_rows] = (
            right[:, : self.posted] < pivot
        )
        num_shared = sum(in_signature[pivots] for pivots in left_ids.T)
        earlier_matches = sum(
            in_earlier_list[pivots] for pivots in left_ids.T[: self.posted]
        )
        return (num_shared >= self.min_shared) & (earlier_matches == 0)


@lru_cache(maxsize=2)
def _random_directions(dimension: int, pivots: int) -> np.ndarray:
    return _normalize(
        np.random.default_rng(0).standard_normal((pivots, dimension), np.float32)
    )


def _sample_pairs_at_cosine(
    cosine: float, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = _normalize(
        np.random.default_rng(1).standard_normal(
            (2, _TRIAL_PAIRS, dimension), np.float32
        )
    )
    orthogonal = _normalize(orthogonal - base * np.vecdot(base, orthogonal)[:, None])
    return base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
