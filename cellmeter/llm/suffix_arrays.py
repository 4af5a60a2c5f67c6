"""Vectorized NumPy construction of suffix and longest common prefix (LCP) arrays for one text shard."""

import numpy as np

_INDEX_BITS = 21

MAX_BYTES = 2**_INDEX_BITS - 1
"""Maximum shard size, since two ranks and a position must fit in one 64-bit sort key."""

_INITIAL_PREFIX_BYTES = 4


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling as in Larsson and Sadakane (2007), where a suffix's rank is the position of its
    group in the array. Each pass doubles the sorted depth by sorting each group on the rank of a later
    suffix, and skips singleton groups.
    """
    size = len(text)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    unsorted = np.arange(size)
    # Break ties caused by zero padding on length, so a suffix sorts before any suffix it is a prefix of.
    keys = _words(text, f">u{_INITIAL_PREFIX_BYTES}")[:size].astype(np.int64) << 3
    keys |= np.minimum(size - suffix_array, _INITIAL_PREFIX_BYTES)
    suffixes = suffix_array.copy()
    sorted_depth = _INITIAL_PREFIX_BYTES
    while len(unsorted):
        keys <<= _INDEX_BITS
        keys |= suffixes
        # After the first pass the keys are nearly sorted, which favors a merge-based sort.
        keys.sort(
            kind="quicksort" if sorted_depth == _INITIAL_PREFIX_BYTES else "stable"
        )
        suffixes = keys & MAX_BYTES
        suffix_array[unsorted] = suffixes
        if sorted_depth >= depth:
            break
        keys >>= _INDEX_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(unsorted * is_group_start[:-1]) + 1
        ranks[suffixes] = group_ranks
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        keys = group_ranks[is_tied] << _INDEX_BITS
        keys |= ranks.take(suffixes + sorted_depth, mode="clip")
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Following Kasai et al. (2001), suffixes are processed in text order: dropping the first byte of a
    suffix and of its predecessor shortens their common prefix by one. Within a run where both advance
    together, bytes are therefore compared only once, and the other lengths are derived from their offsets.
    """
    size = len(text)
    data = np.frombuffer(text, np.uint8)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array[:1]], predecessors[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    continues = np.zeros(size, bool)
    continues[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~continues)
    match_ends = run_ends + _match_lengths(
        text, run_ends, predecessors[run_ends], limit
    )
    lengths = np.repeat(match_ends.astype(np.int32), np.diff(run_ends, prepend=-1))
    lengths -= np.arange(size, dtype=np.int32)
    return np.minimum(lengths[suffix_array], limit)


def _match_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, up to ``limit``, comparing eight bytes at a time."""
    words = _words(text, "<u8")
    max_lengths = np.minimum(len(text) - np.maximum(left, right), limit)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset + 8)
        ]
    return np.minimum(lengths, max_lengths)


def _words(text: bytes, dtype: str) -> np.ndarray:
    """Return the zero-padded ``dtype`` integer at every byte offset, including the end of the text."""
    return np.ndarray(len(text) + 1, dtype, text + bytes(8), strides=1)
