"""Hamming-distance self-join of 64-bit keys using a dual-tree traversal of a binary trie."""

import numpy as np

from cellmeter.operators.graph import union_find

_PAIRS_PER_STEP = 1 << 15


class HammingTrie:
    """A path-compressed binary trie over sorted, distinct, unsigned keys, stored as per-node arrays.

    A node covers ``keys[low:high]``. ``free`` masks the bits below their common prefix, so it is zero
    for a leaf. The children of an internal node are ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray):
        low, high = np.array([0]), np.array([len(keys)])
        levels, num_nodes = [], 0
        while len(low):
            suffix_mask = keys[low] ^ keys[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            num_nodes += len(low)
            levels.append(
                (low, high, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            low, high = low[is_internal], high[is_internal]
            middle = np.searchsorted(
                keys, keys[high - 1] & ~(suffix_mask[is_internal] >> 1)
            )
            low = np.column_stack([low, middle]).ravel()
            high = np.column_stack([middle, high]).ravel()
        self.low, self.high, self.free, self.child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.prefix = keys[self.low]
        self.keys = keys

    def groups(self, max_distance: int, equal_bits: int = 0) -> np.ndarray:
        """Return the index of the first key in each key's connected component.

        Two keys match if they share their ``equal_bits`` highest bits and differ in at most
        ``max_distance`` others. Any two keys diverge at exactly one internal node, so the traversal
        starts from every pair of siblings. A node pair is pruned once its prefixes differ in too many
        bits or all of its keys are in one component, which avoids quadratic work on dense clusters.
        """
        suffix_mask = (2**64 - 1) >> equal_bits
        # Merge adjacent leaves first, which already connects most of a dense cluster.
        diffs = self.keys[:-1] ^ self.keys[1:]
        matches = np.flatnonzero(
            (np.bitwise_count(diffs) <= max_distance) & (diffs <= suffix_mask)
        )
        roots = union_find(np.arange(len(self.keys)), matches, matches + 1)
        components = self._group_under_nodes(roots)
        left_children = self.child[(self.free != 0) & (self.free <= suffix_mask)]
        stack = [(left_children, left_children + 1)]
        edges = []
        num_visited = 0
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_STEP:
                # A strided split follows one child of every pair, reaching leaves in many subtrees early.
                stack += [(left[1::2], right[1::2]), (left[::2], right[::2])]
                continue
            unknown_bits = self.free[left] | self.free[right]
            distances = np.bitwise_count(
                (self.prefix[left] ^ self.prefix[right]) & ~unknown_bits
            )
            is_candidate = (distances <= max_distance) & (
                components[left] != components[right]
            )
            is_leaf_pair = is_candidate & (unknown_bits == 0)
            has_children = is_candidate & (unknown_bits != 0)
            edges.append(self.low[np.stack([left[is_leaf_pair], right[is_leaf_pair]])])
            num_visited += len(left)
            if has_children.any():
                stack.append(self._descend(left[has_children], right[has_children]))
            # Updating components scans the whole trie, so amortize it over as many pairs as there are nodes.
            if num_visited >= len(self.low) or not stack:
                roots = union_find(roots, *np.hstack(edges))
                components = self._group_under_nodes(roots)
                edges = []
                num_visited = 0
        return roots

    def _descend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace the node with the shorter prefix in each pair with both of its children."""
        expand_left = self.free[left] >= self.free[right]
        children = self.child[np.where(expand_left, left, right)]
        unexpanded = np.where(expand_left, right, left)
        return np.column_stack([children, children + 1]).ravel(), np.repeat(
            unexpanded, 2
        )

    def _group_under_nodes(self, roots: np.ndarray) -> np.ndarray:
        """Return the root shared by all keys under each node, or a unique negative id if they differ."""
        run_ids = np.cumsum(np.diff(roots, prepend=roots[0]) != 0)
        is_uniform = run_ids[self.low] == run_ids[self.high - 1]
        return np.where(is_uniform, roots[self.low], -1 - np.arange(len(self.low)))
