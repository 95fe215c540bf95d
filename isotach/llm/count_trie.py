"""An array-backed trie of words keyed by letter-group counts, searched within a single task.

One edit increments at most one count and decrements at most one. A search for words within edit
distance 1 therefore allows one +1 and one -1 mismatch along its path. The +1 must come first: a
pair that differs in the opposite order is found by the other word's search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from isotach.llm.batches import CodePointBatch

GROUPS = 16
# The count delta a search may apply next, indexed by the number of mismatches already used.
DETOURS = (1, -1)
SEARCHES_AT_ONCE = 1 << 15


class WordBatch:
    """A batch of words with their code points and their letter ``counts`` per group."""

    def __init__(self, words: pa.Array):
        code_points = CodePointBatch(words)
        self._codes = code_points.codes
        self._starts = code_points.starts
        self._lengths = np.diff(self._starts)
        # Offset by "a" to put the frequent letters a to e near the root, for the most even splits.
        groups = (self._codes.astype(np.int64) - ord("a")) % GROUPS
        flat_indices = np.repeat(np.arange(len(words)) * GROUPS, self._lengths) + groups
        self.counts = np.bincount(flat_indices, minlength=len(words) * GROUPS).reshape(
            -1, GROUPS
        )

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of word indices, test for a Levenshtein distance of exactly one code point."""
        min_len = np.minimum(self._lengths[a], self._lengths[b])
        max_len = np.maximum(self._lengths[a], self._lengths[b])
        prefix_len = self._agreeing(self._starts[a], self._starts[b], min_len, 1)
        suffix_len = self._agreeing(
            self._starts[a + 1] - 1, self._starts[b + 1] - 1, min_len - prefix_len, -1
        )
        return prefix_len + suffix_len == max_len - 1

    def _agreeing(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching code points from offsets ``a`` and ``b``, up to ``limits``."""
        match_lengths = np.zeros(len(a), np.int64)
        num_compared = 0
        active = np.flatnonzero(limits)
        while len(active):
            offset = num_compared * step
            active = active[
                self._codes[a[active] + offset] == self._codes[b[active] + offset]
            ]
            num_compared += 1
            match_lengths[active] = num_compared
            active = active[limits[active] > num_compared]
        return match_lengths


class CountTrie:
    """A trie whose level n branches on the count of group n. Words in a leaf share all counts."""

    def __init__(self, counts: np.ndarray):
        self._levels = []
        nodes = np.zeros(len(counts), np.int64)
        for column in counts.T:
            edges, nodes = np.unique(_edge_key(nodes, column), return_inverse=True)
            self._levels.append(edges)
        self._members = np.argsort(nodes)
        self._sizes = np.bincount(nodes)
        self._firsts = np.cumsum(self._sizes) - self._sizes

    def search(
        self, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (row index in ``counts``, candidate word index, mismatches used).

        Batches are traversed depth-first, which bounds memory use regardless of the number of
        searches.
        """
        zeros = np.zeros(len(counts), np.int64)
        stack = _batch_searches(0, np.stack([np.arange(len(counts)), zeros, zeros]))
        while stack:
            depth, searches = stack.pop()
            if depth == GROUPS:
                yield self._leaf_words(*searches)
            else:
                stack += _batch_searches(
                    depth + 1, self._descend(depth, counts[:, depth], *searches)
                )

    def _descend(
        self,
        depth: int,
        counts: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        spent: np.ndarray,
    ) -> np.ndarray:
        exact_keys = _edge_key(nodes, counts[rows])
        under_budget = np.flatnonzero(spent < len(DETOURS))
        search_keys = np.append(
            exact_keys, exact_keys[under_budget] + np.take(DETOURS, spent[under_budget])
        )
        edges = self._levels[depth]
        children = np.searchsorted(edges, search_keys)
        edge_exists = edges.take(children, mode="clip") == search_keys
        next_states = (
            np.append(rows, rows[under_budget]),
            children,
            np.append(spent, spent[under_budget] + 1),
        )
        return np.stack([column[edge_exists] for column in next_states])

    def _leaf_words(
        self, rows: np.ndarray, leaves: np.ndarray, spent: np.ndarray
    ) -> tuple:
        sizes = self._sizes[leaves]
        offsets = np.repeat(self._firsts[leaves] - (np.cumsum(sizes) - sizes), sizes)
        word_indices = self._members[np.arange(len(offsets)) + offsets]
        return np.repeat(rows, sizes), word_indices, np.repeat(spent, sizes)


def _edge_key(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (nodes << 32) + counts


def _batch_searches(depth: int, searches: np.ndarray) -> list[tuple[int, np.ndarray]]:
    starts = range(0, searches.shape[1], SEARCHES_AT_ONCE)
    return [(depth, searches[:, start : start + SEARCHES_AT_ONCE]) for start in starts]
