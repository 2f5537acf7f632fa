"""A HAT-trie for counting n-grams of word ids (Askitis and Sinha, 2007).

Each node range-partitions the word ids at one key position. Each range points to a *container*, a
small hash table. A full container is split in two or, if one word dominates it, *bursts*: that word
gets its own child node. The trie therefore grows only under frequent prefixes and stays shallow.
Keys are the zero-padded rows of a matrix, and traversal and probing are vectorized over batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import splitmix64, hash_multipliers


@dataclass
class _Node:
    """A trie node whose branch i covers the range of word ids starting at ``bounds[i]``.

    A branch is either a container index or the bitwise complement (``~``) of a node index.
    """

    depth: int
    bounds: np.ndarray
    branches: np.ndarray


def _dense_ranks(values: np.ndarray, kind: str | None) -> np.ndarray:
    order = np.argsort(values, kind=kind)
    ranks = np.zeros(len(values), np.uint64)
    sorted_values = values[order]
    ranks[order[1:]] = np.cumsum(sorted_values[1:] != sorted_values[:-1])
    return ranks


def lexical_argsort(keys: np.ndarray, kind: str | None = None) -> np.ndarray:
    """Return the indices that sort the rows lexicographically.

    With ``kind="stable"``, runs that are already sorted only need to be merged.
    """

    def bit_width(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    packed = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        column = column.astype(np.uint64)
        if bit_width(packed) + bit_width(column) > 64:
            packed = _dense_ranks(packed, kind)
        if bit_width(packed) + bit_width(column) > 64:
            column = _dense_ranks(column, kind)
        packed = packed << np.uint64(bit_width(column)) | column
    return np.argsort(packed, kind=kind)


class HatTrie:
    """A counter for keys of ``width`` word ids. ``slots`` per container must be a power of two."""

    def __init__(self, width: int, dtype: np.dtype, slots: int = 2**14):
        self._slots = slots
        self._burst_at = slots * 5 // 8
        self._keys = np.zeros((slots, width), dtype)
        self._counts = np.zeros(slots, np.int64)
        self._nodes: list[_Node] = []
        self._parents: list[_Node] = []
        self._sizes = np.zeros(0, np.int64)
        self._new_node(0)

    @property
    def capacity(self) -> int:
        """The total number of slots across all containers."""
        return len(self._sizes) * self._slots

    @property
    def depth(self) -> int:
        """The maximum number of nodes on a path from the root to a container."""
        return max(node.depth for node in self._nodes) + 1

    def add(self, keys: np.ndarray) -> None:
        """Increment the count of each row in ``keys`` by one."""
        counts = np.ones(len(keys), np.int64)
        while len(keys):
            deferred = self._insert(
                keys, counts, self._containers(self._nodes[0], keys)
            )
            evicted = map(self._burst, np.flatnonzero(self._sizes > self._burst_at))
            keys, counts = map(
                np.concatenate, zip((keys[deferred], counts[deferred]), *evicted)
            )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order (so grouped by subtree) and their counts."""
        occupied = np.flatnonzero(self._counts[: self.capacity])
        keys = self._keys.take(occupied, axis=0)
        order = lexical_argsort(keys)
        return keys.take(order, axis=0), self._counts[occupied[order]]

    def _containers(self, node: _Node, keys: np.ndarray) -> np.ndarray:
        branch_indices = np.searchsorted(node.bounds, keys[:, node.depth], "right") - 1
        branches = node.branches[branch_indices]
        child_rows = np.flatnonzero(branches < 0)
        if len(child_rows):
            child_rows = child_rows[np.argsort(branches[child_rows])]
            for rows in np.split(
                child_rows, np.flatnonzero(np.diff(branches[child_rows])) + 1
            ):
                child = self._nodes[~branches[rows[0]]]
                branches[rows] = self._containers(child, keys.take(rows, axis=0))
        return branches

    def _insert(
        self, keys: np.ndarray, counts: np.ndarray, containers: np.ndarray
    ) -> np.ndarray:
        """Insert keys with vectorized probing. Return the rows whose container must burst first."""
        probes = splitmix64(
            keys.astype(np.uint64) @ hash_multipliers(keys.shape[1], seed=5)
        ).view(np.int64)
        rows, deferred, step = np.arange(len(keys)), [], 0
        while len(rows):
            is_full = self._sizes[containers[rows]] > self._burst_at
            deferred.append(rows[is_full])
            rows = rows[~is_full]
            slots = containers[rows] * self._slots + (probes[rows] & self._slots - 1)

            # When several rows collide on the same free slot, the last write wins.
            is_free = self._counts[slots] == 0
            free_slots = slots[is_free]
            candidates = rows[is_free]
            self._counts[free_slots] = candidates
            is_winner = self._counts[free_slots] == candidates
            self._counts[free_slots], self._keys[free_slots[is_winner]] = 0, keys.take(
                candidates[is_winner], axis=0
            )
            self._sizes += np.bincount(
                containers[candidates[is_winner]], minlength=len(self._sizes)
            )

            is_match = (self._keys.take(slots, axis=0) == keys.take(rows, axis=0)).all(
                axis=1
            )
            np.add.at(self._counts, slots[is_match], counts[rows[is_match]])
            rows, step = rows[~is_match], step + 1
            probes[rows] += step
        return np.concatenate(deferred)

    def _new_container(self, parent: _Node) -> int:
        self._parents.append(parent)
        self._sizes = np.append(self._sizes, 0)
        if self.capacity > len(self._counts):
            new_size = self.capacity * 5 // 4
            self._keys.resize((new_size, self._keys.shape[1]), refcheck=False)
            self._counts.resize(new_size, refcheck=False)
        return len(self._sizes) - 1

    def _new_node(self, depth: int) -> int:
        node = _Node(depth, np.zeros(1, self._keys.dtype), np.zeros(1, np.int64))
        node.branches[0] = self._new_container(node)
        self._nodes.append(node)
        return ~(len(self._nodes) - 1)

    def _burst(self, container: int) -> tuple[np.ndarray, np.ndarray]:
        """Split a container's range at its median word id. Return the evicted keys and counts."""
        start = container * self._slots
        occupied = start + np.flatnonzero(self._counts[start : start + self._slots])
        keys = self._keys.take(occupied, axis=0)
        counts = self._counts[occupied]
        self._counts[occupied] = self._sizes[container] = 0

        node = self._parents[container]
        word_ids = keys[:, node.depth]
        median = np.partition(word_ids, len(word_ids) // 2)[len(word_ids) // 2]
        if 2 * (word_ids == median).sum() <= len(word_ids):
            bounds = [median]
            branches = [self._new_container(node)]
        else:
            bounds = [median, median + 1]
            branches = [self._new_node(node.depth + 1), self._new_container(node)]
        insert_at = np.flatnonzero(node.branches == container)[0] + 1
        node.bounds = np.insert(node.bounds, insert_at, bounds)
        node.branches = np.insert(node.branches, insert_at, branches)
        return keys, counts
