"""Longest common extension queries on a run-length grammar built by recompression (Jeż, 2016).

Two kinds of round alternate until one symbol remains. Block compression replaces each run of equal
symbols with a new symbol. Pair compression hash-partitions the symbols into left and right sets and
replaces each adjacent left-right pair with a new symbol. Equal substrings are parsed identically
except for a few boundary symbols per round, so comparing them top-down takes a number of steps
logarithmic in their length (I, 2017).
"""

import numpy as np

from shelfcast.llm.arrays import RaggedArray, splitmix64

FORWARD, BACKWARD = 0, 1


class Grammar:
    """Run-length grammar for a sequence of non-negative integers.

    The first and last values must be unique sentinels. Each nonterminal expands to either
    ``power`` repetitions of one child or a pair of children.
    """

    def __init__(self, sequence: np.ndarray):
        symbols = sequence.astype(np.int64)
        bounds = np.arange(len(sequence) + 1)
        self._terminals = self.symbols = int(symbols.max()) + 1
        # Per direction and position: the highest-level symbol starting there and its run length.
        self._top = np.array([symbols, symbols], np.int32)
        self._times = np.ones_like(self._top)
        rules = [np.ones((4, self._terminals), np.int64)]
        self.rounds = 0
        while len(symbols) > 1:
            symbols, bounds, new_rules = self._compressed(symbols, bounds)
            rules.append(new_rules)
            self.symbols += new_rules.shape[1]
            self.rounds += 1
        *self._children, self._power, self._length = np.hstack(rules)

    def _compressed(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one compression round and return the new symbols, their bounds and the new rules."""
        is_block_round = self.rounds % 2 == 0
        if is_block_round:
            merges_with_next = symbols[1:] == symbols[:-1]
        else:
            is_left = (
                splitmix64((symbols + (self.rounds << 32)).view(np.uint64)).view(
                    np.int64
                )
                < 0
            )
            merges_with_next = is_left[:-1] & ~is_left[1:]
        group_offsets = np.flatnonzero(
            np.concatenate([[True], ~merges_with_next, [True]])
        )
        merged_groups = np.flatnonzero(np.diff(group_offsets) > 1)
        starts = group_offsets[merged_groups]
        ends = group_offsets[merged_groups + 1]
        left, right = symbols[starts], symbols[ends - 1]
        power = ends - starts if is_block_round else np.ones(len(starts), np.int64)
        _, unique_indices, rule_ids = np.unique(
            left << 32 | (power if is_block_round else right), True, True
        )
        rule_ids += self.symbols

        if is_block_round:
            run_offsets = RaggedArray.counting(power)
            positions = starts[run_offsets.rows] + run_offsets.values
            self._times[FORWARD, bounds[positions]] = (
                power[run_offsets.rows] - run_offsets.values
            )
            self._times[BACKWARD, bounds[positions + 1] - 1] = run_offsets.values + 1
        for direction, endpoints in enumerate([bounds[starts], bounds[ends] - 1]):
            self._top[direction, endpoints], self._times[direction, endpoints] = (
                rule_ids,
                1,
            )
        rules = np.array([left, right, power, bounds[ends] - bounds[starts]])[
            :, unique_indices
        ]
        symbols = symbols[group_offsets[:-1]]
        symbols[merged_groups] = rule_ids
        return symbols, bounds[group_offsets], rules

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension, in terminals, of each pair of distinct positions.

        Matching symbols are skipped in one step, along with their shared repetitions. On a
        mismatch, the newer symbol is expanded to its first child in ``direction``, until two
        terminals differ.
        """
        top = self._top[direction]
        run_lengths = self._times[direction]
        positions, sign = np.array([first, second]), -1 if direction == BACKWARD else 1
        symbols, counts = top[positions], run_lengths[positions]
        queries, match_lengths = np.arange(len(first)), np.zeros(len(first), np.int64)
        while len(queries):
            is_equal = symbols[0] == symbols[1]
            newer = np.maximum(*symbols)
            skipped = is_equal * self._length[newer] * np.minimum(*counts)
            match_lengths[queries] += skipped
            positions += sign * skipped
            is_newer = symbols == newer
            child = self._children[direction][newer]
            symbols = np.where(
                is_equal, top[positions], np.where(is_newer, child, symbols)
            )
            counts = np.where(
                is_equal,
                run_lengths[positions],
                np.where(is_newer, self._power[newer], counts),
            )
            active = np.flatnonzero(is_equal | (newer >= self._terminals))
            queries, positions, symbols, counts = (
                state.take(active, axis=-1)
                for state in (queries, positions, symbols, counts)
            )
        return match_lengths
