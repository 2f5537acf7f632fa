"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A *trigger* is a text window selected by its rolling hashes. A *phrase* runs from the start of one
trigger to the end of the next. Phrase suffixes longer than a trigger are prefix-free: none is a
prefix of another. Two text suffixes can therefore be ordered by the remainder of their first
phrase, with ties broken by the sequence of phrases that follows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    uint64_windows,
    splitmix64,
    rows_as_binary,
)

MIN_DEPTH = 11

_HASH_BASE = 0x9E3779B97F4A7C15


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the polynomial hash of ``values[start:end]`` for each range."""
    powers, inverses = (
        np.full(len(values), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (values * powers).cumsum()])
    return splitmix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _padded_rows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int):
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows * (np.arange(width) < sizes[:, None])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        step = 1 << level - 1
        np.minimum(
            table[level - 1, :-step], table[level - 1, step:], out=table[level, :-step]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts so that any ``depth``-byte window contains a full phrase after its first byte.

    A window is a trigger if its first or last 8-byte hash is its minimum (a closed syncmer;
    Edgar, 2021). Unlike a hash-modulo test, this bounds the gap between triggers for any input.
    """

    depth: int

    @property
    def gap(self) -> int:
        """Maximum distance in bytes between the starts of consecutive phrases."""
        return min((self.depth - 8) // 3, 64)

    @property
    def width(self) -> int:
        """Trigger length in bytes, which is also the overlap between consecutive phrases."""
        return self.gap + 8

    def phrases(self, texts: RaggedArray) -> Spans:
        """Split texts into overlapping phrases, skipping texts shorter than ``depth`` bytes."""
        n_bytes = len(texts.values)
        hashes = (
            uint64_windows(texts.values, self.width) * np.uint64(_HASH_BASE) >> 32
        ).astype(np.uint32)
        minima, covered = hashes, 1
        while covered <= self.gap:
            step = min(covered, self.gap + 1 - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        edge_minima = np.minimum(hashes[:n_bytes], hashes[self.gap :][:n_bytes])
        starts = np.flatnonzero((edge_minima == minima[:n_bytes]) | texts.breaks[:-1])
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        text_ends = texts.offsets[rows + 1]
        is_valid = (starts + self.width <= text_ends) & (
            texts.sizes[rows] >= self.depth
        )
        starts = starts[is_valid]
        text_ends = text_ends[is_valid]
        return Spans(
            texts,
            starts,
            np.minimum(np.append(starts, n_bytes)[1:] + self.width, text_ends),
        )

    def names(self, phrases: Spans) -> np.ndarray:
        """Return a 64-bit hash of each phrase, used as its ID in the parse."""
        words = uint64_windows(phrases.texts.values)
        hashes = (phrases.ends - phrases.starts).view(np.uint64)
        for offset in range(0, self.gap + self.width, 8):
            hashes = (
                splitmix64(hashes)
                ^ words[np.minimum(phrases.starts + offset, phrases.ends - 8)]
            )
        return splitmix64(hashes)

    def corpus_order(
        self, texts: RaggedArray, suffix_masks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the suffixes of at least ``depth`` bytes that start before a text's second phrase.

        Bit i of a text's entry in ``suffix_masks`` selects its suffix at offset i. Returns the row
        and offset of each suffix in ascending suffix order, and whether each adjacent pair shares
        a prefix of ``depth`` bytes.
        """
        phrases = self.phrases(texts)
        sizes = phrases.ends - phrases.starts
        phrase_bytes = RaggedArray.of_ranges(
            texts.values, phrases.starts, sizes
        ).to_binary()
        parse = phrases.by_text(_dense_ranks(phrase_bytes))
        first_phrases = parse.offsets[:-1]
        head_sizes = sizes[first_phrases] - self.width

        suffixes = RaggedArray.counting(
            np.minimum(head_sizes, texts.sizes - self.depth + 1)
        )
        suffixes = suffixes.where(
            suffix_masks[suffixes.rows] >> suffixes.values & 1 == 1
        )
        rows, offsets = suffixes.rows, suffixes.values
        _, unique_rows, entry_ids = np.unique(parse.values[first_phrases], True, True)
        head_ranks = self._dictionary_ranks(
            phrases, first_phrases[unique_rows], entry_ids[rows], offsets
        )
        tail_ranks, lcp = self._parse_ranks(texts, parse, head_sizes)

        order = np.argsort(head_ranks * len(texts) + tail_ranks[rows])
        rows = rows[order]
        offsets = offsets[order]
        head_ranks = head_ranks[order]
        ties = np.flatnonzero(head_ranks[1:] == head_ranks[:-1])
        tail_lcp = _range_minima(
            lcp, tail_ranks[rows[ties]], tail_ranks[rows[ties + 1]]
        )
        matches_next = np.zeros(max(len(rows) - 1, 0), bool)
        matches_next[ties] = (
            head_sizes[rows[ties]] - offsets[ties] + tail_lcp >= self.depth
        )
        return rows, offsets, matches_next

    def _dictionary_ranks(
        self,
        phrases: Spans,
        dictionary: np.ndarray,
        entry_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return ranks in the dictionary's suffix array, sorting each distinct phrase only once."""
        max_size = self.gap + self.width
        starts = phrases.starts[dictionary]
        sizes = phrases.ends[dictionary] - starts
        stride = max_size + self.gap
        padded = _padded_rows(phrases.texts.values, starts, sizes, stride).ravel()
        positions, inverse = np.unique(
            entry_ids * stride + offsets, return_inverse=True
        )
        return _dense_ranks(
            rows_as_binary(sliding_window_view(padded, max_size)[positions])
        )[inverse]

    def _parse_ranks(
        self, texts: RaggedArray, parse: RaggedArray, head_sizes: np.ndarray
    ):
        """Return each text's rank in the suffix array of the parse, from its second phrase on.

        Also returns the longest common prefix (LCP) of each adjacent pair in that array, in bytes
        and capped at ``depth``.
        """
        tails = parse.where(~parse.breaks[:-1])
        sort_keys = RaggedArray(
            tails.values.astype(">u4").view(np.uint8), 4 * tails.offsets
        )
        order = pc.sort_indices(sort_keys.to_binary()).to_numpy()
        starts = (texts.offsets[:-1] + head_sizes)[order]
        sizes = (texts.sizes - head_sizes)[order]
        padded = _padded_rows(texts.values, starts, sizes, self.depth)
        differs = np.pad(
            padded[1:] != padded[:-1], [(0, 0), (0, 1)], constant_values=True
        )
        return np.argsort(order), np.min(
            [differs.argmax(axis=1), sizes[1:], sizes[:-1]], axis=0
        )
