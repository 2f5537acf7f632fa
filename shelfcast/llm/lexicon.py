"""Batch fuzzy lookup of words in a lexicon, using Levenshtein automata intersected with a trie.

After d characters of a term, a word's automaton only needs the edit distances to the word's
prefixes of length d - 2 to d + 2. The update of that band depends only on which of five characters
of the word equal the term's next character, so all words share one transition table (Schulz and
Mihov, 2002). All words traverse the trie together, and a branch is pruned as soon as no term in it
can match.
"""

from collections.abc import Sequence
from functools import cache
from itertools import groupby

import numpy as np

from shelfcast.llm.arrays import (
    RaggedArray,
    is_unspaced,
    sizes_to_offsets,
    concat_ranges,
)

MAX_EDITS = 2
STEM_WILDCARD = "*"

_BAND_WIDTH = 2 * MAX_EDITS + 1
_OVER_MAX_EDITS = MAX_EDITS + 1
_MAX_FRONTIER_SIZE = 2**18


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: 1 from four characters, 2 from eight.

    Stems in scripts that separate words with spaces must match exactly.
    """
    base = term.removesuffix(STEM_WILDCARD)
    return min(len(base) // 4, MAX_EDITS) if base == term or is_unspaced(term[0]) else 0


@cache
def _build_levenshtein_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return each state's distance band and the transition table by state and match bitmask."""
    bands = [(_OVER_MAX_EDITS,) * MAX_EDITS + tuple(range(MAX_EDITS + 1))]
    state_ids, transitions = {bands[0]: 0}, []
    for band in bands:
        for match_mask in range(2**_BAND_WIDTH):
            distances = [_OVER_MAX_EDITS]
            for i, (diagonal, above) in enumerate(
                zip(band, [*band[1:], _OVER_MAX_EDITS])
            ):
                substitution = diagonal + 1 - (match_mask >> i & 1)
                distances.append(
                    min(substitution, above + 1, distances[-1] + 1, _OVER_MAX_EDITS)
                )
            next_band = tuple(distances[1:])
            if next_band not in state_ids:
                state_ids[next_band] = len(bands)
                bands.append(next_band)
            transitions.append(state_ids[next_band])
    return np.array(bands), np.array(transitions).reshape(len(bands), -1)


class Lexicon:
    """A trie of terms stored in flat arrays. A term ending in ``*`` is a stem (prefix match).

    ``spans`` holds the number of words each term covers. In scripts without spaces, each character
    counts as a word.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        keys = [term.removesuffix(STEM_WILDCARD) for term in self.terms]
        self._height = max(map(len, keys), default=0)
        node_paths, edges = [[0] for _ in keys], []
        pending = sorted(zip(keys, node_paths))
        for depth in range(self._height):
            pending = [(key, path) for key, path in pending if len(key) > depth]
            next_edges = [((path[-1], ord(key[depth])), path) for key, path in pending]
            for edge, group in groupby(next_edges, lambda item: item[0]):
                edges.append(edge)
                for _, path in group:
                    path.append(len(edges))
        parents, chars = np.array(edges, np.int64).reshape(-1, 2).T
        n_nodes = len(edges) + 1
        self._letters = np.append(0, chars).astype(np.uint32)
        self._children = np.bincount(parents, minlength=n_nodes)
        self._first_child = sizes_to_offsets(self._children)[:-1] + 1
        self.spans = np.array(
            [len(key) if is_unspaced(key[0]) else 1 for key in keys], int
        )
        self._allowed = np.array([allowed_edits(term) for term in self.terms], np.int64)
        self._term, self._stem = np.full((2, n_nodes), -1)
        # Pruning bounds for each subtree: maximum edits, and minimum and maximum word length.
        self._most_edits, self._longest = np.zeros((2, n_nodes))
        self._shortest = np.full(n_nodes, np.inf)
        for term_id, (term, key, edits) in enumerate(
            zip(self.terms, keys, self._allowed)
        ):
            term_path = node_paths[term_id]
            (self._term if term == key else self._stem)[term_path[-1]] = term_id
            np.maximum.at(self._most_edits, term_path, edits)
            np.minimum.at(self._shortest, term_path, len(key) - edits)
            np.maximum.at(
                self._longest, term_path, len(key) + edits if term == key else np.inf
            )

    def match(self, words: RaggedArray) -> np.ndarray:
        """Match words, given as code points, against the lexicon.

        Returns a 3 x N array with the word index, term index and edit distance of each match.
        """
        matches = [np.zeros((3, 0), np.int64)]
        codes = np.pad(words.values, (MAX_EDITS, self._height + _BAND_WIDTH))
        batch_size = _MAX_FRONTIER_SIZE // (int(self._children[0]) + 1) + 1
        for start in range(0, len(words), batch_size):
            matches += self._descend(
                np.arange(start, min(start + batch_size, len(words))), words, codes
            )
        return np.hstack(matches)

    def _descend(
        self, word_ids: np.ndarray, words: RaggedArray, codes: np.ndarray
    ) -> list[np.ndarray]:
        bands, transitions = _build_levenshtein_automaton()
        min_edits = bands.min(axis=1)
        prefix_bands = np.minimum.accumulate(bands, axis=1)
        matches = []
        nodes = np.zeros_like(word_ids)
        states = np.zeros_like(word_ids)
        for depth in range(1, self._height + 1):
            n_children = self._children[nodes]
            word_ids = word_ids.repeat(n_children)
            states = states.repeat(n_children)
            nodes = concat_ranges(self._first_child[nodes], n_children)
            lengths = words.sizes[word_ids]
            in_range = np.flatnonzero(
                (self._shortest[nodes] <= lengths) & (lengths <= self._longest[nodes])
            )
            word_ids = word_ids[in_range]
            nodes = nodes[in_range]
            states = states[in_range]

            # Characters outside a word's bounds only affect distances that are never read.
            positions, chars = words.offsets[word_ids] + depth - 1, self._letters[nodes]
            match_bits = [
                (codes[bit:][positions] == chars).view(np.uint8) << bit
                for bit in range(_BAND_WIDTH)
            ]
            states = transitions[states, sum(match_bits)]
            active = np.flatnonzero(min_edits[states] <= self._most_edits[nodes])
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states[active]

            length_diffs = words.sizes[word_ids] - depth
            terminal_checks = [
                (self._term[nodes], length_diffs, bands),
                (self._stem[nodes], length_diffs.clip(max=MAX_EDITS), prefix_bands),
            ]
            for term_ids, band_offsets, distances in terminal_checks:
                terminals = np.flatnonzero(
                    (term_ids >= 0) & (np.abs(band_offsets) <= MAX_EDITS)
                )
                edits = distances[
                    states[terminals], band_offsets[terminals] + MAX_EDITS
                ]
                candidates = np.array([word_ids[terminals], term_ids[terminals], edits])
                matches.append(
                    candidates[:, edits <= self._allowed[term_ids[terminals]]]
                )
            if not len(word_ids):
                break
        return matches
