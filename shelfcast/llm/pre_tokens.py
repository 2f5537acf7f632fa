"""Batch pre-tokenization for a byte-level BPE tokenizer.

Boundaries follow the standard split pattern, which matches in order: a contraction; a run of
letters, digits or other symbols with an optional leading space; or whitespace.
"""

import re
from collections.abc import Collection, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.arrays import RaggedArray, Spans, classify_characters

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
# Suffixes that the split pattern treats as a contraction after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizers library, which has its own Unicode tables."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return _SPACE


def _find_occurrences(
    texts: RaggedArray, strings: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of the leftmost-longest matches of ``strings`` within each text."""
    data = texts.values.tobytes()
    if any(string in data for string in strings):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def split(texts: RaggedArray, special_tokens: Collection[bytes]) -> Spans:
    """Split UTF-8 texts into pre-tokens. Each special token forms a pre-token of its own."""
    data = texts.values
    char_classes = classify_characters(texts, _classify_character)
    special_spans = list(_find_occurrences(texts, special_tokens))
    is_hard_boundary = texts.breaks
    is_hard_boundary[np.array(special_spans, np.int64).ravel()] = True

    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(contraction)] = True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    boundaries = np.flatnonzero(is_boundary)
    return Spans(texts, boundaries[:-1], boundaries[1:])
