"""Flat NumPy views of Arrow columns for vectorized processing of row batches."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd pseudo-random 64-bit integers, deterministically across machines."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def uint64_windows(data: np.ndarray, padding: int = 8) -> np.ndarray:
    """Zero-pad a byte array and view each sliding 8-byte window as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(padding, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class RaggedArray:
    """A column of lists. Row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list column. Null rows become empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Null rows become empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        if not offsets[-1]:
            return cls(np.zeros(0, np.uint8), offsets)
        _, offsets_buffer, data_buffer = texts.buffers()
        start = np.frombuffer(offsets_buffer, np.int64)[texts.offset]
        return cls(
            np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets
        )

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """Build one row per slice of ``values``. Slices may overlap."""
        return cls(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    @classmethod
    def counting(cls, sizes: np.ndarray) -> RaggedArray:
        """Build rows where row ``i`` holds ``range(sizes[i])``."""
        return cls(
            concat_ranges(np.zeros(len(sizes), np.int64), sizes),
            sizes_to_offsets(sizes),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The 0-based position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.sizes)

    @property
    def breaks(self) -> np.ndarray:
        """A mask of length ``len(values) + 1`` that is true where a row starts or ends."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row to one value, such as its sum with ``np.add``. Empty rows give 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.holding(values)

    def run_lengths(self) -> tuple[RaggedArray, np.ndarray]:
        """Run-length encode each row, returning the run values and the run lengths."""
        is_run_start = self.breaks
        is_run_start[1:-1] |= self.values[1:] != self.values[:-1]
        run_offsets = np.flatnonzero(is_run_start)
        runs = RaggedArray(
            self.values[run_offsets[:-1]], np.searchsorted(run_offsets, self.offsets)
        )
        return runs, np.diff(run_offsets)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary column holding the raw bytes of each row."""
    row_bytes = np.ascontiguousarray(matrix).view(np.uint8)
    return RaggedArray(
        row_bytes.ravel(), np.arange(len(row_bytes) + 1) * row_bytes.shape[1]
    ).to_binary()


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_characters(
    texts: RaggedArray, classify: Callable[[str], int]
) -> np.ndarray:
    """Label each byte of UTF-8 texts with the class of the character it belongs to."""
    ascii_table = bytes(classify(chr(code)) for code in range(0x80))
    classes = translate(texts.values, ascii_table.ljust(256, b"\0"))
    non_ascii_indices = np.flatnonzero(texts.values >= 0x80)
    code_points = decode_code_points(texts.values[non_ascii_indices])
    unique_code_points = np.unique(code_points)
    class_lookup = np.array(
        [classify(chr(code)) for code in unique_code_points.tolist()], np.uint8
    )
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii_indices] = np.repeat(
        class_lookup[np.searchsorted(unique_code_points, code_points)], byte_lengths
    )
    return classes


@cache
def is_word_character(character: str) -> bool:
    """Return whether the character is a letter, combining mark or number in any script."""
    return unicodedata.category(character)[0] in "LMN"


@cache
def is_unspaced(character: str) -> bool:
    """Return whether the character belongs to a script written without spaces between words."""
    return unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts: lowercase them, then normalize the German sharp s and Greek final sigma."""
    lowered = pc.utf8_lower(texts)
    return pc.replace_substring(pc.replace_substring(lowered, "ß", "ss"), "ς", "σ")


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges within texts, such as words."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_runs(
        cls, texts: RaggedArray, mask: np.ndarray, breaks: np.ndarray | None = None
    ) -> Spans:
        """Find maximal runs where ``mask`` is true, split at ``breaks`` (default: text ends)."""
        padded = np.concatenate([[False], mask, [False]])
        edges = (padded[1:] != padded[:-1]) | (
            texts.breaks if breaks is None else breaks
        )
        return cls(
            texts,
            np.flatnonzero(edges & padded[1:]),
            np.flatnonzero(edges & padded[:-1]),
        )

    def by_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-span values into one row per text."""
        return RaggedArray(values, np.searchsorted(self.starts, self.texts.offsets))

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each span, processing it in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining = np.repeat(self.ends, chunk_counts) - chunk_starts
        chunks = uint64_windows(self.texts.values)[chunk_starts] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        chunk_hashes = splitmix64(splitmix64(chunks) + remaining.astype(np.uint64))
        return self.by_text(
            RaggedArray(chunk_hashes, sizes_to_offsets(chunk_counts)).reduce(np.add)
        )

    def dictionary(self) -> tuple[pa.Array, RaggedArray]:
        """Dictionary-encode the spans into distinct binary values and indices. None may overlap."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_spans = RaggedArray(self.texts.values, bounds).to_binary()
        encoded = gaps_and_spans.take(
            np.arange(1, len(gaps_and_spans), 2)
        ).dictionary_encode()
        return encoded.dictionary, self.by_text(encoded.indices.to_numpy())


def shingles(word_hashes: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words. A shorter, non-empty row gives a single hash."""
    count = len(word_hashes.values)
    remaining = np.repeat(word_hashes.offsets[1:], word_hashes.sizes) - np.arange(count)
    total = np.zeros(count, np.uint64)
    for shift, multiplier in enumerate(hash_multipliers(min(size, count), seed=1)):
        total[: count - shift] += (
            word_hashes.values[shift:]
            * multiplier
            * (remaining[: count - shift] > shift)
        )
    return word_hashes.holding(splitmix64(total)).where(
        (remaining >= size) | word_hashes.breaks[:-1]
    )
