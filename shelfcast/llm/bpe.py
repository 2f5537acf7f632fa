"""Byte-level BPE encoding and decoding, using a trie of distinct words.

Removing the last token from a word's encoding leaves the encoding of the shorter prefix, so
storing the *last token* of each prefix is enough to recover every encoding. Each task inserts the
distinct pre-tokens of a batch into a trie and traverses it depth first. A node's last token is
derived from those of its ancestors, so shared prefixes are encoded once. No shuffle is needed.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import pre_tokens
from shelfcast.llm.arrays import RaggedArray, sizes_to_offsets
from shelfcast.llm.frames import ColumnArrays, sanitized_text, with_computed_columns

# Larger batches share more words and prefixes, but use more memory.
BATCH_BYTES = 2 * 2**20
_PAIR_CACHE_SIZE = 2**17


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def _build_byte_decoder() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _require_plain_byte_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@dataclass(frozen=True)
class _Trie:
    """A trie stored as arrays of nodes in depth-first order. The root, node 0, is implicit."""

    octets: np.ndarray
    depths: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _Trie:
        """Build a trie by sorting distinct words and skipping prefixes shared with the previous one."""
        order = pc.sort_indices(words).to_numpy()
        word_bytes = RaggedArray.of_texts(words.take(order))
        depths = word_bytes.places + 1
        prev_lengths = np.concatenate([[0], word_bytes.sizes])[word_bytes.rows]
        prev_bytes = word_bytes.values[np.arange(len(prev_lengths)) - prev_lengths]
        mismatch_counts = sizes_to_offsets(
            (depths > prev_lengths) | (word_bytes.values != prev_bytes)
        )
        is_new = (
            mismatch_counts[1:]
            > mismatch_counts[word_bytes.offsets[:-1]][word_bytes.rows]
        )
        word_nodes = np.empty(len(words), np.int64)
        word_nodes[order] = sizes_to_offsets(is_new)[word_bytes.offsets[1:]]
        return cls(word_bytes.values[is_new], depths[is_new], word_nodes)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Its size depends on the tokenizer file, not on the corpus.

    Attributes:
        pieces: The bytes of each token, indexed by id.
        byte_ids: The token id of each single byte.
        merged: Maps a pair of token ids to the id of their merged token.
        origins: Maps each merged token id to its merge rank and the id of its right half.
        special_ids: The ids of special tokens, which are matched anywhere in a text.
    """

    pieces: list[bytes]
    byte_ids: list[int]
    merged: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec, path)
        vocab = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merged, origins = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            halves_defined = all(
                len(half) == 1 or vocab[half] in origins for half in (left, right)
            )
            if not halves_defined or vocab[left + right] in origins:
                raise ValueError(
                    f"{path} does not make each token once, from earlier tokens"
                )
            merged[vocab[left], vocab[right]] = vocab[left + right]
            origins[vocab[left + right]] = (rank, vocab[right])
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        pieces_by_id = {token_id: piece for piece, token_id in special_ids.items()}
        for token_text, token_id in vocab.items():
            if token_id not in pieces_by_id:
                pieces_by_id[token_id] = token_text.translate(byte_decoder).encode(
                    "latin-1"
                )
        pieces = [
            pieces_by_id.get(token_id, b"") for token_id in range(max(pieces_by_id) + 1)
        ]
        byte_ids = [
            vocab[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ]
        return cls(pieces, byte_ids, merged, origins, special_ids)

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def _piece_bytes(self) -> RaggedArray:
        return RaggedArray.of_texts(pa.array(self.pieces))

    def _absorb(self, left: int, right: int) -> int | None:
        """Return the token formed by merging a suffix of ``left`` with ``right``, if any.

        As merges build up ``left``, increasingly long suffixes of it are adjacent to ``right``.
        Use the shortest suffix whose merge with ``right`` ranks before its own next merge.
        """
        merged_id, next_merge_rank = None, math.inf
        while True:
            candidate = self.merged.get((left, right))
            if candidate is not None and self.origins[candidate][0] < next_merge_rank:
                merged_id = candidate
            if left not in self.origins:
                return merged_id
            next_merge_rank, left = self.origins[left]

    def _walk(self, trie: _Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's last token, the node where that token starts, and its token count."""
        merge_suffix = self._remembered_absorb
        token_lengths = self._lengths
        tokens, starts, counts = (array("q", [0]) for _ in range(3))
        path = [0] * (int(trie.depths.max(initial=0)) + 1)
        nodes = zip(np.take(self.byte_ids, trie.octets).tolist(), trie.depths.tolist())
        for node, (token, depth) in enumerate(nodes, 1):
            start = path[depth - 1]
            while (
                start and (merged_id := merge_suffix(tokens[start], token)) is not None
            ):
                token = merged_id
                start = path[depth - token_lengths[merged_id]]
            path[depth] = node
            tokens.append(token)
            starts.append(start)
            counts.append(counts[start] + 1)
        return np.asarray(tokens), np.asarray(starts), np.asarray(counts)

    @cached_property
    def _remembered_absorb(self):
        return lru_cache(_PAIR_CACHE_SIZE)(self._absorb)

    @cached_property
    def _lengths(self) -> list[int]:
        return [len(piece) for piece in self.pieces]

    def _special_ids_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's special token id, or -1 if it is not a special token."""
        indices = pc.index_in(words, pa.array(self.special_ids, words.type)).fill_null(
            -1
        )
        return np.array([*self.special_ids.values(), -1])[indices.to_numpy()]

    def words_of(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens of the texts, and each text as indices into them."""
        return pre_tokens.split(
            RaggedArray.of_texts(texts), self.special_ids
        ).dictionary()

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each distinct pre-token without materializing their ids."""
        trie = _Trie.of(words)
        _, _, counts = self._walk(trie)
        return np.where(self._special_ids_of(words) >= 0, 1, counts[trie.word_nodes])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode distinct words by backtracking through the trie from last token to first."""
        trie = _Trie.of(words)
        special_ids = self._special_ids_of(words)
        tokens, starts, counts = self._walk(trie)
        is_regular = special_ids < 0
        sizes = np.where(is_regular, counts[trie.word_nodes], 1)
        ids = np.repeat(special_ids, sizes).astype(np.int32)
        offsets = sizes_to_offsets(sizes)
        nodes = trie.word_nodes[is_regular]
        positions = offsets[1:][is_regular] - 1
        while len(nodes):
            ids[positions] = tokens[nodes]
            nodes = starts[nodes]
            nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
        return RaggedArray(ids, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts into lists of token ids."""
        words, word_indices = self.words_of(texts)
        ids = self._encode_words(words).take(word_indices.values)
        return RaggedArray(ids.values, ids.offsets[word_indices.offsets]).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        ids = RaggedArray.of_lists(id_lists)
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.pieces)))
        pieces = self._piece_bytes.take(ids.values.astype(np.int64))
        texts = RaggedArray(pieces.values, pieces.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    No extra tokens are inserted, and special token strings in the text encode as those tokens.
    Null or empty text yields no ids. Each input row produces one output row, including duplicates.
    A task needs memory of a few dozen times the size of its longest text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> ColumnArrays:
        return [broadcast_vocab.value.encode(texts)]

    return with_computed_columns(
        docs, sanitized_text(), encode_batch, "ids array<int>", BATCH_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each row's ``ids``.

    Special tokens are kept, null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. A null list decodes to an empty string.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        F.col("ids"),
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded string",
        BATCH_BYTES,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python worker instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> ColumnArrays:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)]

    return with_computed_columns(
        docs,
        sanitized_text(),
        encode_and_decode,
        "ids array<int>, decoded string",
        BATCH_BYTES,
    )
