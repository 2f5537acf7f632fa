"""Exact token counts without materializing the tokens.

A document's token count is the sum, over its distinct pre-tokens, of occurrences times BPE pieces.
Piece counts are computed once per distinct pre-token in the corpus and joined to the per-document
pre-token frequencies. Common pre-tokens would skew that join and make up most of its rows, so they
are resolved map-side with a size-limited broadcast lookup table. Only rare pre-tokens are shuffled.
Long pre-tokens, such as separator lines, are keyed by their digest in the lookup table.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bpe import BATCH_BYTES, Vocabulary
from shelfcast.llm.frames import (
    ColumnArrays,
    map_slices,
    sanitized_text,
    with_computed_columns,
)
from shelfcast.sources.scratch import materialize

_FREQUENCIES = "row long, doc_id long, n_bytes long, pre_token binary, occurrences long"
_DIGEST_BYTES = 32


def _with_piece_counts(pre_tokens_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def count_pieces(words: pa.Array) -> ColumnArrays:
        return [vocabulary.value.count_pieces(words)]

    return with_computed_columns(
        pre_tokens_df, F.col("pre_token"), count_pieces, "pieces int"
    )


def _keys(words: pa.Array) -> pa.Array:
    """Return lookup keys: short pre-tokens unchanged, long ones as a prefixed digest.

    The prefix makes a digest one byte longer than any short pre-token, so the two cannot collide.
    """
    is_long = pc.greater(pc.binary_length(words), _DIGEST_BYTES)
    digests = [
        b"#" + sha256(word).digest() for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _find_common_pre_tokens(
    sample_df: DataFrame, vocabulary: Broadcast, most: int
) -> pa.Table:
    """Return ``key`` and ``pieces`` for the top ``most`` pre-tokens by document frequency."""

    def count_doc_frequencies(texts: pa.Array) -> ColumnArrays:
        words, indexes = vocabulary.value.words_of(texts)
        return [
            words,
            np.bincount(indexes.sorted().run_lengths()[0].values, minlength=len(words)),
        ]

    def build_lookup_entries(words: pa.Array) -> ColumnArrays:
        return [_keys(words), vocabulary.value.count_pieces(words)]

    counts_df = map_slices(
        sample_df, count_doc_frequencies, "pre_token binary, texts long", BATCH_BYTES
    )
    counts_df = counts_df.groupBy("pre_token").agg(F.sum("texts").alias("texts"))
    keyed_df = with_computed_columns(
        counts_df, F.col("pre_token"), build_lookup_entries, "key binary, pieces int"
    )
    common_df = keyed_df.drop("pre_token").orderBy(F.desc("texts"), "key").limit(most)
    return common_df.drop("texts").toArrow().combine_chunks()


def _frequencies(
    docs: DataFrame, vocabulary: Broadcast, common: Broadcast
) -> DataFrame:
    """Return one row per document and rare pre-token, plus one summary row per document.

    The summary row has a null ``pre_token``. It holds the document's ID and size, and its
    ``occurrences`` is the total token count of the document's common pre-tokens.
    """

    def count_frequencies(
        row_ids: pa.Array, doc_ids: pa.Array, texts: pa.Array
    ) -> ColumnArrays:
        words, indexes = vocabulary.value.words_of(texts)
        doc_words, occurrences = indexes.sorted().run_lengths()
        piece_counts = common.value["pieces"].take(
            pc.index_in(_keys(words), common.value["key"])
        )
        token_counts = (
            occurrences * piece_counts.fill_null(0).to_numpy()[doc_words.values]
        )
        rare_words = doc_words.where(token_counts == 0)
        null_padding = pa.nulls(len(rare_words.values), pa.int64())
        return [
            pa.concat_arrays([row_ids, row_ids.take(rare_words.rows)]),
            pa.concat_arrays([doc_ids, null_padding]),
            pa.concat_arrays([pc.binary_length(texts).cast(pa.int64()), null_padding]),
            pa.concat_arrays(
                [pa.nulls(len(row_ids), words.type), words.take(rare_words.values)]
            ),
            np.concatenate(
                [
                    doc_words.holding(token_counts).reduce(np.add),
                    occurrences[token_counts == 0],
                ]
            ),
        ]

    row_id = F.monotonically_increasing_id()
    indexed_df = docs.select(
        row_id.alias("row"), F.col("doc_id").cast("long"), sanitized_text()
    )
    return materialize(
        map_slices(indexed_df, count_frequencies, _FREQUENCIES, BATCH_BYTES)
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_common: int = 300_000,
    max_sample: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per full ``text``, matching ``bpe.encode``.

    Each input row produces one output row, including duplicates and rows with a null ID. Null text
    is treated as empty, and other columns are not read. Peak memory per task is on the order of a
    dozen times the size of its longest text.

    Args:
        docs: The documents.
        vocabulary: The tokenizer.
        max_common: Maximum number of pre-tokens to broadcast, at up to 33 bytes each.
        max_sample: Approximate cap on the 10% document sample used to find common pre-tokens.
            Like ``max_common``, it only affects shuffle size, never the counts.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(vocabulary)
    sample_df = docs.select(sanitized_text()).sample(
        min(0.1, max_sample / max(docs.count(), 1)), seed=0
    )
    common_bc = sc.broadcast(
        _find_common_pre_tokens(sample_df, vocabulary_bc, max_common)
    )
    frequencies_df = _frequencies(docs, vocabulary_bc, common_bc)

    is_rare = F.col("pre_token").isNotNull()
    rare_df = frequencies_df.where(is_rare)
    piece_counts_df = _with_piece_counts(
        rare_df.select("pre_token").distinct(), vocabulary_bc
    )
    rare_counts_df = rare_df.join(piece_counts_df, "pre_token").select(
        "row", (F.col("occurrences") * F.col("pieces")).alias("tokens")
    )
    common_counts_df = frequencies_df.where(~is_rare).select(
        "row", "doc_id", "n_bytes", F.col("occurrences").alias("tokens")
    )
    return (
        common_counts_df.unionByName(rare_counts_df, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("tokens").alias("n_tokens"),
        )
        .drop("row")
    )
