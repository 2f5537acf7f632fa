"""Language identification using n-gram rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to four UTF-8 bytes, after lowercasing the text and
collapsing non-letters into single spaces. Each document is assigned the language whose profile has
the smallest out-of-place distance to its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    classify_characters,
    fold_case,
    is_word_character,
)
from shelfcast.llm.frames import (
    ColumnArrays,
    map_slices,
    sanitized_text,
    with_computed_columns,
)

UNDETERMINED = "und"

_MAX_NGRAM_BYTES = 4
_SALT_BUCKETS = 32
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-gram vocabulary of all languages and the rank matrix ``ranks[language, n-gram]``.

    N-grams missing from a language's profile have the sentinel rank ``2 * size``, as does the last
    column, which is used for out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: pa.Array
    ranks: np.ndarray
    size: int


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _LETTER
    return (
        _MARK if is_word_character(character) and not character.isnumeric() else _OTHER
    )


def _extract_byte_windows(texts: pa.Array) -> RaggedArray:
    """Return the sliding 4-byte windows of each normalized text as uint32, zero-padded at the end.

    A text with no letters has no windows.
    """
    text_bytes = RaggedArray.of_texts(
        pc.binary_join_element_wise("", fold_case(texts), "", " ")
    )
    char_classes = classify_characters(text_bytes, _classify_character)
    has_letter = text_bytes.holding(char_classes).reduce(np.maximum) == _LETTER
    in_word = char_classes != _OTHER
    keep_mask = (
        in_word | np.roll(in_word, 1) | text_bytes.breaks[:-1]
    ) & has_letter.repeat(text_bytes.sizes)
    normalized = text_bytes.holding(
        np.where(in_word, text_bytes.values, np.uint8(ord(" ")))
    ).where(keep_mask)
    padded = np.concatenate([normalized.values, np.zeros(_MAX_NGRAM_BYTES, np.uint8)])
    windows = np.ndarray(len(normalized.values), ">u4", padded, strides=(1,)).astype(
        np.uint32
    )
    for length in range(1, _MAX_NGRAM_BYTES):
        windows[normalized.offsets[1:][has_letter] - length] &= _prefix_mask(length)
    return normalized.holding(windows)


def _prefix_mask(length: int) -> np.uint32:
    return np.uint32(2**32 - 256 ** (_MAX_NGRAM_BYTES - length))


def _count_ngrams(windows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct n-grams and their counts.

    Shorter n-grams are prefixes of the windows, so a single sort covers all lengths.
    """
    ngrams = windows.sorted()
    cumulative_counts = np.arange(len(windows.values) + 1)
    ngrams_by_length, counts = [], []
    for length in range(_MAX_NGRAM_BYTES, 0, -1):
        ngrams, run_lengths = ngrams.holding(
            ngrams.values & _prefix_mask(length)
        ).run_lengths()
        cumulative_counts = cumulative_counts[
            np.concatenate([[0], run_lengths.cumsum()])
        ]
        is_full_length = ngrams.values & ~_prefix_mask(length - 1) != 0
        ngrams_by_length.append(ngrams.where(is_full_length))
        counts.append(np.diff(cumulative_counts)[is_full_length])
    row_order = np.argsort(
        np.concatenate([part.rows for part in ngrams_by_length]), kind="stable"
    )
    values = np.concatenate([part.values for part in ngrams_by_length])[
        row_order
    ].astype(np.int64)
    return (
        RaggedArray(values, sum(part.offsets for part in ngrams_by_length)),
        np.concatenate(counts)[row_order],
    )


def _count_ngrams_by_language(languages: pa.Array, texts: pa.Array) -> ColumnArrays:
    encoded = languages.dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy())
    windows = _extract_byte_windows(texts.take(order))
    language_offsets = np.concatenate(
        [[0], np.bincount(encoded.indices.to_numpy()).cumsum()]
    )
    ngrams, counts = _count_ngrams(
        RaggedArray(windows.values, windows.offsets[language_offsets])
    )
    return [encoded.dictionary.take(ngrams.rows), ngrams.values, counts]


def fit(
    docs_df: DataFrame, size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``.

    Rows with a null language or no letters are ignored, duplicate rows are counted each time, and
    ties go to the smaller n-gram. Raises ``ValueError`` for more than ``max_languages`` languages,
    which bounds the broadcast size.
    """
    labelled_df = docs_df.where(F.col("lang").isNotNull()).select(
        "lang", sanitized_text()
    )
    counts_df = map_slices(
        labelled_df, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    ranked_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    for partition_cols in (
        ["lang", F.pmod(F.hash("gram"), F.lit(_SALT_BUCKETS))],
        ["lang"],
    ):
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            F.desc("count"), "gram"
        )
        ranked_df = ranked_df.withColumn(
            "rank", F.row_number().over(window_spec)
        ).where(F.col("rank") <= size)
    table = ranked_df.orderBy("lang", "rank").limit(max_languages * size + 1).toArrow()
    languages = table["lang"].combine_chunks().dictionary_encode()
    ngrams = table["gram"].combine_chunks().dictionary_encode()
    if len(languages.dictionary) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    ranks = np.full(
        (len(languages.dictionary), len(ngrams.dictionary) + 1), 2 * size, np.int32
    )
    ranks[languages.indices.to_numpy(), ngrams.indices.to_numpy()] = (
        table["rank"].to_numpy() - 1
    )
    return LanguageProfiles(
        languages.dictionary.to_pylist(), ngrams.dictionary, ranks, size
    )


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, document_size: int
) -> ColumnArrays:
    ngrams, counts = _count_ngrams(_extract_byte_windows(texts))
    by_count = ngrams.holding(ngrams.values - (counts << 32)).sorted()
    top_ngrams = by_count.where(by_count.places < min(document_size, profiles.size))
    vocab_indices = (
        pc.index_in(top_ngrams.values & 0xFFFFFFFF, profiles.grams)
        .fill_null(-1)
        .to_numpy()
    )
    doc_ranks = top_ngrams.places.astype(np.int32)
    max_distance = top_ngrams.sizes * profiles.size
    best_language = np.full(len(texts), len(profiles.languages))
    min_distance = max_distance + (max_distance > 0)
    for language_index, ranks in enumerate(profiles.ranks):
        out_of_place = np.minimum(
            np.abs(ranks[vocab_indices] - doc_ranks), profiles.size
        )
        distance = top_ngrams.holding(out_of_place).reduce(np.add, np.int64)
        best_language[distance < min_distance] = language_index
        min_distance = np.minimum(min_distance, distance)
    scores = np.maximum(max_distance - min_distance, 0) / np.maximum(max_distance, 1)
    return [pa.array([*profiles.languages, UNDETERMINED]).take(best_language), scores]


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, document_size: int = 400
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted from each row's full ``text``.

    The ``document_size`` most frequent n-grams of each text are compared. The score is 1 if all
    their ranks match the language profile, and 0 if none of them appear in it. Ties go to the
    language that sorts first by name. Null texts and texts with no letters get ``und`` and 0, as do
    all texts if there are no profiles. Every input row, including duplicates, produces one output
    row, without a shuffle. A task needs a few dozen times the size of its longest text in memory.
    """
    broadcast_profiles = docs_df.sparkSession.sparkContext.broadcast(profiles)
    return with_computed_columns(
        docs_df,
        sanitized_text(),
        lambda texts: _predict_languages(
            texts, broadcast_profiles.value, document_size
        ),
        "lang_pred string, score double",
    )
