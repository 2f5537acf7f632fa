"""Text quality classifier using boosted trees over document-level features.

The features describe a text's structure rather than its topic: character class frequencies, word,
sentence and line lengths, and the amount of repetition.
"""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import RaggedArray, Spans, classify_characters, shingles
from shelfcast.llm.frames import (
    ColumnArrays,
    sample_labelled_docs,
    sanitized_text,
    with_computed_columns,
)
from shelfcast.llm.trees import Forest, TreeSettings, fit_forest

_CHARACTER_CLASSES = (
    "space",
    "line_break",
    "lower",
    "upper",
    "digit",
    "sentence_end",
    "pause",
    "symbol",
)
_SPACE, _LINE_BREAK, _LOWER, _UPPER, _DIGIT, _SENTENCE_END, _PAUSE, _SYMBOL = range(
    len(_CHARACTER_CLASSES)
)


@cache
def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    if character in ".!?。！？।":
        return _SENTENCE_END
    return _PAUSE if character in ",;:'\"()-、，" else _SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(values: RaggedArray) -> np.ndarray:
    return _safe_ratio(
        values.sizes - values.sorted().run_lengths()[0].sizes, values.sizes
    )


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute features for a batch of texts, keyed by name. All are 0 for an empty text."""
    text_bytes = RaggedArray.of_texts(texts)
    classes = classify_characters(text_bytes, _classify_character)
    characters = text_bytes.holding(classes).where(text_bytes.values & 0xC0 != 0x80)
    class_counts = [
        characters.holding(characters.values == class_id).reduce(np.add, np.int32)
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    word_spans = Spans.of_runs(text_bytes, classes > _LINE_BREAK)
    words = word_spans.hashes()
    word_lengths = word_spans.ends - word_spans.starts
    distinct_words, word_counts = words.sorted().run_lengths()
    lines = Spans.of_runs(text_bytes, classes != _LINE_BREAK).hashes()
    is_repeated_byte = text_bytes.values == np.roll(text_bytes.values, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.where(mask).sizes, words.sizes)

    return {
        **{
            f"{name}_share": _safe_ratio(n, characters.sizes)
            for name, n in zip(_CHARACTER_CLASSES, class_counts)
        },
        "words": words.sizes,
        "mean_word_bytes": _safe_ratio(
            words.holding(word_lengths).reduce(np.add), words.sizes
        ),
        "longest_word_bytes": words.holding(word_lengths).reduce(np.maximum),
        "short_word_share": word_fraction((word_lengths >= 2) & (word_lengths <= 3)),
        "capital_word_share": word_fraction(classes[word_spans.starts] == _UPPER),
        "non_letter_word_share": word_fraction(classes[word_spans.starts] > _UPPER),
        "words_per_sentence": _safe_ratio(words.sizes, class_counts[_SENTENCE_END]),
        "words_per_line": _safe_ratio(words.sizes, lines.sizes),
        "distinct_word_share": _safe_ratio(distinct_words.sizes, words.sizes),
        "top_word_share": _safe_ratio(
            distinct_words.holding(word_counts).reduce(np.maximum), words.sizes
        ),
        "stutter_share": _safe_ratio(
            words.sizes - words.run_lengths()[0].sizes, words.sizes
        ),
        "repeated_phrase_share": _duplicate_fraction(shingles(words, 3)),
        "repeated_line_share": _duplicate_fraction(lines),
        "doubled_byte_share": _safe_ratio(
            text_bytes.where(is_repeated_byte & ~text_bytes.breaks[:-1]).sizes,
            text_bytes.sizes,
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 50_000,
    settings: TreeSettings = TreeSettings(),
) -> Forest:
    """Train a binary classifier on at most ``max_training_rows`` labelled documents.

    Features are computed on the executors, so no text is collected to the driver. Null labels and
    labels with no matching document are ignored, an ID with both labels counts as 1, and duplicate
    document rows are separate examples. With no training data, every score is 0.5.
    """
    feature_names = list(compute_text_features(pa.array([""])))
    schema = ", ".join(f"{name} double" for name in feature_names)
    sample = sample_labelled_docs(docs, labels, label_col, max_training_rows)
    examples = with_computed_columns(
        sample, sanitized_text(), lambda texts: _build_feature_matrix(texts).T, schema
    )
    table = (
        examples.drop("text")
        .orderBy("doc_id", *feature_names)
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.column_stack([table[name].to_numpy() for name in feature_names])
    return fit_forest(features, table["label"].to_numpy(), settings)


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add or replace a ``score`` column with the probability that ``text`` has label 1.

    The score depends only on the text, and null text is treated as empty. Returns one row per input
    row, including duplicates, without a shuffle. Task memory is roughly a dozen times the size of
    the task's longest text.
    """

    def predict_batch(texts: pa.Array) -> ColumnArrays:
        return [forest.probabilities(_build_feature_matrix(texts))]

    return with_computed_columns(docs, sanitized_text(), predict_batch, "score double")
