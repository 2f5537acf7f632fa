"""Detect periodic runs of repeated words, as found in spam and looping model output.

In a run of period q, many consecutive words equal the word q positions later. It is enough to probe
positions at a stride of that many words, so the number of probes for all periods of n words is a
harmonic sum, about n log n. When a probe matches, a run-length grammar of the text gives the exact
longest common extension in both directions, in logarithmic time regardless of the run's length. No
suffix array is built.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import RaggedArray, Spans, sizes_to_offsets
from shelfcast.llm.frames import ColumnArrays, sanitized_text, with_computed_columns
from shelfcast.llm.recompression import BACKWARD, FORWARD, Grammar

_RUN_FIELDS = ["start", "length", "period"]
_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_TESTS_AT_ONCE = 2**16


def _iter_trial_batches(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe's trial index and its index within that trial, in batches of bounded size.

    A trial checks one period in one text, and ``sizes`` holds the number of probes per trial.
    """
    offsets = sizes_to_offsets(sizes)
    for start in range(0, offsets[-1], _TESTS_AT_ONCE):
        end = min(start + _TESTS_AT_ONCE, offsets[-1])
        first, last = np.searchsorted(offsets, [start, end - 1], "right") - 1
        counts = np.diff(offsets[first : last + 2].clip(start, end))
        trial_ids = np.arange(first, last + 1).repeat(counts)
        yield trial_ids, np.arange(start, end) - offsets[trial_ids]


def _deduplicate_runs(found: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and length, keeping the first occurrence.

    A run is detected at several positions and at multiples of its period, but its smallest period
    always comes first.
    """
    return found[:, np.unique(found[0] << 32 | found[1], return_index=True)[1]]


def _find_runs(words: RaggedArray, min_repeats: int, min_words: int) -> np.ndarray:
    """Return each run's start (across all texts), length and period, sorted by start and period."""
    # Surround each text with unique sentinels so that extensions stop at text boundaries.
    sentinels = np.arange(len(words) + 1)
    symbols = np.insert(words.values + len(sentinels), words.offsets, sentinels)
    grammar = Grammar(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]

    trials = RaggedArray.counting(words.sizes // min_repeats)
    periods = trials.values + 1
    text_offsets = (words.offsets + sentinels)[trials.rows]
    strides = np.maximum(min_words, min_repeats * periods) - periods
    for trial_ids, probe_indices in _iter_trial_batches(
        (words.sizes[trials.rows] - periods) // strides
    ):
        positions = text_offsets[trial_ids] + (probe_indices + 1) * strides[trial_ids]
        matches = np.flatnonzero(
            symbols[positions] == symbols[positions + periods[trial_ids]]
        )
        positions = positions[matches]
        trial_ids = trial_ids[matches]
        lags = periods[trial_ids]
        forward = grammar.extensions(positions, positions + lags, FORWARD)
        backward = grammar.extensions(positions - 1, positions + lags - 1, BACKWARD)
        runs = np.array(
            [
                positions - backward - trials.rows[trial_ids] - 1,
                backward + forward + lags,
                lags,
            ]
        )
        run_batches.append(
            _deduplicate_runs(runs[:, backward + forward >= strides[trial_ids]])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _collapse_batch(texts: pa.Array, min_repeats: int, min_words: int) -> ColumnArrays:
    text_bytes = RaggedArray.of_texts(texts)
    is_space = (text_bytes.values == 0x20) | (
        (text_bytes.values >= 0x09) & (text_bytes.values <= 0x0D)
    )
    vocabulary, words = Spans.of_runs(text_bytes, ~is_space).dictionary()
    starts, lengths, periods = _find_runs(words, min_repeats, min_words)

    coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    retained_ids = words.where(coverage_deltas.cumsum()[:-1] == 0)
    retained_words = retained_ids.holding(
        vocabulary.take(retained_ids.values)
    ).to_lists()

    runs = RaggedArray(starts, np.searchsorted(starts, words.offsets))
    fields = [starts - words.offsets[runs.rows], lengths, periods]
    runs = runs.holding(pa.StructArray.from_arrays(fields, _RUN_FIELDS))
    return [
        words.sizes,
        runs.to_lists(),
        pc.binary_join(retained_words, pa.scalar(b" ", vocabulary.type)),
    ]


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``runs`` and ``collapsed`` for each full ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic sequence
    of words, reported with its smallest ``period``, whose ``length`` is at least ``min_words``
    words and ``min_repeats`` periods. Runs may overlap or nest, and are sorted by their zero-based
    ``start``, then by period. ``collapsed`` joins the words with spaces, omitting those that fall
    after the first period of any run.

    A null text is treated as empty. Each input row, including duplicates, produces one output row,
    and there is no shuffle. A task needs memory of about 20 times the size of its longest text, or
    up to 100 times if the words are single letters.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    collapse = partial(_collapse_batch, min_repeats=min_repeats, min_words=min_words)
    return with_computed_columns(docs, sanitized_text(), collapse, _SCHEMA)
