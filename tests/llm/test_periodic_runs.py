"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

import re
import tracemalloc
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import periodic_runs
from shelfcast.llm.periodic_runs import collapse_runs
from shelfcast.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, shuffled_columns


def brute_force(text, min_repeats=4, min_words=6):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(group))
            if is_equal and length + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, length + period), period)
            start += length
    runs = sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )
    dropped_positions = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    run_records = [
        dict(start=start, length=length, period=period)
        for start, period, length in runs
    ]
    return (
        len(words),
        run_records,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(0, 3))
    repeated_words = generate_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
    return repeated_words + generate_nested_repeats(rng, rng.randrange(depth))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(2, 4), max_size=3), st.integers(1, 6)),
        max_size=8,
    )
)
def test_longest_common_extensions_match_brute_force(repetitions):
    sequence = [
        0,
        *(symbol for pattern, count in repetitions for symbol in pattern * count),
        1,
    ]
    grammar = Grammar(np.array(sequence))
    pairs = np.triu_indices(len(sequence), 1)
    for direction, step in [(FORWARD, 1), (BACKWARD, -1)]:
        expected = [
            len(commonprefix([sequence[a::step], sequence[b::step]]))
            for a, b in zip(*pairs)
        ]
        assert grammar.extensions(*pairs, direction).tolist() == expected


def test_repetitive_sequence_has_small_and_shallow_grammar():
    grammar = Grammar(np.array([0, *[2, 3, 3, 4, 2, 4] * 100_000, 1]))
    assert grammar.symbols < 50 and grammar.rounds < 100


@pytest.mark.parametrize("limits", [(4, 6), (2, 2), (3, 10)])
def test_collapses_nested_and_overlapping_runs(spark, limits):
    rng = Random(0)
    texts = [
        rng.choice([" ", "\n\t"]).join(generate_nested_repeats(rng, i % 4))
        for i in range(600)
    ]
    result_df = collapse_runs(documents(spark, texts), *limits)
    expected = [(i, *brute_force(text, *limits)) for i, text in enumerate(texts)]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "runs", "collapsed"), expected
    )


@pytest.mark.parametrize("tests_at_once", [1, 7, 100])
def test_runs_are_independent_of_grid_chunk_size(monkeypatch, tests_at_once):
    monkeypatch.setattr(periodic_runs, "_TESTS_AT_ONCE", tests_at_once)
    rng = Random(1)
    texts = [" ".join(generate_nested_repeats(rng, i % 4)) for i in range(100)]
    word_counts, runs, collapsed = periodic_runs._collapse_batch(pa.array(texts), 4, 6)
    actual = zip(
        word_counts, runs.to_pylist(), map(bytes.decode, collapsed.to_pylist())
    )
    assert list(actual) == list(map(brute_force, texts))


def test_single_repeated_word_uses_linear_memory():
    texts = pa.array(["a " * 500_000])
    tracemalloc.start()
    runs = periodic_runs._collapse_batch(texts, 4, 6)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.to_pylist() == [[{"start": 0, "length": 500_000, "period": 1}]]
    assert peak_bytes < 100 * texts.nbytes


def test_handles_edge_cases_duplicate_rows_and_document_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        *["x x x x x"] * 2,
        "x x x x x x",
        "a b a b a b a",
        "b a " * 4,
    ]
    result_df = collapse_runs(
        add_conflicting_columns(documents(spark, texts).coalesce(1))
    )
    assert not shuffled_columns(result_df)
    expected = [("extra", *brute_force(text)) for text in texts]
    assert (
        collect_rows(
            collapse_runs(result_df).select("words", "n_words", "runs", "collapsed")
        )
        == expected
    )
    assert collapse_runs(documents(spark, [])).isEmpty()


def test_collapses_very_long_runs(spark):
    pattern = " ".join(f"w{i}" for i in range(50_000))
    result_df = collapse_runs(
        documents(spark, [EDGE_CASE_TEXTS[-1], f"first {f'{pattern} ' * 4}w0 last"])
    )
    assert_same_rows(
        result_df.select("runs", "collapsed"),
        [
            ([{"start": 0, "length": 300_000, "period": 1}], "word"),
            (
                [{"start": 1, "length": 200_001, "period": 50_000}],
                f"first {pattern} last",
            ),
        ],
    )
