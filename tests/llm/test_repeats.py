"""Tests for repeated substring removal against a brute-force reference. All texts are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import queries, repeats
from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.prefix_free import PrefixFreeParser
from shelfcast.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, collect_rows, table

TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0a"), min_size=20, max_size=50).map(bytes), min_size=1
)


def brute_force_repeats(rows, size=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_repeat, repeat_end = [], 0
        for i in range(len(text)):
            repeat_end = i + size if counts[text[i : i + size]] > 1 else repeat_end
            is_repeat.append(i < repeat_end)
        runs = [
            list(run) for _, run in groupby(range(len(text)), is_repeat.__getitem__)
        ]
        spans = [
            {"start": run[0], "length": len(run)} for run in runs if is_repeat[run[0]]
        ]
        cleaned = bytes(
            byte for byte, is_removed in zip(text, is_repeat) if not is_removed
        )
        results.append((doc_id, len(text), spans, cleaned))
    return results


def assert_matches_brute_force(spark, texts, size=200, **options):
    actual = remove_repeats(documents(spark, texts), size, **options)
    assert_same_rows(actual, brute_force_repeats(list(enumerate(texts)), size))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_phrase_length_is_bounded_and_suffixes_are_prefix_free(texts):
    parser = PrefixFreeParser(20)
    text_bytes = RaggedArray.of_texts(pa.array(texts))
    phrases = parser.phrases(text_bytes)
    assert (phrases.ends - phrases.starts).max() <= parser.gap + parser.width
    is_last = phrases.by_text(phrases.starts).breaks[1:]
    suffixes = {
        text_bytes.values[offset:end].tobytes()
        for start, end in zip(phrases.starts[~is_last], phrases.ends[~is_last])
        for offset in range(start, end - parser.width)
    }
    assert not any(
        later.startswith(earlier) for earlier, later in pairwise(sorted(suffixes))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_corpus_order_sorts_suffixes_and_flags_equal_prefixes(texts):
    texts += [b"a" + text[:25] + b"\0a" for text in texts]
    text_bytes = RaggedArray.of_texts(pa.array(texts))
    select_all = np.full(len(texts), -1)
    rows, offsets, are_equal = PrefixFreeParser(20).corpus_order(text_bytes, select_all)
    suffixes = [texts[row][offset:] for row, offset in zip(rows, offsets)]
    assert len(suffixes) >= len(texts) and suffixes == sorted(suffixes)
    assert list(are_equal) == [
        first[:20] == second[:20] for first, second in pairwise(suffixes)
    ]


@pytest.mark.parametrize("size", [11, 40, 200, 333])
def test_passages_near_minimum_length(spark, size):
    rng = Random(size)
    source = " ".join(generate_words(rng, 3000))
    texts = ["".join(rng.choices("ab", k=rng.randrange(3 * size))) for _ in range(20)]
    for _ in range(150):
        start = rng.randrange(len(source))
        length = size + rng.choice([-2, -1, 0, 1, 70, 300])
        padding = [
            "".join(rng.choices("XYé", k=rng.choice([0, 1, 90]))) for _ in range(2)
        ]
        texts.append(source[start : start + length].join(padding))
    assert_matches_brute_force(spark, [source, *texts], size)


def test_matches_can_overlap_but_do_not_cross_documents(spark):
    passage = " ".join(generate_words(Random(0), 200))[:300]
    adjacent_repeats = passage[:200].upper() + passage[100:].title()
    texts = [
        "a" * 200,
        "b" * 201,
        "xyz" * 67,
        "uvw" * 68,
        passage,
        passage[:150],
        passage[150:],
    ]
    texts += [adjacent_repeats, adjacent_repeats[:200], adjacent_repeats[200:]]
    span_counts = [len(row[2]) for row in brute_force_repeats(list(enumerate(texts)))]
    assert span_counts == [0, 1, 0, 1, 0, 0, 0, 1, 1, 1]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("piece_bytes", [37, 200, 1000])
def test_chunking_counts_each_window_exactly_once(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(repeats, "_PIECE_BYTES", piece_bytes)
    rng = Random(piece_bytes)
    source, unique = (rng.randbytes(3000).hex() for _ in range(2))
    passages = [source[i : i + 199 + i % 3] for i in range(0, len(source), 470)]
    assert_matches_brute_force(
        spark, [source, unique, *passages, "a" * 200, "b" * 201, f"x{'cd' * 900}y"]
    )


def test_long_single_byte_run_shuffles_few_rows(spark, monkeypatch):
    shuffle_row_counts = []
    map_groups = repeats.map_groups

    def map_groups_spy(df, *args, **kwargs):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args, **kwargs)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    actual = remove_repeats(documents(spark, [f"<{'a' * 4_000_000}>"]))
    assert collect_rows(actual) == [
        (0, 4_000_002, [{"start": 1, "length": 4_000_000}], b"<>")
    ]
    assert max(shuffle_row_counts) < 100


def test_passage_in_every_document_does_not_cause_skew(spark, as_if_large, monkeypatch):
    max_group_sizes = []
    map_groups = repeats.map_groups

    def map_groups_spy(df, key, *args, **kwargs):
        max_group_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return map_groups(df, key, *args, **kwargs)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    rng = Random(1)
    passage = " ".join(generate_words(rng, 100))
    texts = [
        passage.join(rng.randbytes(60).hex() for _ in range(2)) for _ in range(600)
    ]
    assert_matches_brute_force(spark, texts + [passage] * 600, block_rows=4)
    assert (
        max_group_sizes[0] <= spark.sparkContext.defaultParallelism
        and max_group_sizes[1] < 300
    )


def test_handles_edge_case_rows(spark):
    passage, other = (" ".join(generate_words(Random(seed), 100)) for seed in range(2))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (21, other),
        (21, f"{passage} and more"),
    ]
    rows += [(None, f"first {passage}"), (None, None), (0, "short"), (0, "short")]
    docs = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    assert_same_rows(remove_repeats(docs), brute_force_repeats(rows))


def test_handles_empty_or_short_input_and_rejects_small_min_bytes(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, ["short", None])
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_bytes=5)


def test_query_matches_brute_force_on_sample_documents(spark):
    folder = get_data_folder("sf0.001")
    rows = collect_rows(
        queries.read(spark, folder, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, size, size - len(cleaned), len(spans), sha256(cleaned).hexdigest())
        for doc_id, size, spans, cleaned in brute_force_repeats(rows)
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, folder), expected)
