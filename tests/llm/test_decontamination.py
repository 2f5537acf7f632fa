"""Test benchmark leak detection against a reference edit distance, using synthetic items and edits."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, queries
from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    find_short_items,
)
from shelfcast.llm.edit_hashing import find_best_matches, embed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    generate_words,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_rows,
    session_settings,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def corrupt_words(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos, (deleted, inserted) = rng.randrange(len(words)), rng.choice(
            ["10", "01", "11"]
        )
        words[pos : pos + int(deleted)] = ["typo"] * int(inserted)
    return words


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1))
def test_best_match_is_span_with_minimum_edit_distance(pairs):
    columns = [
        RaggedArray.of_lists(pa.array(values, pa.list_(pa.int64())))
        for values in zip(*pairs)
    ]
    for (pattern, text), (distance, start, end) in zip(
        pairs, find_best_matches(*columns).T, strict=True
    ):
        assert distance == edit_distance(pattern, text, anywhere=True)
        assert distance == edit_distance(pattern, text[start:end])


def test_embedding_maps_shift_to_small_hamming_distance():
    symbols = np.random.default_rng(0).integers(1, 2**64, 129, np.uint64)
    original, shifted, unrelated = embed(
        np.array([symbols[:64], symbols[1:65], symbols[65:]]), 50
    ).T
    assert (original != shifted).mean() < 0.35
    assert (original != unrelated).mean() > 0.9


def test_edited_copies_meet_target_recall_with_exact_distances(spark, as_if_large):
    rng = Random(0)
    items = [
        generate_words(rng, length)
        for length in [5, 8, 10, 15, 20, 33, 50, 64, 65, 150]
    ]
    texts, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        num_edits = len(item) // 5 + rng.choice([0, 0, 0, 3])
        prefix, suffix = (generate_words(rng, rng.choice([0, 1, 40])) for _ in range(2))
        texts.append(prefix + corrupt_words(rng, item, num_edits) + suffix)
        if (distance := edit_distance(item, texts[-1], anywhere=True)) <= len(
            item
        ) // 5:
            expected.add((doc_id, doc_id % len(items), distance))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = collect_rows(
        find_leaks(documents(spark, map(" ".join, texts)), benchmark_df)
    )
    assert {leak[:3] for leak in leaks} <= expected
    assert len(leaks) >= 0.98 * len(expected) > 400
    for doc_id, item, num_edits, start, num_words in leaks:
        assert (
            edit_distance(items[item], texts[doc_id][start : start + num_words])
            == num_edits
        )


def test_templated_items_match_all_pairs_comparison(spark):
    rng = Random(4)
    template = generate_words(rng, 12)
    items = [template + generate_words(rng, 2 + i) for i in range(12)]
    edited_items = [
        corrupt_words(rng, rng.choice(items), rng.randrange(7)) for _ in range(150)
    ]
    texts = [
        generate_words(rng, 3) + words + generate_words(rng, 3)
        for words in edited_items
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := edit_distance(item, text, anywhere=True)) <= len(item) // 5
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = collect_rows(
        find_leaks(documents(spark, map(" ".join, texts)), benchmark_df)
    )
    assert {leak[:3] for leak in leaks} <= expected
    assert len(leaks) >= 0.98 * len(expected) > 100


@pytest.mark.parametrize(("spellings", "most"), [(10**6, 20), (1, 400 * 400 // 100)])
def test_shared_template_does_not_cause_cartesian_product(
    spark, monkeypatch, spellings, most
):
    original_verified = decontamination._verified
    candidate_counts = []

    def spy_verified(pairs, match_settings):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, match_settings)

    monkeypatch.setattr(decontamination, "_verified", spy_verified)
    rng = Random(5)
    template = generate_words(rng, 21)
    # With spellings=1, a quarter of the suffix words come from just 17 values, so texts overlap by chance.
    suffixes = [
        [f"{x}{rng.randrange(spellings)}" for x in generate_words(rng, 12)]
        for _ in range(780)
    ]
    texts = [" ".join(template + words) for words in suffixes]
    benchmark_df = table(spark, enumerate(texts[:400]), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents(spark, texts[380:]), benchmark_df)
    assert_same_rows(
        leaks_df, [(doc_id, 380 + doc_id, 0, 0, 33) for doc_id in range(20)]
    )
    assert candidate_counts[0] <= most


def test_short_items_match_exactly_and_leak_only_on_full_text_match(spark):
    items = [
        (1, "red old mill"),
        (2, "Red, old mill!"),
        (3, "yes"),
        (4, "old mill"),
        (5, "?"),
    ]
    texts = [
        "Red old mill.",
        "the red old mill, yes yes",
        "red new mill",
        "old",
        "mill",
        None,
    ]
    result_df = find_short_items(
        documents(spark, texts).coalesce(1), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "item_id", "n_items", "first_word", "n_words", "is_whole"
        ),
        [
            *[(0, 1, 2, 0, 3, True), (0, 4, 1, 1, 2, False)],
            *[(1, 1, 2, 1, 3, False), (1, 4, 1, 2, 2, False), (1, 3, 1, 4, 1, False)],
        ],
    )


def test_passage_shared_by_many_documents_is_verified_once(
    spark, as_if_large, monkeypatch
):
    original_verified = decontamination._verified
    candidate_counts = []

    def spy_verified(pairs, match_settings):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, match_settings)

    monkeypatch.setattr(decontamination, "_verified", spy_verified)
    rng = Random(1)
    passage = generate_words(rng, 100)
    texts = [" ".join(generate_words(rng, i) + passage) for i in range(300)]
    benchmark_df = table(spark, [(7, " ".join(passage[40:60]))], BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)
    assert_same_rows(leaks_df, [(i, 7, 0, i + 40, 20) for i in range(300)])
    assert candidate_counts == [1]


def test_skewed_item_verification_is_balanced_across_partitions(
    spark, as_if_large, monkeypatch
):
    partition_sizes = []
    original_verified = decontamination._verified

    def spy_verified(pairs, *args):
        partition_sizes.extend(
            count
            for _, count in collect_rows(pairs.groupBy(F.spark_partition_id()).count())
        )
        return original_verified(pairs, *args)

    monkeypatch.setattr(decontamination, "_verified", spy_verified)
    rng = Random(3)
    item = generate_words(rng, 30)
    texts = [
        " ".join(generate_words(rng, 20) + item + generate_words(rng, 20))
        for _ in range(400)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        leaks_df = find_leaks(
            documents(spark, texts),
            table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA),
        )
    assert_same_rows(leaks_df, [(doc_id, 1, 0, 20, 30) for doc_id in range(400)])
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_handles_edge_case_documents_and_items(spark):
    question = "Which Straße leads to the old mill?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "本語のテキ"),
    ]
    items.append((None, "word word word word word"))
    noisy_text = (
        f"{'filler ' * 100_000}{question.upper().replace(' ', '*** ')} {question}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, noisy_text),
        (20, noisy_text),
        (None, question),
    ]
    rows += [(21, "Which Straße leads"), (22, "to the old mill?")]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string")
    ).coalesce(1)
    benchmark_df = add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    expected = [(8, 5, 0, 5, 5), (10, None, 0, 0, 5), (20, 1, 0, 100_000, 7)]
    assert_same_rows(find_leaks(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        clean_df, docs_df.where("doc_id IS NULL OR doc_id NOT IN (4, 8, 10, 20)")
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, ["some words here"]), table(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_sample_documents_are_flagged_iff_they_contain_an_item(spark):
    def read_tokenized(table_name):
        rows = collect_rows(queries.read(spark, get_data_folder("sf0.01"), table_name))
        return {row[0]: re.findall(r"\w+", row[1].casefold()) for row in rows}

    trimmed_items = [
        " ".join(words[1:-1]) for words in read_tokenized("benchmark").values()
    ]
    expected = [
        (doc_id, any(item in " ".join(words) for item in trimmed_items))
        for doc_id, words in read_tokenized("documents").items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    flags_df = queries.benchmark_leaks(spark, get_data_folder("sf0.01")).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(flags_df, expected)
