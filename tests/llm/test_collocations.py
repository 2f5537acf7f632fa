"""Test collocation extraction against brute-force n-gram counts. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import collocations, queries
from shelfcast.llm.collocations import PhraseSettings, find_collocations
from shelfcast.llm.hat_trie import HatTrie
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, add_conflicting_columns
from tests.support import assert_same_rows, get_data_folder, collect_rows, table

SCHEMA = "lang string, text string"


def iter_ngrams(words, max_words):
    offsets = range(len(words) + 1)
    return (
        tuple(words[a:b]) for a in offsets for b in offsets[a + 1 : a + max_words + 1]
    )


def brute_force_collocations(rows, settings):
    counts_by_lang, ranking = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(words, settings.max_words)
            )
    for lang, counts in counts_by_lang.items():
        total = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            words
            for words in counts
            if words[1:] and counts[words] >= settings.min_count
        }
        absorbed = {
            subphrase
            for words in frequent
            for subphrase in iter_ngrams(words, len(words) - 1)
            if 100 * counts[words] >= settings.absorbed_percent * counts[subphrase]
        }
        scored = []
        for words in frequent - absorbed:
            split_counts = [
                (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            ]
            scores = [
                1000 * counts[words] * total // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (-min(scores), -counts[words], b" ".join(words), weakest_split)
            )
        for rank, (score, count, phrase, weakest_split) in enumerate(
            sorted(scored)[: settings.top], 1
        ):
            ranking.append(
                (lang, rank, phrase.decode(), -count, *weakest_split, total, -score)
            )
    return ranking


def generate_corpus(count):
    rng = Random(0)
    tokens = [
        *generate_words(rng, 30),
        "New York",
        "as well as",
        "É",
        "é",
        "😀",
        "～",
        *".,\n?\t",
    ]
    texts = (
        " ".join(rng.choices(tokens, k=60) + generate_words(rng, 3))
        for _ in range(count)
    )
    return [(rng.choice(["en", "en", "de", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize("largest", [40, 2**62])
def test_trie_bursts_and_matches_counter(largest):
    rng = np.random.default_rng(0)
    keys = rng.integers(largest, size=50)[rng.zipf(1.8, (20_000, 4)) % 50]
    trie = HatTrie(4, keys.dtype, slots=64)
    for batch in np.array_split(keys, 7):
        trie.add(batch)
    distinct_keys, counts = trie.items()
    assert trie.depth > 2
    assert list(zip(map(tuple, distinct_keys), counts)) == sorted(
        Counter(map(tuple, keys)).items()
    )


@pytest.mark.parametrize(
    "settings",
    [
        PhraseSettings(min_count=3, top=300),
        PhraseSettings(
            min_count=2, max_words=3, absorbed_percent=60, listed_words=9, trie_slots=1
        ),
        PhraseSettings(min_count=2, listed_words=180),
        PhraseSettings(min_count=3, filter_cells=1),
        PhraseSettings(min_count=3, max_words=2),
    ],
)
def test_ranks_scores_and_ties_match_brute_force(spark, settings):
    rows = generate_corpus(300)
    result_df = find_collocations(table(spark, rows, SCHEMA), settings)
    assert_same_rows(result_df, brute_force_collocations(rows, settings))


def test_skewed_bigram_prefix_respects_partition_size_limit(
    spark, as_if_large, monkeypatch
):
    partition_sizes = []
    original_apply = collocations.apply_to_groups

    def spy_apply(runs, *args):
        partition_sizes.extend(
            size
            for _, size in collect_rows(runs.groupBy("partition").agg(F.sum("entries")))
        )
        return original_apply(runs, *args)

    monkeypatch.setattr(collocations, "apply_to_groups", spy_apply)
    rng = Random(1)
    rows = [("en", " of the ".join(generate_words(rng, 12))) for _ in range(200)]
    settings = PhraseSettings(min_count=3, max_words=4, partition_entries=150)
    result_df = find_collocations(table(spark, rows, SCHEMA), settings)
    assert_same_rows(result_df, brute_force_collocations(rows, settings))
    assert max(partition_sizes) <= settings.partition_entries


def test_spills_only_phrases_made_of_frequent_bigrams(spark, monkeypatch):
    spilled_by_depth = {}
    original_frequent_phrases = collocations._frequent_phrases

    def spy_frequent_phrases(runs, depth, settings):
        spilled_by_depth[depth] = runs.agg(F.sum("entries")).first()[0]
        return original_frequent_phrases(runs, depth, settings)

    monkeypatch.setattr(collocations, "_frequent_phrases", spy_frequent_phrases)
    rng = Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = [
        ("en", " ".join([*rng.choices(words, k=50), "as well as"])) for _ in range(400)
    ]
    settings = PhraseSettings(min_count=20)
    result_df = find_collocations(table(spark, rows, SCHEMA), settings)
    assert_same_rows(result_df, brute_force_collocations(rows, settings))
    assert 0 < spilled_by_depth[3] < spilled_by_depth[2] / 100


def test_skewed_trigram_prefix_is_repartitioned(spark, monkeypatch):
    depths = []
    original_frequent_phrases = collocations._frequent_phrases

    def spy_frequent_phrases(runs, depth, settings):
        depths.append(depth)
        return original_frequent_phrases(runs, depth, settings)

    monkeypatch.setattr(collocations, "_frequent_phrases", spy_frequent_phrases)
    rows = [("en", f"one of the w{i % 400}") for i in range(1300)]
    settings = PhraseSettings(min_count=3, max_words=4, partition_entries=150)
    result_df = find_collocations(table(spark, rows, SCHEMA), settings)
    assert_same_rows(result_df, brute_force_collocations(rows, settings))
    assert depths == [2, 3, 4]


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**14 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    count = 10**13 + 9
    schema = "ids array<long>, count long, lang string, word string, n_words long"
    words_df = table(
        spark, [([1], left, "en", "a", total), ([2], right, "en", "b", total)], schema
    )
    phrases_df = table(spark, [([1, 2], count)], "ids array<long>, count long")
    expected = (
        "en",
        "a b",
        count,
        left,
        right,
        total,
        1000 * count * total // (left * right),
    )
    assert collect_rows(
        collocations._score_phrases(phrases_df, words_df, PhraseSettings())
    ) == [expected]


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    settings = PhraseSettings(min_count=2)
    result_df = find_collocations(
        add_conflicting_columns(table(spark, rows, SCHEMA)), settings
    )
    assert_same_rows(result_df, brute_force_collocations(rows, settings))


def test_empty_input_returns_no_phrases(spark):
    assert find_collocations(table(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        find_collocations(
            table(spark, [], SCHEMA), replace(PhraseSettings(), max_words=1)
        )


def test_sample_documents_match_brute_force(spark):
    data_dir = get_data_folder("sf0.01")
    rows = collect_rows(
        queries.read(spark, data_dir, "documents").select("lang", "text")
    )
    result_df = queries.top_collocations(spark, data_dir)
    expected = brute_force_collocations(rows, PhraseSettings())
    assert expected and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
    assert_same_rows(result_df, expected)
