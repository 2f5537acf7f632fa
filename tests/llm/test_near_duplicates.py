"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from shelfcast.llm import frames, near_duplicates, queries
from shelfcast.llm.links import LINKS_PER_TASK_SETTING
from shelfcast.llm.near_duplicates import (
    LshForestSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_connected_components,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_rows,
    session_settings,
    shuffled_columns,
    stop,
    table,
)

SMALL_BLOCKS = LshForestSettings(threshold=0.85, tile_sets=40)


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts, percent=85):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    links = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = find_connected_components(shingle_sets, links)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def assert_matches_brute_force(spark, texts, settings=SMALL_BLOCKS):
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, texts)), settings
    )
    assert_same_rows(
        result_df.drop("n_rows"), brute_force_clusters(dict(enumerate(texts)))
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{rng.randrange(10**9)}"
    return words


def test_sample_documents_match_brute_force(spark):
    data_dir = get_data_folder("sf0.01")
    texts = dict(
        collect_rows(
            queries.read(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir), brute_force_clusters(texts)
    )


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [word + "x" for word in words]
    threshold_cases = [words, words[:89], other_words, other_words[:88]]
    short_texts = [
        "One  two",
        "one\ttwo\n",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        "a b\x00",
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS * 2, *short_texts, *map(" ".join, threshold_cases)]
    )


def test_finds_dense_star_and_chain_clusters_across_many_tasks(spark, as_if_large):
    rng = Random(0)
    cluster_base, star_centre, template, chain = (
        generate_words(rng, 200) for _ in range(4)
    )
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(250)
    ]
    texts += [
        star_centre,
        *(apply_random_edits(rng, star_centre, 3) for _ in range(150)),
    ]
    texts += [template + generate_words(rng, rng.randint(14, 60)) for _ in range(150)]
    texts += [chain := apply_random_edits(rng, chain, 3) for _ in range(80)]
    rng.shuffle(texts)
    many_tasks_conf = {
        LINKS_PER_TASK_SETTING: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with session_settings(spark, many_tasks_conf):
        assert_matches_brute_force(spark, list(map(" ".join, texts)))


def test_finds_isolated_pair_among_documents_sharing_its_passage(spark, as_if_large):
    def make_text(text_id, num_unique_words):
        passage = [f"w{pos}" for pos in range(204)]
        return " ".join(
            passage + [f"own{text_id}x{pos}" for pos in range(num_unique_words)]
        )

    # This pair's labels diverge early in every LSH tree, so a small corpus can fill the window between them.
    pair = [make_text(0, 0), make_text(12164, 49)]
    distractors = {doc_id: make_text(doc_id, 200) for doc_id in range(2, 3000)}
    expected = brute_force_clusters(dict(enumerate(pair)), percent=80)
    assert [is_canonical for *_, is_canonical in expected] == [True, False]
    docs_df = documents(spark, [*pair, *distractors.values()])
    result_df = find_near_duplicates(docs_df, LshForestSettings(neighbours=2)).drop(
        "n_rows"
    )
    assert_same_rows(
        result_df, expected + [(doc_id, 400, doc_id, True) for doc_id in distractors]
    )


def test_dense_regions_within_one_cluster_skip_further_processing(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_open_families", stop)
    rng = Random(2)
    originals = [generate_words(rng, 300) for _ in range(2)]
    assert_matches_brute_force(
        spark, [" ".join(apply_random_edits(rng, words, 1)) for words in originals * 60]
    )


def test_clusters_sharing_a_passage_are_not_merged(spark, monkeypatch):
    group_sizes = []
    original_exact_components = near_duplicates._exact_components

    def spy_exact_components(members, settings):
        group_sizes.extend(
            count for _, count in collect_rows(members.groupBy("group").count())
        )
        return original_exact_components(members, settings)

    monkeypatch.setattr(near_duplicates, "_exact_components", spy_exact_components)
    rng = Random(3)
    passage = generate_words(rng, 200)
    originals = [passage + generate_words(rng, 130) for _ in range(100)]
    copies = [apply_random_edits(rng, words, 1) for words in originals[:3] * 30]
    assert_matches_brute_force(spark, list(map(" ".join, originals + copies)))
    assert sorted(group_sizes)[-4:] == [1, 31, 31, 31]


@pytest.mark.parametrize("own_words", [1, 25])
def test_uniformly_similar_documents_skip_pairwise_comparison(
    spark, monkeypatch, own_words
):
    probe_counts = []
    original_compare = near_duplicates.compare_in_tiles

    def spy_compare(members, *args):
        probe_counts.append(members.where("is_probe").count())
        return original_compare(members, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy_compare)
    template = " ".join(generate_words(Random(1), 200))
    suffixes = [
        " ".join(f"own{doc_id}x{pos}" for pos in range(own_words))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, [f"{template} {suffix}" for suffix in suffixes])
    assert probe_counts == [0]


@pytest.mark.parametrize("second_id", [1, 2])
def test_signatures_are_shuffled_by_id_only_if_ids_are_duplicated(
    spark, stored_frames, second_id
):
    texts_df = table(
        spark, [(1, "one text"), (second_id, "another text")], "id long, text string"
    )
    signatures_df = near_duplicates._compute_signatures(texts_df, LshForestSettings())
    assert_same_rows(
        signatures_df.select("id", "n_rows"), list(Counter([1, second_id]).items())
    )
    assert any(map(shuffled_columns, stored_frames)) == (second_id == 1)


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, as_if_large, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", broadcast_ids)
    text, other_text = (
        " ".join(generate_words(Random(seed), 100)) for seed in range(2)
    )
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, (None, text)], "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(5,), (8,), (9,), (10,), (None,)]
    )
