"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np

from shelfcast.llm import embeddings, queries
from shelfcast.llm.embeddings import PassSettings, find_near_duplicate_vectors
from tests.llm.support import find_connected_components, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_folder,
    to_pandas,
    collect_rows,
    session_settings,
    table,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_sample_vectors_with_injected_duplicates_match_brute_force(spark, tmp_path):
    rows = sorted(
        collect_rows(queries.read(spark, get_data_folder("sf0.001"), "embeddings"))
    )
    sample = np.array([row[1] for row in rows])
    neighbours = rotate_vectors(
        np.random.default_rng(0),
        normalize_vectors(sample[[*range(40), *range(10)]]),
        0.95,
    )
    vectors = np.vstack([sample, neighbours, sample[:5]])
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        queries.near_duplicate_vectors(spark, str(tmp_path)),
        brute_force_clusters(vectors),
    )


def test_dense_vectors_meet_target_recall_without_quadratic_work(spark):
    settings = PassSettings(window=32, target_recall=0.95, passes_per_sort=40)
    window_counts = []
    for count in (1000, 5000):
        rng = np.random.default_rng(count)
        # Pairwise cosine similarity is about 0.75 across all vectors.
        cluster = rotate_vectors(
            rng, np.tile(np.eye(64)[0], (count, 1)), math.sqrt(0.75)
        )
        vectors = np.vstack(
            [cluster, rotate_vectors(rng, cluster[: count // 10], 0.905)]
        )
        vectors_df = table(
            spark, enumerate(vectors.tolist()), "id long, vector array<double>"
        )
        screened_df = embeddings._run_screening_passes(vectors_df, settings)
        window_counts.append(screened_df.select("id", "pass").distinct().count())
        links = collect_rows(
            embeddings._collect_links(vectors_df, screened_df, settings)
        )
        roots = find_connected_components(range(len(vectors)), links)
        is_detected = [roots[i] == roots[count + i] for i in range(count // 10)]
        assert np.mean(is_detected) >= settings.target_recall
    assert window_counts[1] <= 12 * window_counts[0]


def test_finds_pairs_in_dense_clusters_with_distinct_centroids(spark):
    rng = np.random.default_rng(5)
    # Pairwise cosine similarity is about 0.75 within each of the eight clusters.
    clusters = rotate_vectors(rng, np.tile(np.eye(128)[:8], (500, 1)), math.sqrt(0.75))
    vectors = np.vstack([clusters, rotate_vectors(rng, clusters[:400], 0.905)])
    settings = PassSettings(window=32, passes_per_sort=40)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), settings
    )
    actual = set(collect_rows(result_df))
    expected = set(brute_force_clusters(vectors))
    linked_rows = {row for row in expected if row[1]}
    assert len(linked_rows) == 800 and expected - linked_rows <= actual
    assert len(linked_rows & actual) >= settings.target_recall * len(linked_rows)


def test_vector_linked_to_one_member_joins_cluster(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(rng, np.tile(np.eye(64)[0], (1500, 1)), 0.98)
    vectors = np.vstack([cluster, rotate_vectors(rng, cluster[:20], 0.903)])
    settings = PassSettings(window=16, passes_per_sort=20)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), settings
    )
    expected = brute_force_clusters(vectors)
    assert sum(num_links == 1 for _, num_links, *_ in expected) >= 5
    assert_same_rows(result_df, expected)


def test_link_counts_are_exact_for_clusters_larger_than_window(spark, as_if_large):
    rng = np.random.default_rng(0)
    clusters = [
        normalize_vectors(rng.normal(size=(1, 32)))
        + noise * normalize_vectors(rng.normal(size=(size, 32)))
        for size, noise in [(300, 0.0), (300, 0.1), (300, 0.3), (2, 0.2), (300, 10.0)]
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, clusters[2][:40], 3 * clusters[1][:10]])
    )
    settings = PassSettings(window=32, passes_per_sort=8, block_rows=100)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), settings
    )
    assert_same_rows(result_df, brute_force_clusters(vectors))


def test_isolated_pairs_meet_recall_at_threshold_and_are_not_linked_below_it(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = (
        normalize_vectors(rng.normal(size=(4000, 64))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(4000) < 2000, 0.9001, 0.8999)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    settings = PassSettings(window=32, passes_per_sort=10)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), SCHEMA), settings
        )
        link_counts = (
            to_pandas(result_df).set_index("vec_id").sort_index().n_links.to_numpy()
        )
    assert link_counts[:2000].mean() >= 0.98
    assert link_counts[2000:4000].sum() == 0


def test_finds_isolated_pairs_in_dense_cluster_below_threshold(spark):
    rng = np.random.default_rng(3)
    # Pairwise cosine similarity is about 0.78 within the cluster.
    cluster = normalize_vectors(
        normalize_vectors(rng.normal(size=(1, 256)))
        + 0.53 * normalize_vectors(rng.normal(size=(3000, 256)))
    )
    base = cluster[:200]
    orthogonal = rng.normal(size=(200, 256))
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([cluster, 0.905 * base + math.sqrt(1 - 0.905**2) * orthogonal])
    settings = PassSettings(window=32, passes_per_sort=8)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), settings
    )
    actual = set(collect_rows(result_df))
    expected = set(brute_force_clusters(vectors))
    linked_rows = {row for row in expected if row[1]}
    assert len(linked_rows) == 400 and expected - linked_rows <= actual
    assert len(linked_rows & actual) >= settings.target_recall * len(linked_rows)


def test_byte_quantization_does_not_affect_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    # One dominant component increases the quantization error of all the others.
    base = normalize_vectors(
        rng.normal(size=(200, 64)) * np.where(rng.random((200, 64)) < 0.02, 30, 1)
    )
    orthogonal = rng.normal(size=(200, 64))
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = 0.9 + (np.resize([1, -1], 200) * np.geomspace(1e-12, 0.05, 200))[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = find_near_duplicate_vectors(vectors_df, PassSettings(window=800))
    assert_same_rows(result_df, brute_force_clusters(vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0], [-1.0, -1.0]]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, valid_vectors[0]),
        (None, valid_vectors[0]),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(table(spark, rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 14, 15]]
    assert_same_rows(result_df, [*singletons, (12, 1, 12, True), (13, 1, 12, False)])
