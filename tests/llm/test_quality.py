"""Tests for gradient-boosted trees and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import quality, queries
from shelfcast.llm.trees import TreeSettings, fit_forest, sigmoid
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.support import (
    area_under_roc,
    get_data_folder,
    to_pandas,
    plan_of,
    collect_rows,
    table,
)


def test_trees_learn_xor_and_vectorized_inference_matches_per_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(int)
    forest = fit_forest(rows[:3000], labels[:3000], TreeSettings())
    probabilities = forest.probabilities(rows[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97

    for row, probability in zip(rows[3000:3050], probabilities):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(sigmoid(margin))


def fit_reference_tree(rows, gradients, hessians, depth, settings):
    """Fit a tree by exhaustive split search and return each row's leaf value."""

    def gain(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    leaves = np.full(len(rows), -gradients.sum() / (hessians.sum() + settings.l2))
    splits = [column <= value for column in rows.T for value in np.unique(column)]
    splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= settings.min_leaf_rows
    ]
    if depth and splits:
        left = max(splits, key=lambda left: gain(left) + gain(~left))
        for mask in (left, ~left) if gain(left) + gain(~left) > gain(...) else ():
            child_data = rows[mask], gradients[mask], hessians[mask]
            leaves[mask] = fit_reference_tree(*child_data, depth - 1, settings)
    return leaves


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(6, size=(600, 3)).astype(float)
    labels = (rows[:, 0] * rows[:, 1] - rows[:, 2] + rng.normal(0, 3, 600) > 3).astype(
        int
    )
    settings = TreeSettings(trees=10, depth=2, feature_share=1)
    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))
    for _ in range(settings.trees):
        predicted = 1 / (1 + np.exp(-margins))
        derivatives = predicted - labels, predicted * (1 - predicted)
        margins += settings.learning_rate * fit_reference_tree(
            rows, *derivatives, 2, settings
        )
    actual = fit_forest(rows, labels, settings).probabilities(rows)
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_features_match_expected_values():
    features = quality.compute_text_features(pa.array(["Go go go.\nÉté #1\nÉté #1"]))
    expected = {
        "words": 7,
        "upper_share": 3 / 23,
        "symbol_share": 2 / 23,
        "distinct_word_share": 5 / 7,
        "top_word_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "longest_word_bytes": 5,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)


def test_text_features_are_independent_of_batching():
    batched = quality.compute_text_features(pa.array(EDGE_CASE_TEXTS))
    for i, text in enumerate(EDGE_CASE_TEXTS):
        single = quality.compute_text_features(pa.array([text], pa.string()))
        assert all(single[name][0] == batched[name][i] for name in batched)


def test_fits_edge_case_rows_and_scores_without_shuffle(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 4))
    labels = [
        (doc_id, int(doc_id % len(EDGE_CASE_TEXTS) > 3), 0)
        for doc_id in range(4 * len(EDGE_CASE_TEXTS))
    ]
    labels = table(
        spark, [*labels, (0, None, 0), (None, 1, 1), (999, 1, 1)], LABELS_SCHEMA
    )
    scored = quality.score(
        docs.union(docs), quality.fit(docs, add_conflicting_columns(labels))
    )
    assert "Exchange" not in plan_of(scored) and scored.count() == 8 * len(
        EDGE_CASE_TEXTS
    )
    scores = dict(collect_rows(scored.select("doc_id", "score")))
    assert 0 <= scores[0] == scores[1] < 0.3 < scores[10] <= 1


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    scored = quality.score(docs, quality.fit(docs, table(spark, [], LABELS_SCHEMA)))
    assert collect_rows(scored.select("score")) == [(0.5,), (0.5,)]


def test_model_is_independent_of_partitioning(spark):
    docs, labels = (
        queries.read(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    baseline = quality.fit(docs, labels, max_training_rows=200)
    repartitioned = quality.fit(
        docs.repartition(5), labels.repartition(3), max_training_rows=200
    )
    assert (baseline.leaves == repartitioned.leaves).all()


def test_held_out_metrics_meet_thresholds(spark):
    folder = get_data_folder("sf0.1")
    scored = queries.quality_scores(spark, folder).where("held_out")
    labeled = to_pandas(scored.join(queries.read(spark, folder, "labels"), "doc_id"))
    assert area_under_roc(labeled.quality, labeled.score) >= 0.99
    assert (labeled.predicted == labeled.quality).mean() >= 0.98
