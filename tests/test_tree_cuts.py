"""Tests that binned fits match MLlib's splits, shuffle once and vectorize only sampled rows."""

import pytest
from pyspark.sql import functions as F

from shelfcast.models import bins, boosting
from shelfcast.settings import BoostingSettings
from tests.support import assert_same_rows, plan_of, collect_rows
from tests.test_binned_fits import FEW_BINS, seeded_random_int, force_binned_fit


def test_split_finding_shuffles_once_and_vectorizes_only_sampled_rows(
    spark, monkeypatch
):
    vector_count = spark.sparkContext.accumulator(0)
    plans = []
    original_input_vector = boosting.input_vector
    original_tree_cuts = boosting.tree_cuts

    @F.udf("boolean")
    def increment_vector_count():
        vector_count.add(1)
        return True

    def spy_tree_cuts(examples, *args):
        plans.append(plan_of(examples))
        return original_tree_cuts(examples, *args)

    def spy_input_vector(input_cols):
        return F.when(increment_vector_count(), original_input_vector(input_cols))

    for module in (bins, boosting):
        monkeypatch.setattr(module, "input_vector", spy_input_vector, raising=False)
    monkeypatch.setattr(boosting, "tree_cuts", spy_tree_cuts)
    force_binned_fit(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    df = spark.range(50_000).withColumn("qty", seeded_random_int(1, 9))
    boosting.build_regression_training_set(df, ["id"], "qty", FEW_BINS.max_bins, 42)
    assert 9_000 < vector_count.value < 11_000
    assert plans[0].count("Exchange") == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    ("line_count", "max_bins"), [(1, 16), (7, 16), (900, 16), (40_000, 128)]
)
def test_splits_match_mllib_with_many_zeros(spark, monkeypatch, line_count, max_bins):
    size = F.when(
        seeded_random_int(1, 3) > 0, seeded_random_int(2, 10**6) / 7 - 50_000
    ).otherwise(0.0)
    df = (
        spark.range(line_count)
        .withColumn("size", size)
        .withColumn("qty", F.cbrt("size"))
    )

    def fit_and_predict():
        settings = BoostingSettings(trees=1, max_bins=max_bins)
        model = boosting.fit_regressor(df, ["size"], "qty", settings, 42)
        return model.predict(df, "estimate", F.lit(None))

    expected = collect_rows(fit_and_predict())
    force_binned_fit(monkeypatch)
    assert_same_rows(fit_and_predict(), expected)
