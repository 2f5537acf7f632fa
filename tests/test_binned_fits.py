"""Aggregating a large training set by the trees' feature bins must not change the model."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs.onboarding import onboard_exports
from shelfcast.models import boosting, evaluation, two_stage
from shelfcast.models.bins import with_bins
from shelfcast.models.saving import load_model, save_model
from shelfcast.operators.history import normalize_history
from shelfcast.settings import BoostingSettings
from shelfcast.sources.scratch import materialize
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    collect_rows,
    stop,
    table,
)

FEW_BINS = BoostingSettings(trees=2, max_depth=3, max_bins=16)
SETTINGS = replace(SMALL_MODEL_SETTINGS, boosting=FEW_BINS)


def seeded_random_int(seed, upper_bound):
    return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(upper_bound))


def force_binned_fit(monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_BINNED_LINES", 1)


def force_packed_fit(monkeypatch):
    """Force the packed training path on small inputs, and fail if MLlib's fit is called."""
    force_binned_fit(monkeypatch)
    monkeypatch.setattr(boosting, "_MIN_PACKED_EXAMPLES", 1)
    for estimator in (boosting.GBTClassifier, boosting.GBTRegressor):
        monkeypatch.setattr(estimator, "fit", stop)


@pytest.fixture(scope="module")
def history(spark):
    """Generate six months of synthetic sales for 400 products."""
    sold_at = F.date_add(
        F.lit("2024-01-01"), seeded_random_int(2, 180).cast("int")
    ).cast("timestamp_ntz")
    sales_df = spark.range(4_000).select(
        F.col("id").alias("line_id"),
        F.concat(F.lit("ABC"), seeded_random_int(1, 400)).alias("pno"),
        sold_at.alias("sold_at"),
        F.lit("tea").alias("memo"),
        (seeded_random_int(1, 400) % 7 + seeded_random_int(3, 40) / 4).alias("qty"),
    )
    return materialize(normalize_history(sales_df))


def test_large_fit_aggregates_all_rows_into_one_weighted_example_per_bin(
    spark, monkeypatch
):
    fit_inputs = []
    monkeypatch.setattr(
        boosting.GBTRegressor, "fit", lambda _, df: fit_inputs.append(df)
    )
    size = seeded_random_int(1, 50_000).alias("size")
    qty = (F.col("id") % 2).alias("qty")
    boosting.fit_regressor(
        spark.range(1_000_000).select(size, qty), ["size"], "qty", FEW_BINS, 42
    )
    totals_df = fit_inputs[0].agg(
        F.count("*"), F.sum("weight"), F.sum(F.col("label") * F.col("weight"))
    )
    assert_same_rows(totals_df, [(16, 1_000_000, 500_000.0)])


@pytest.mark.parametrize("fit", [boosting.fit_classifier, boosting.fit_regressor])
def test_binned_fit_preserves_predictions_with_sampled_split_thresholds(
    spark, monkeypatch, fit
):
    features = {
        "size": seeded_random_int(1, 10**6) / 7 - 500,
        "week": 2 * seeded_random_int(2, 9),
        "same": F.lit(3),
    }
    label = (F.col("size") * F.col("week") > seeded_random_int(3, 10**6)).cast("int")
    train_df = spark.range(30_000).withColumns(features).withColumn("sold", label)
    # Odd weeks fall on a split threshold, and the highest weeks are outside the training range.
    test_df = spark.range(30_000, 33_000).withColumns(
        {**features, "week": seeded_random_int(2, 20)}
    )

    def fit_and_predict():
        model = fit(train_df, list(features), "sold", FEW_BINS, 42)
        return model.predict(test_df, "estimate", F.lit(None))

    expected = collect_rows(fit_and_predict())
    force_binned_fit(monkeypatch)
    assert_same_rows(fit_and_predict(), expected)


def test_value_on_split_threshold_falls_in_lower_bin(spark):
    df = table(spark, [(x,) for x in (-9.0, -0.0, 0.0, 0.1, 2.5, 2.6)], "size double")
    binned_df, [bin_col] = with_bins(df, ["size"], [[0.0, 2.5]])
    assert_same_rows(
        binned_df.select(F.col(bin_col) ** 2), [(0.0,)] * 3 + [(1.0,)] * 2 + [(2.0,)]
    )


def test_tuning_runs_large_fits_sequentially_with_same_metrics(history, monkeypatch):
    def run_tuning():
        return evaluation.tune_quantity_model(
            history, [1, 2], [1, 2], settings=SETTINGS
        )

    def run_together_spy(spark, tasks, *concurrency_args):
        calls.append((len(tasks), *concurrency_args))
        return original_run_together(spark, tasks, *concurrency_args)

    expected = collect_rows(run_tuning())
    calls = []
    original_run_together = evaluation.run_together
    force_binned_fit(monkeypatch)
    monkeypatch.setattr(evaluation, "_EXAMPLES_AT_ONCE", 100)
    monkeypatch.setattr(evaluation, "run_together", run_together_spy)
    assert_same_rows(run_tuning(), expected)
    assert calls == [(3,), (6, 1)]


def assert_binned_fit_matches(monkeypatch, job, fits):
    def tree_cuts_spy(*args):
        thresholds_per_fit.append(original_tree_cuts(*args))
        return thresholds_per_fit[-1]

    expected = collect_rows(job())
    thresholds_per_fit = []
    original_tree_cuts = boosting.tree_cuts
    force_binned_fit(monkeypatch)
    monkeypatch.setattr(boosting, "tree_cuts", tree_cuts_spy)
    assert_same_rows(job(), expected)
    assert expected and len(thresholds_per_fit) == fits


def test_binned_fit_preserves_backtest_results(history, monkeypatch):
    assert_binned_fit_matches(
        monkeypatch, lambda: evaluation.backtest(history, 4, SETTINGS), fits=2
    )


def test_binned_fit_preserves_scorecard(history, monkeypatch):
    assert_binned_fit_matches(
        monkeypatch,
        lambda: evaluation.build_backtest_scorecard(history, 4, SETTINGS),
        fits=2,
    )


def test_binned_fit_preserves_feature_importances(history, monkeypatch):
    def compute_importances():
        return evaluation.rank_feature_importances(
            two_stage.fit(history, settings=SETTINGS).model
        )

    assert_binned_fit_matches(monkeypatch, compute_importances, fits=2)


def test_saved_models_preserve_split_thresholds(spark, history, monkeypatch, tmp_path):
    def forecast_with_saved_model():
        save_model(two_stage.fit(history, settings=SETTINGS).model, str(tmp_path))
        monday = date(2024, 7, 1)
        return two_stage.forecast_with(
            load_model(spark, str(tmp_path)), history, monday, monday
        )

    assert_binned_fit_matches(monkeypatch, forecast_with_saved_model, fits=2)


def test_binned_fit_preserves_row_probabilities(history, monkeypatch):
    assert_binned_fit_matches(
        monkeypatch, lambda: evaluation.score_lines(history, SETTINGS), fits=1
    )


def test_binned_fit_preserves_onboarding_results(spark, history, monkeypatch, tmp_path):
    exprs = (
        "line_id",
        "date_format(sold_at, 'yyyy-MM-dd')",
        "memo",
        "pno",
        "string(qty)",
    )
    exports_df = history.selectExpr(*exprs).toDF(
        "seq", "date_text", "memo", "item", "qty"
    )
    input_path = str(tmp_path / "exports")
    output_path = str(tmp_path / "region")
    exports_df.withColumns(
        {"sales_price": F.lit("1"), "amount": F.lit("1")}
    ).write.parquet(input_path)

    def run_onboarding():
        return onboard_exports(
            spark, input_path, date(2024, 7, 1), output_path, SETTINGS
        )

    assert_binned_fit_matches(monkeypatch, run_onboarding, fits=2)


def assert_packed_fit_matches(monkeypatch, job):
    expected = collect_rows(job())
    force_packed_fit(monkeypatch)
    assert_same_rows(job(), expected)
    assert expected


def test_packed_fit_preserves_backtest_results(history, monkeypatch):
    assert_packed_fit_matches(
        monkeypatch, lambda: evaluation.backtest(history, 4, SETTINGS)
    )


def test_packed_fit_preserves_feature_importances(history, monkeypatch):
    def compute_importances():
        return evaluation.rank_feature_importances(
            two_stage.fit(history, settings=SETTINGS).model
        )

    assert_packed_fit_matches(monkeypatch, compute_importances)


def test_packed_fit_preserves_scorecard(history, monkeypatch):
    assert_packed_fit_matches(
        monkeypatch, lambda: evaluation.build_backtest_scorecard(history, 4, SETTINGS)
    )


def test_packed_fit_models_can_be_saved_and_loaded(
    spark, history, monkeypatch, tmp_path
):
    def forecast_with_saved_model():
        save_model(two_stage.fit(history, settings=SETTINGS).model, str(tmp_path))
        monday = date(2024, 7, 1)
        return two_stage.forecast_with(
            load_model(spark, str(tmp_path)), history, monday, monday
        )

    assert_packed_fit_matches(monkeypatch, forecast_with_saved_model)


def test_packed_fit_preserves_row_probabilities(history, monkeypatch):
    assert_packed_fit_matches(
        monkeypatch, lambda: evaluation.score_lines(history, SETTINGS)
    )
