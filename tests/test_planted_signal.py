"""Tests for the models on a small synthetic history with a known signal and edge-case rows."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from shelfcast.models import evaluation, two_stage
from shelfcast.operators.history import normalize_history
from shelfcast.plans.feature_steps import train_split
from shelfcast.plans.features import SALES_FEATURES_SQL, train_test_split
from shelfcast.settings import BoostingSettings, ForecastSettings
from shelfcast.sources.tables import read_table
from tests.support import (
    area_under_roc,
    assert_same_rows,
    to_pandas,
    run_sql,
    write_tables,
)

SETTINGS = ForecastSettings(boosting=BoostingSettings(trees=3))
ANCHOR = datetime(2024, 10, 27)
MONDAY = date(2024, 10, 28)
IDLE_DAYS = {f"PRD{i}": i % 32 for i in range(160)}
ORDER_SIZES = {code: 2.0 + 3 * (i % 7) for i, code in enumerate(IDLE_DAYS)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a history of fixed weekly quantities per product, ending IDLE_DAYS before ANCHOR."""
    lines = [
        (
            ANCHOR - timedelta(days=idle_days, weeks=week),
            code,
            code.lower(),
            ORDER_SIZES[code],
        )
        for code, idle_days in IDLE_DAYS.items()
        for week in range(20)
    ]
    early_date = datetime(2024, 1, 1)
    lines += [(early_date, "PRD1", None, qty) for qty in (None, math.nan, -5.0, 0.0)]
    lines += [(ANCHOR, code, "Loose", 9.0) for code in (None, "N/A")]
    lines += [
        (None, "PRD2", "Undated", 900.0),
        (ANCHOR, "NOQTY1", None, None),
        *lines[5:9],
    ]
    rows = [(line_id, "shop", *line) for line_id, line in enumerate(lines)]
    return write_tables(tmp_path_factory.mktemp("planted"), sales_history=rows)


@pytest.fixture(scope="module")
def history(spark, folder):
    return normalize_history(read_table(spark, folder, "sales_history"))


@pytest.fixture(scope="module")
def features(folder):
    return to_pandas(run_sql(SALES_FEATURES_SQL, folder))


@pytest.fixture(scope="module")
def scored(history):
    return to_pandas(evaluation.predict_sell_probabilities(history, SETTINGS))


def test_classifier_identifies_final_sales_in_holdout(scored, features):
    assert sorted(scored.line_id) == sorted(
        features.line_id[features.avg_weekly_sales.notna()]
    )
    holdout = scored[scored.is_holdout]
    assert area_under_roc(holdout.will_sell_next_week, holdout.sell_probability) > 0.9


def test_train_test_split_is_consistent_across_queries(spark, folder, scored, features):
    split = to_pandas(train_test_split(spark, folder))
    assert sorted(split.line_id) == sorted(features.line_id)
    assert len(split.merge(scored)) == len(scored)
    train = to_pandas(train_split(spark, folder))
    assert sorted(train.line_id) == sorted(scored.line_id[~scored.is_holdout])


def test_regressor_recovers_holdout_order_sizes(history, features):
    predictions_df = evaluation.predict_quantities(history, SETTINGS)
    predictions = to_pandas(predictions_df)
    eligible = features[features.qty.notna() & (features.avg_weekly_sales > 1)]
    assert sorted(predictions.line_id) == sorted(eligible.line_id)
    assert (predictions.estimated_qty - predictions.qty)[
        predictions.is_holdout
    ].abs().mean() < 0.1
    expected = [
        (
            is_holdout,
            len(split),
            ((split.estimated_qty - split.qty) ** 2).mean(),
            split.qty.var(ddof=0),
        )
        for is_holdout, split in predictions.groupby("is_holdout")
    ]
    assert_same_rows(
        evaluation.compute_mse_by_split(predictions_df, "qty", "estimated_qty"),
        expected,
    )


def test_top_feature_is_avg_sales_for_regressor_and_iso_week_for_classifier(history):
    importances = evaluation.rank_feature_importances(
        two_stage.fit(history, settings=SETTINGS).model
    )
    assert_same_rows(
        importances.where("importance_rank = 1").select("model", "input_name"),
        [("classifier", "iso_week"), ("regressor", "avg_weekly_sales")],
    )


def test_overdue_forecast_selects_products_idle_for_22_to_28_days(history):
    forecaster = two_stage.fit(history, settings=replace(SETTINGS, min_idle_weeks=3))
    assert_same_rows(
        forecaster.forecast(MONDAY, MONDAY).select("pno", "predicted_quantity"),
        [
            (code, ORDER_SIZES[code])
            for code, idle_days in IDLE_DAYS.items()
            if 22 <= idle_days <= 28
        ],
    )


def test_likeliest_lines_selects_top_ten_candidates_by_probability(
    history, scored, features
):
    candidates = scored[scored.is_candidate].merge(features[["line_id", "sold_at"]])
    sort_columns = ["sell_probability", "pno", "sold_at", "line_id"]
    top_candidates = candidates.sort_values(
        sort_columns, ascending=[False, True, True, True]
    ).head(10)
    forecaster = two_stage.fit(history, settings=replace(SETTINGS, likeliest_lines=10))
    assert_same_rows(
        forecaster.forecast(MONDAY, MONDAY).select("pno", "kept_lines", "best_line_id"),
        [
            (code, len(group), int(group.line_id.iloc[0]))
            for code, group in top_candidates.groupby("pno")
        ],
    )
