"""Tests for holdout quality and exact invariants of models fitted with default settings."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.functions.sampling import assign_fold
from shelfcast.models import next_week
from shelfcast.models.boosting import fit_regressor
from shelfcast.models.evaluation import (
    backtest,
    build_backtest_scorecard,
    tune_quantity_model,
)
from shelfcast.operators.features import build_feature_table, get_model_inputs
from shelfcast.operators.history import normalize_history
from shelfcast.plans import evaluation, forecasting, model_steps
from shelfcast.plans.shared_sql import (
    FEATURES_FROM_SOLD_CTE,
    HISTORY_CTE,
    MERGED_CTE,
    WEEKLY_FEATURES_CTE,
    REQUESTS_CTE,
)
from shelfcast.settings import BoostingSettings
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table
from tests.support import (
    SMALL_MODEL_SETTINGS,
    area_under_roc,
    assert_same_rows,
    at,
    get_data_folder,
    to_pandas,
    make_history_df,
    collect_rows,
    run_sql,
)

FORECAST_MONDAYS = [
    date(2024, 10, 28),
    date(2024, 11, 4),
    date(2024, 11, 11),
    date(2024, 11, 18),
]


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


def query_active_product_stats(folder, source_sql="FROM sales_history"):
    """Compute reference statistics in SQL for each active product in `source_sql`."""
    sql = f"""
        WITH {MERGED_CTE},
        sold AS (
            SELECT line_id, CAST(pno AS VARCHAR) AS pno, sold_at, memo,
                   if(isnan(qty), NULL, qty) AS qty, max(sold_at) OVER () AS anchor
            FROM ({source_sql})
            QUALIFY sold_at IS NOT NULL AND CAST(pno AS VARCHAR) <> 'N/A'
        ), {FEATURES_FROM_SOLD_CTE}
        SELECT pno, any_value(name) AS name, avg(qty) AS mean_qty, max(qty) AS max_qty,
               count(*) FILTER (avg_weekly_sales > 1) AS sizeable_lines,
               any_value(days_since_last_sale) AS idle_days, any_value(pno_encoded) AS code
        FROM features
        JOIN (SELECT pno, first(memo ORDER BY sold_at, line_id) AS name FROM sold GROUP BY pno)
        USING (pno)
        GROUP BY pno
    """
    return to_pandas(run_sql(sql, folder)).set_index("pno")


def assert_valid_forecast(forecast, stats, mondays):
    """Assert each Monday has the same eligible products once, with names and plausible, capped quantities."""
    assert sorted(set(forecast.forecast_date)) == mondays
    for _, week in forecast.groupby("forecast_date"):
        assert sorted(week.pno) == sorted(set(forecast.pno))
        matched_stats = stats.loc[week.pno]
        quantities = week.predicted_quantity.to_numpy()
        assert list(week.product_name) == list(matched_stats["name"])
        assert (matched_stats.sizeable_lines > 0).all()
        assert (quantities == np.ceil(quantities)).all()
        assert (quantities <= np.ceil(1.5 * matched_stats.max_qty)).all()
        assert stats[stats.sizeable_lines >= 5].index.isin(week.pno).mean() >= 0.9
        ranks = week.predicted_quantity.rank(), matched_stats.mean_qty.rank()
        assert np.corrcoef(*ranks)[0, 1] >= 0.4


def test_forecast_demand(spark, folder):
    forecast = to_pandas(forecasting.forecast_demand(spark, folder))
    assert_valid_forecast(
        forecast, query_active_product_stats(folder), FORECAST_MONDAYS[:1]
    )


def test_forecast_by_sku(spark, folder):
    forecast = to_pandas(forecasting.forecast_by_sku(spark, folder))
    stats = query_active_product_stats(folder, "SELECT *, sku AS pno FROM sku_lines")
    assert_valid_forecast(
        forecast.assign(pno=forecast.sku.astype(str)), stats, FORECAST_MONDAYS
    )


def test_forecast_store(spark, folder):
    forecast = to_pandas(forecasting.forecast_store(spark, folder))
    stats = query_active_product_stats(
        folder, f"FROM sales_history WHERE store = '{forecasting.SELECTED_STORE}'"
    )
    assert_valid_forecast(forecast, stats, [date(2024, 12, 30), date(2025, 1, 6)])


def test_forecast_requested_stores(spark, folder):
    forecast = to_pandas(forecasting.forecast_requested_stores(spark, folder))
    sql = f"""
        WITH {REQUESTS_CTE}
        SELECT store, request_id, monday_list FROM requests WHERE status = 'ok'
        WINDOW newest AS (PARTITION BY store ORDER BY submitted_at DESC, request_id DESC)
        QUALIFY row_number() OVER newest = 1
    """
    for store, request_id, mondays in collect_rows(run_sql(sql, folder)):
        store_forecast = forecast[forecast.store == store]
        stats = query_active_product_stats(
            folder, f"FROM sales_history WHERE store = '{store}'"
        )
        assert store_forecast.empty == (stats.sizeable_lines.sum() == 0)
        if not store_forecast.empty:
            assert set(store_forecast.request_id) == {request_id}
            assert_valid_forecast(store_forecast, stats, mondays)


def test_export_to_forecast(spark, folder):
    forecast = to_pandas(forecasting.export_to_forecast(spark, folder))
    stats = query_active_product_stats(
        folder, "SELECT * REPLACE (seq AS line_id) FROM cleaned"
    )
    assert_valid_forecast(forecast, stats, FORECAST_MONDAYS[:1])


def test_weekly_refresh(spark, folder):
    overview = forecasting.weekly_refresh(spark, folder)
    sql = f"""
        WITH {MERGED_CTE}, anchored AS (SELECT *, max(sold_at) OVER () AS anchor FROM merged)
        SELECT pno, first(memo ORDER BY sold_at, line_id),
               bool_or(sold_at >= anchor - INTERVAL 28 DAY) AS is_active,
               coalesce(sum(qty) FILTER (sold_at >= anchor - INTERVAL 6 MONTH), 0) AS total,
               nullif(least(row_number() OVER (ORDER BY total DESC, pno), 11), 11) AS place
        FROM anchored
        WHERE sold_at IS NOT NULL AND pno <> 'N/A'
        GROUP BY pno
        QUALIFY is_active OR place IS NOT NULL
    """
    assert_same_rows(overview.drop("predicted_quantity"), run_sql(sql, folder))
    forecast = to_pandas(overview).dropna(subset="predicted_quantity")
    stats = query_active_product_stats(folder, "FROM merged")
    assert_valid_forecast(
        forecast.assign(forecast_date=FORECAST_MONDAYS[0]), stats, FORECAST_MONDAYS[:1]
    )


def test_forecast_overdue_products(spark, folder):
    forecast = to_pandas(forecasting.forecast_overdue_products(spark, folder))
    stats = query_active_product_stats(folder)
    assert list(forecast.days_since_last_sale) == list(stats.idle_days[forecast.pno])
    assert_valid_forecast(forecast, stats[stats.idle_days > 21], FORECAST_MONDAYS[:1])


def test_forecast_likeliest_lines(spark, folder):
    forecast = to_pandas(forecasting.forecast_likeliest_lines(spark, folder))
    pno_by_line_id = dict(
        collect_rows(run_sql("SELECT line_id, pno FROM sales_history", folder))
    )
    assert forecast.kept_lines.sum() == 10 and forecast.pno.is_unique
    assert list(forecast.pno) == [
        pno_by_line_id[line_id] for line_id in forecast.best_line_id
    ]
    assert forecast.sell_probability.between(0.7, 1, inclusive="right").all()


def test_forecast_from_saved_models(spark, folder):
    forecast = to_pandas(forecasting.forecast_from_saved_models(spark, folder))
    stats = query_active_product_stats(folder)
    training_stats = query_active_product_stats(
        folder, f"FROM sales_history WHERE sold_at < '{forecasting.TRAINING_CUTOFF}'"
    )
    assert sorted(forecast.pno) == sorted([*stats.index, *stats.index])
    np.testing.assert_array_equal(
        forecast.saved_code, training_stats.code.reindex(forecast.pno)
    )
    seen_product_stats = stats[stats.index.isin(training_stats.index)]
    assert_valid_forecast(
        forecast.dropna(subset="predicted_quantity"),
        seen_product_stats,
        FORECAST_MONDAYS[:2],
    )


def test_forecast_backtest(spark, folder):
    results = to_pandas(evaluation.forecast_backtest(spark, folder))
    stats = query_active_product_stats(
        folder, "FROM sales_history WHERE sold_at < '2024-09-30'"
    )
    holdout_mondays = [
        date(2024, 9, 30),
        date(2024, 10, 7),
        date(2024, 10, 14),
        date(2024, 10, 21),
    ]
    assert sorted(results.pno) == sorted(list(stats.index) * 4)
    forecast = results[results.is_forecast].join(
        stats["name"].rename("product_name"), on="pno"
    )
    assert_valid_forecast(forecast, stats, holdout_mondays)
    assert (results.predicted_quantity[~results.is_forecast] == 0).all()
    sql = f"""
        WITH {HISTORY_CTE}
        SELECT CAST(date_trunc('week', sold_at) AS DATE), pno, count(*), coalesce(sum(qty), 0)
        FROM sold GROUP BY ALL
    """
    actuals = {row[:2]: row[2:] for row in collect_rows(run_sql(sql, folder))}
    for row in results.itertuples():
        assert (row.actual_lines, row.actual_qty) == actuals.get(
            (row.forecast_date, row.pno), (0, 0)
        )
        assert row.abs_error == abs(row.predicted_quantity - row.actual_qty)


def test_sell_probabilities(spark, folder):
    predictions = to_pandas(evaluation.sell_probabilities(spark, folder))
    holdout = predictions[predictions.is_holdout]
    assert area_under_roc(holdout.will_sell_next_week, holdout.sell_probability) >= 0.8
    assert predictions.sell_probability.between(0, 1).all()
    assert (predictions.predicted_sell == (predictions.sell_probability > 0.7)).all()
    assert (
        predictions.is_candidate
        == (predictions.predicted_sell == 1) & (predictions.avg_weekly_sales > 1)
    ).all()
    timestamps = to_pandas(
        run_sql("SELECT line_id, sold_at FROM sales_history", folder)
    )
    candidates = predictions[predictions.is_candidate].merge(timestamps)
    ranked = candidates.sort_values(
        ["sell_probability", "sold_at", "line_id"], ascending=[0, 1, 1]
    )
    assert set(predictions.line_id[predictions.is_best]) == set(
        ranked.drop_duplicates("pno").line_id
    )


def test_quantity_estimates(spark, folder):
    predictions = to_pandas(evaluation.quantity_estimates(spark, folder))
    holdout = predictions[predictions.is_holdout]
    train_mean = predictions.qty[~predictions.is_holdout].mean()
    mae = (holdout.estimated_qty - holdout.qty).abs().mean()
    assert mae <= 0.9 * (train_mean - holdout.qty).abs().mean()


def test_tune_quantity_model(spark, folder):
    results = to_pandas(evaluation.tune_quantity_model(spark, folder))
    assert list(zip(results.max_depth, results.trees)) == [
        (3, 10),
        (3, 20),
        (6, 10),
        (6, 20),
    ]
    assert list(results.mae[results.is_best]) == [results.mae.min()]
    assert results.mae.min() <= 0.9 * results.constant_mae[0]


def test_model_input_importance(spark, folder):
    importances = to_pandas(evaluation.model_input_importance(spark, folder))
    assert list(importances.groupby("model").importance.sum()) == pytest.approx([1, 1])
    ranked = importances[importances.model == "regressor"].sort_values(
        "importance_rank"
    )
    assert ranked.input_name.iloc[0] == "avg_weekly_sales"
    assert ranked.importance.is_monotonic_decreasing


def split_weekly_features_by_time(folder):
    features = to_pandas(run_sql(f"WITH {WEEKLY_FEATURES_CTE} FROM mondays", folder))
    is_holdout = features.week_start.isin(sorted(set(features.week_start))[-8:])
    return features[~is_holdout], features[is_holdout]


def test_next_week_demand_model(spark, folder):
    predictions = to_pandas(evaluation.next_week_demand_model(spark, folder))
    train, holdout = split_weekly_features_by_time(folder)
    assert len(predictions) == len(holdout) == len(predictions.merge(holdout))
    assert area_under_roc(predictions.will_sell, predictions.sell_probability) >= 0.65
    assert (predictions.expected_qty >= 0).all()
    mae = (predictions.expected_qty - predictions.next_qty).abs().mean()
    assert mae < (train.next_qty.mean() - predictions.next_qty).abs().mean()


def test_next_week_stock_levels(spark, folder):
    predictions = to_pandas(evaluation.next_week_stock_levels(spark, folder))
    train, holdout = split_weekly_features_by_time(folder)

    def pinball_loss(stock_level):
        shortfall = predictions.next_qty - stock_level
        return np.maximum(0.9 * shortfall, -0.1 * shortfall).mean()

    assert len(predictions) == len(holdout) == len(predictions.merge(holdout))
    assert 0.85 <= predictions.is_covered.mean() <= 0.97
    assert pinball_loss(predictions.stock_level) < pinball_loss(
        train.next_qty.quantile(0.9)
    )


def test_individual_stages_match_full_pipeline(spark):
    folder = get_data_folder("sf0.001")
    predictions = to_pandas(evaluation.sell_probabilities(spark, folder))
    scores = predictions[["line_id", "pno", "sell_probability"]].itertuples(
        index=False, name=None
    )
    assert_same_rows(model_steps.score_sell_probability(spark, folder), list(scores))
    squared_errors = (
        predictions.sell_probability - predictions.will_sell_next_week
    ) ** 2
    brier_scores = squared_errors.groupby(predictions.is_holdout).mean()
    classifier_metrics = model_steps.fit_sell_classifier(spark, folder).select(
        "is_holdout", "mse"
    )
    assert_same_rows(classifier_metrics, list(brier_scores.items()))
    regressor_metrics = model_steps.fit_qty_regressor(spark, folder).collect()
    assert all(split.mse < split.constant_mse for split in regressor_metrics)
    forecast = to_pandas(model_steps.predict_quantity(spark, folder))
    assert len(forecast) == 4 * forecast.pno.nunique() == 4 * predictions.is_best.sum()
    capped = np.minimum(forecast.estimated_qty, 1.5 * forecast.max_qty)
    assert (forecast.predicted_quantity == np.ceil(capped)).all()


@pytest.fixture
def odd_history(spark, odd_folder):
    return normalize_history(read_table(spark, odd_folder, "sales_history"))


def overwrite_quantities_from(history, cutoff):
    is_on_or_after_cutoff = F.col("sold_at") >= timestamp_ntz_literal(at(cutoff))
    return history.withColumn(
        "qty", F.when(is_on_or_after_cutoff, 77.0).otherwise(F.col("qty"))
    )


def test_holdout_weeks_do_not_leak_into_backtest_forecast(odd_history):
    original, perturbed = (
        backtest(history, settings=SMALL_MODEL_SETTINGS).select(
            "forecast_date", "pno", "predicted_quantity"
        )
        for history in (
            odd_history,
            overwrite_quantities_from(odd_history, "2024-08-05"),
        )
    )
    assert original.agg(F.min("forecast_date")).first()[0] == date(2024, 8, 5)
    assert_same_rows(original, perturbed)


def test_scorecard_aggregates_backtest_and_naive_baselines(odd_history):
    results = to_pandas(backtest(odd_history, settings=SMALL_MODEL_SETTINGS))
    sales = to_pandas(odd_history)

    def sum_qty_since(start_date):
        window_sales = sales[
            (sales.sold_at >= start_date) & (sales.sold_at < "2024-08-05")
        ]
        return (
            window_sales.groupby("pno")
            .qty.sum()
            .reindex(results.pno, fill_value=0)
            .to_numpy()
        )

    predictions_by_method = {
        "two_stage": results.predicted_quantity,
        "last_week": np.ceil(sum_qty_since("2024-07-29")),
        "four_week_mean": np.ceil(sum_qty_since("2024-07-08") / 4),
    }
    expected = []
    for method, predicted in predictions_by_method.items():
        for monday, week in results.assign(predicted=predicted).groupby(
            "forecast_date"
        ):
            errors = (week.predicted - week.actual_qty).abs()
            actual = week.actual_qty.sum()
            totals = len(week), week.predicted.sum(), actual
            expected.append(
                (method, monday, *totals, errors.mean(), errors.sum() / actual)
            )
    assert_same_rows(
        build_backtest_scorecard(odd_history, settings=SMALL_MODEL_SETTINGS), expected
    )


@pytest.mark.parametrize(
    "estimate", [next_week.demand_estimates, next_week.stock_levels]
)
def test_sales_on_or_after_week_start_do_not_leak_into_estimates(odd_history, estimate):
    original, perturbed = (
        estimate(history)
        .where("week_start = DATE '2024-07-01'")
        .drop("next_qty", "is_covered")
        for history in (
            odd_history,
            overwrite_quantities_from(odd_history, "2024-07-01"),
        )
    )
    assert not original.isEmpty()
    assert_same_rows(original, perturbed)


def test_constant_weekly_sales_produce_constant_forecast(spark):
    days = [date.fromisocalendar(2024, week, 7).isoformat() for week in range(1, 21)]
    history = make_history_df(spark, [(day, "AAA1", None, 4.0) for day in days])
    estimates = next_week.demand_estimates(history).select(
        "sell_probability", "expected_qty"
    )
    assert_same_rows(estimates, [(1.0, 4.0)] * 8)
    assert_same_rows(
        next_week.stock_levels(history).select("stock_level"), [(4.0,)] * 8
    )
    assert next_week.demand_estimates(history, holdout_weeks=19).isEmpty()


def test_tuning_with_truncated_ensemble_matches_fitting_smaller_model(odd_history):
    tuned = tune_quantity_model(odd_history, depths=[2], tree_counts=[2, 4]).first()
    features = materialize(
        build_feature_table(odd_history).where(
            "qty IS NOT NULL AND avg_weekly_sales > 1"
        )
    )
    fold = assign_fold(F.col("line_id"), 3, 42)
    errors = []
    for fold_index in range(3):
        settings = BoostingSettings(trees=2, max_depth=2)
        model = fit_regressor(
            features.where(fold != fold_index),
            get_model_inputs("pno"),
            "qty",
            settings,
            42,
        )
        holdout = to_pandas(
            model.predict(features.where(fold == fold_index), "estimate", F.lit(None))
        )
        errors += list((holdout.estimate - holdout.qty).abs())
    assert (tuned.trees, tuned.lines, tuned.mae) == (
        2,
        len(errors),
        pytest.approx(np.mean(errors)),
    )
