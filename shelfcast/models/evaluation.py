"""Evaluation, tuning and backtesting for the two-stage forecast and its component models."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.functions.quantities import round_up, total
from shelfcast.functions.sampling import assign_fold
from shelfcast.models import two_stage
from shelfcast.models.boosting import TrainingSet, build_regression_training_set
from shelfcast.operators.features import LABEL, build_feature_table, get_model_inputs
from shelfcast.operators.forecast import (
    select_best_lines,
    explode_mondays,
    is_candidate,
    predicted_sell,
)
from shelfcast.operators.history import filter_keyed_lines
from shelfcast.operators.weekly import LOOKBACK_WEEKS, compute_weekly_totals
from shelfcast.parallel import run_together
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_literal_df

_MIN_TUNING_LINES = 30
# Limit concurrent fits: each caches its examples in executor memory and slows down if they spill.
_EXAMPLES_AT_ONCE = 10_000_000
_TUNING_SCHEMA = "max_depth int, trees int, lines bigint, mae double, constant_mae double, is_best boolean"
_IMPORTANCE_SCHEMA = (
    "model string, input_name string, importance double, importance_rank int"
)


def score_lines(
    history: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit only the classifier and add sell_probability to every model line."""
    lines = two_stage.prepare_model_lines(build_feature_table(history), settings)
    classifier = two_stage.fit_sell_classifier(lines, settings=settings)
    return two_stage.with_sell_probability(classifier, lines)


def predict_sell_probabilities(
    history: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the classifier's prediction for each line, with its label and holdout flag."""
    scored = materialize(score_lines(history, settings))
    best_lines = select_best_lines(scored.where(is_candidate(settings)))
    best_flags = best_lines.select(
        F.col("best_line_id").alias("line_id"), F.lit(True).alias("is_best")
    )
    return scored.join(materialize(best_flags), "line_id", "left").select(
        "line_id",
        "pno",
        "avg_weekly_sales",
        LABEL,
        "is_holdout",
        "sell_probability",
        predicted_sell(settings).alias("predicted_sell"),
        is_candidate(settings).alias("is_candidate"),
        F.col("is_best").isNotNull().alias("is_best"),
    )


def _get_qty_eligible_lines(
    history: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return model lines with a qty that could be candidates, regardless of classifier score."""
    is_eligible = F.col("qty").isNotNull() & (
        F.col("avg_weekly_sales") > settings.min_average
    )
    return two_stage.prepare_model_lines(
        build_feature_table(history).where(is_eligible), settings
    )


def predict_quantities(
    history: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit only the regressor and return its raw prediction with each line's actual qty."""
    lines = _get_qty_eligible_lines(history, settings)
    regressor = two_stage.fit_qty_regressor(lines, settings=settings)
    predictions = two_stage.with_estimated_qty(regressor, lines)
    return predictions.select("line_id", "pno", "qty", "is_holdout", "estimated_qty")


def compute_mse_by_split(
    lines: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute training and holdout MSE for a model and for the best constant baseline."""
    return lines.groupBy("is_holdout").agg(
        F.count("*").alias("lines"),
        F.avg((F.col(prediction_col) - F.col(label_col)) ** 2).alias("mse"),
        F.var_pop(label_col).alias("constant_mse"),
    )


def tune_quantity_model(
    history: DataFrame,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (10, 20),
    num_folds: int = 3,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the regressor's cross-validated MAE over a grid of depths and tree counts.

    The first n trees of a boosted model equal the n-tree model, so each depth and fold is fitted
    once with the largest tree count and evaluated after every tree. Each fold's training set is
    reused across depths.
    """
    spark = history.sparkSession
    feature_cols = get_model_inputs("pno")
    fold = assign_fold(F.col("line_id"), num_folds, settings.seed)
    qty = F.col("qty")
    lines = _get_qty_eligible_lines(history, settings)
    fold_sizes, train_means = lines.agg(
        F.array(*[F.count_if(fold == fold_id) for fold_id in range(num_folds)]),
        F.array(*[F.avg(F.when(fold != fold_id, qty)) for fold_id in range(num_folds)]),
    ).first()
    line_count = sum(fold_sizes)
    if line_count < _MIN_TUNING_LINES or None in train_means:
        return create_literal_df(spark, [], _TUNING_SCHEMA)
    constant_mae = lines.agg(F.avg(F.abs(qty - F.lit(train_means)[fold]))).first()[0]

    def build_train_set(fold_id: int) -> TrainingSet:
        train_df = lines.where(fold != fold_id)
        max_bins = settings.boosting.max_bins
        return build_regression_training_set(
            train_df, feature_cols, "qty", max_bins, settings.seed
        )

    fold_ids = [fold_id for fold_id in range(num_folds) if fold_sizes[fold_id]]
    train_sets = run_together(
        spark, [partial(build_train_set, fold_id) for fold_id in fold_ids]
    )
    train_set_by_fold = dict(zip(fold_ids, train_sets))

    def compute_error_sums(depth: int, fold_id: int) -> list[float]:
        boosting = replace(settings.boosting, max_depth=depth, trees=max(tree_counts))
        model = train_set_by_fold[fold_id].fit(boosting, settings.seed)
        errors = model.mean_errors(lines.where(fold == fold_id), "qty")
        return [error * fold_sizes[fold_id] for error in errors]

    trials = list(product(depths, fold_ids))
    parallelism = max(
        1, _EXAMPLES_AT_ONCE // max(train_set.count for train_set in train_sets)
    )
    fit_tasks = [partial(compute_error_sums, *trial) for trial in trials]
    error_sums = dict(zip(trials, run_together(spark, fit_tasks, parallelism)))
    maes = {
        (depth, trees): sum(
            error_sums[depth, fold_id][trees - 1] for fold_id in fold_ids
        )
        / line_count
        for depth, trees in product(depths, tree_counts)
    }
    best_params = min(maes, key=lambda params: (maes[params], params))
    rows = [
        (*params, line_count, mae, constant_mae, params == best_params)
        for params, mae in maes.items()
    ]
    return create_literal_df(spark, rows, _TUNING_SCHEMA)


def rank_feature_importances(model: two_stage.TwoStageModel) -> DataFrame:
    """Rank the five features by importance, separately for the classifier and the regressor."""
    rows = []
    for name, stage in (
        ("classifier", model.classifier),
        ("regressor", model.regressor),
    ):
        importances = sorted(
            stage.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [(name, *item, rank) for rank, item in enumerate(importances, start=1)]
    return create_literal_df(model.dictionary.sparkSession, rows, _IMPORTANCE_SCHEMA)


def _get_backtest_date_range(history: DataFrame, weeks: int) -> tuple[date, date]:
    """Return the first and last Monday of the history's last ``weeks`` calendar weeks."""
    # With no dated lines there are no products, so the fallback date is arbitrary.
    last_day = history.agg(F.max("sold_at").cast("date")).first()[0] or date.max
    last_monday = last_day - timedelta(days=last_day.weekday())
    return last_monday - timedelta(weeks=weeks - 1), last_monday


def _is_sold_before(day: date) -> Column:
    return F.col("sold_at") < timestamp_ntz_literal(datetime.combine(day, time.min))


def backtest(
    history: DataFrame, weeks: int = 4, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out the last calendar weeks, forecast them, and compare with actual sales.

    Returns one row per holdout Monday and product that was active before the holdout period.
    A product with no forecast is treated as a forecast of 0.
    """
    first_monday, last_monday = _get_backtest_date_range(history, weeks)
    is_training = _is_sold_before(first_monday)
    forecaster = two_stage.fit(history.where(is_training), settings=settings)
    join_keys = ["forecast_date", "pno"]
    predicted = forecaster.forecast(first_monday, last_monday).select(
        *join_keys, F.lit(True).alias("is_forecast"), "predicted_quantity"
    )
    actual = compute_weekly_totals(history.where(~is_training)).select(
        F.col("week_start").alias("forecast_date"),
        "pno",
        F.col("lines").alias("actual_lines"),
        F.col("qty").alias("actual_qty"),
    )
    return (
        explode_mondays(
            forecaster.active.products.select("pno"), first_monday, last_monday
        )
        .join(predicted, join_keys, "left")
        .join(actual, join_keys, "left")
        .fillna(False)
        .fillna(0)
        .withColumn(
            "abs_error", F.abs(F.col("predicted_quantity") - F.col("actual_qty"))
        )
    )


def build_backtest_scorecard(
    history: DataFrame, weeks: int = 4, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute backtest error metrics per Monday for the model and two naive baselines.

    ``last_week`` and ``four_week_mean`` carry forward a product's sales from just before the
    holdout period, rounded up. wape is the total absolute error divided by the actual total, or
    null if that total is not positive.
    """
    origin, _ = _get_backtest_date_range(history, weeks)

    def sum_trailing_qty(num_weeks: int) -> Column:
        is_in_window = _is_sold_before(origin) & ~_is_sold_before(
            origin - timedelta(weeks=num_weeks)
        )
        return total(F.when(is_in_window, F.col("qty")))

    baselines = {
        "last_week": round_up(sum_trailing_qty(1)),
        "four_week_mean": round_up(sum_trailing_qty(LOOKBACK_WEEKS) / LOOKBACK_WEEKS),
    }
    baseline_forecasts = (
        filter_keyed_lines(
            history.where(~_is_sold_before(origin - timedelta(weeks=LOOKBACK_WEEKS)))
        )
        .groupBy("pno")
        .agg(*[forecast.alias(name) for name, forecast in baselines.items()])
    )
    abs_error = F.abs(F.col("predicted") - F.col("actual_qty"))
    actual_total = F.sum("actual_qty")
    return (
        backtest(history, weeks, settings)
        .withColumnRenamed("predicted_quantity", "two_stage")
        .join(baseline_forecasts, "pno", "left")
        .fillna(0)
        .unpivot(
            ["forecast_date", "actual_qty"],
            ["two_stage", *baselines],
            "method",
            "predicted",
        )
        .groupBy("method", "forecast_date")
        .agg(
            F.count("*").alias("products"),
            F.sum("predicted").alias("predicted_total"),
            actual_total.alias("actual_total"),
            F.avg(abs_error).alias("mae"),
            F.when(actual_total > 0, F.sum(abs_error) / actual_total).alias("wape"),
        )
    )
