"""Two-stage forecast: a classifier selects likely sellers and a regressor predicts their quantity."""

import logging
import math
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sampling import is_holdout
from shelfcast.models.boosting import BoostedTrees, fit_classifier, fit_regressor
from shelfcast.operators.features import (
    LABEL,
    ActiveProducts,
    get_code_column,
    compute_line_features,
    get_model_inputs,
)
from shelfcast.operators.forecast import (
    filter_candidate_lines,
    explode_mondays,
    forecast_from_candidates,
    find_forecast_products,
)
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def with_holdout_flag(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add is_holdout, which flags the lines excluded from training."""
    holdout_flag = is_holdout(F.col("line_id"), settings.holdout_share, settings.seed)
    return lines.withColumn("is_holdout", holdout_flag)


def _drop_invalid_inputs(features: DataFrame) -> DataFrame:
    """Keep rows with a finite avg_weekly_sales, so one overflowing quantity cannot fail a fit."""
    return features.where(F.abs("avg_weekly_sales") < math.inf)


def prepare_model_lines(
    features: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop rows with invalid features, add the holdout flag and materialize the result for reuse."""
    valid_features = _drop_invalid_inputs(features)
    return materialize(
        with_holdout_flag(valid_features, settings).drop(
            "sales_last_4w", "next_sold_at"
        )
    )


def filter_training_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not in the holdout set."""
    return lines.where(~F.col("is_holdout"))


def fit_sell_classifier(
    lines: DataFrame, key: str = "pno", settings: ForecastSettings = DEFAULT_SETTINGS
) -> BoostedTrees:
    """Fit a classifier on the training lines to predict whether a product sells again."""
    train_df = filter_training_lines(lines)
    return fit_classifier(
        train_df, get_model_inputs(key), LABEL, settings.boosting, settings.seed
    )


def fit_qty_regressor(
    lines: DataFrame, key: str = "pno", settings: ForecastSettings = DEFAULT_SETTINGS
) -> BoostedTrees:
    """Fit a qty regressor on the training lines with a non-null qty."""
    train_df = filter_training_lines(lines.where(F.col("qty").isNotNull()))
    return fit_regressor(
        train_df, get_model_inputs(key), "qty", settings.boosting, settings.seed
    )


def with_sell_probability(classifier: BoostedTrees, lines: DataFrame) -> DataFrame:
    """Add sell_probability, falling back to 0.5 if the classifier had no training data."""
    return classifier.predict(lines, "sell_probability", untrained=F.lit(0.5))


def with_estimated_qty(regressor: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add estimated_qty, falling back to the four-line mean if the regressor had no training data."""
    return regressor.predict(rows, "estimated_qty", untrained=F.col("avg_weekly_sales"))


@dataclass(frozen=True)
class TwoStageModel:
    """The classifier and regressor, with the settings and product encoding used to fit them."""

    key: str
    settings: ForecastSettings
    dictionary: DataFrame
    classifier: BoostedTrees
    regressor: BoostedTrees


@dataclass(frozen=True)
class Forecaster:
    """A fitted model bound to one sales history. Forecasts any date range without refitting."""

    model: TwoStageModel
    active: ActiveProducts
    candidates: DataFrame

    def forecast(self, start: date, end: date) -> DataFrame:
        """Return one row per Monday from start through end and product with a candidate line.

        Each row has forecast_date, the key, product_name and predicted_quantity, plus the features
        and the best line that the prediction is based on.
        """
        predict_qty = partial(with_estimated_qty, self.model.regressor)
        return forecast_from_candidates(
            self.candidates, self.active, predict_qty, start, end, self.model.settings
        )


def _compute_and_log_active_range(history: DataFrame, key: str) -> ActiveProducts:
    active = find_forecast_products(history, key)
    log.info(
        "Latest sale: %s; lines of active products: %d",
        active.anchor,
        active.active_lines,
    )
    if active.undated_lines:
        log.warning(
            "Excluded %d lines with a missing or invalid date", active.undated_lines
        )
    if active.active_lines == 0:
        log.warning("No product is active, so the forecast is empty")
    return active


def fit(
    history: DataFrame,
    key: str = "pno",
    settings: ForecastSettings = DEFAULT_SETTINGS,
    has_duplicates: bool = False,
) -> Forecaster:
    """Fit the classifier on the active products' lines, then the regressor on its candidates."""
    active = _compute_and_log_active_range(history, key)
    lines = prepare_model_lines(
        compute_line_features(history, active, has_duplicates), settings
    )
    classifier = fit_sell_classifier(lines, key, settings)
    scored = with_sell_probability(classifier, lines)
    candidates = materialize(filter_candidate_lines(scored, key, settings))
    regressor = fit_qty_regressor(candidates, key, settings)
    product_encoding = active.products.select(key, get_code_column(key))
    model = TwoStageModel(key, settings, product_encoding, classifier, regressor)
    return Forecaster(model, active, candidates)


def forecast_with(
    model: TwoStageModel, history: DataFrame, start: date, end: date
) -> DataFrame:
    """Forecast from a newer history using a previously fitted model.

    Returns one row per Monday and active product. saved_code is null for products unseen in
    training. predicted_quantity is null for those and for products with no candidate line.
    """
    key = model.key
    code_col = get_code_column(model.key)
    active = _compute_and_log_active_range(history, key)
    products = materialize(
        active.products.drop(code_col).join(model.dictionary, key, "left")
    )
    known_products = replace(
        active, products=products.where(F.col(code_col).isNotNull())
    )
    lines = _drop_invalid_inputs(compute_line_features(history, known_products))
    scored = with_sell_probability(model.classifier, lines)
    forecaster = Forecaster(
        model, known_products, filter_candidate_lines(scored, key, model.settings)
    )
    predictions = forecaster.forecast(start, end).select(
        "forecast_date", key, "predicted_quantity", "sell_probability"
    )
    saved_code = F.col(code_col).alias("saved_code")
    named_products = active.with_names(products).select(key, saved_code, "product_name")
    return explode_mondays(named_products, start, end).join(
        predictions, ["forecast_date", key], "left"
    )
