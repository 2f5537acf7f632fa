"""Queries that train and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import evaluation, next_week, two_stage
from shelfcast.plans._inputs import sales_history


def sell_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the classifier, score every active line, and flag candidate and holdout lines."""
    return evaluation.predict_sell_probabilities(sales_history(spark, sf_dir))


def quantity_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train only the regressor and return the predicted and actual quantity for each line."""
    return evaluation.predict_quantities(sales_history(spark, sf_dir))


def tune_quantity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the regressor's size hyperparameters with three-fold cross-validation."""
    return evaluation.tune_quantity_model(sales_history(spark, sf_dir))


def model_input_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the five features by importance for the classifier and the regressor."""
    return evaluation.rank_feature_importances(
        two_stage.fit(sales_history(spark, sf_dir)).model
    )


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out the last four weeks, forecast them, and compare with actual sales."""
    return evaluation.backtest(sales_history(spark, sf_dir))


def forecast_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two-stage forecast with baseline forecasts over the last four weeks."""
    return evaluation.build_backtest_scorecard(sales_history(spark, sf_dir))


def next_week_demand_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict whether and how much each product sells next week; test on the last eight weeks."""
    return next_week.demand_estimates(sales_history(spark, sf_dir))


def next_week_stock_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict next week's stock for a 90% service level; test on eight weeks."""
    return next_week.stock_levels(sales_history(spark, sf_dir))
