"""Queries that run the two-stage forecast for the weeks after the last sale in the input tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.jobs import forecasting, onboarding, requests, weekly
from shelfcast.jobs.history import open_history, upsert_exports
from shelfcast.models import two_stage
from shelfcast.plans._inputs import sales_history
from shelfcast.schemas import get_forecast_headers
from shelfcast.settings import ForecastSettings
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_table, get_table_path

FIRST_MONDAY = date(2024, 10, 28)
TRAINING_CUTOFF = datetime(2024, 10, 14)
SELECTED_STORE = "cazzle_lane"
SELECTED_DATE_RANGE = (date(2024, 12, 24), date(2025, 1, 6))
OUTLOOK_STORE = "brinmoor"


def get_forecast_date_range(num_weeks: int) -> tuple[date, date]:
    """Return the inclusive start and end dates of a forecast horizon of ``num_weeks`` weeks."""
    return FIRST_MONDAY, FIRST_MONDAY + timedelta(weeks=num_weeks, days=-1)


def forecast_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast next week's demand across all stores and publish it as CSV and JSON."""
    history_path = get_table_path(sf_dir, "sales_history")
    output_dir = create_scratch_folder(spark, "forecast")
    return forecasting.forecast_demand(
        spark, history_path, *get_forecast_date_range(1), output_dir
    ).rows


def forecast_by_sku(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next four weeks from the POS feed and publish the result as CSV and JSON."""
    pos_df = read_table(spark, sf_dir, "sku_lines")
    output_dir = create_scratch_folder(spark, "forecast")
    output_paths = f"{output_dir}/csv", f"{output_dir}/json"
    return forecasting.forecast_by_sku(
        pos_df, *get_forecast_date_range(4), *output_paths
    ).rows


def forecast_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast one store for a request that spans the year boundary and return the saved rows."""
    history_df, stores_df = (
        read_table(spark, sf_dir, name) for name in ("sales_history", "stores")
    )
    output_dir = create_scratch_folder(spark, "forecast")
    return requests.forecast_store(
        history_df, stores_df, SELECTED_STORE, *SELECTED_DATE_RANGE, output_dir
    )


def forecast_requested_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each requested store over the date range of its latest valid request."""
    table_names = ("sales_history", "forecast_requests", "stores")
    input_dfs = [read_table(spark, sf_dir, name) for name in table_names]
    return requests.forecast_requested_stores(
        *input_dfs, create_scratch_folder(spark, "forecast")
    )


def export_to_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw exports, save the history, train the models and publish a forecast."""
    exports_path = get_table_path(sf_dir, "export_lines")
    output_dir = create_scratch_folder(spark, "forecast")
    return forecasting.clean_and_forecast(
        spark, exports_path, *get_forecast_date_range(1), output_dir
    ).rows


def weekly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the exports into the history table, then publish best sellers and a forecast."""
    initial_df = read_table(spark, sf_dir, "sales_history")
    history_table = open_history(
        spark, create_scratch_folder(spark, "history"), initial_df
    )
    exports_df = read_table(spark, sf_dir, "export_lines")
    return weekly.run_weekly_refresh(
        history_table, exports_df, FIRST_MONDAY, create_scratch_folder(spark, "week")
    )


def forecast_from_stored_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the exports into the history table, then rank and forecast one store's products."""
    history_path = create_scratch_folder(spark, "history")
    stores_df = read_table(spark, sf_dir, "stores")
    history_table = open_history(
        spark, history_path, read_table(spark, sf_dir, "sales_history")
    )
    upsert_exports(history_table, read_table(spark, sf_dir, "export_lines"))
    output_dir = create_scratch_folder(spark, "forecast")
    return requests.build_store_outlook(
        history_path, stores_df, OUTLOOK_STORE, *get_forecast_date_range(2), output_dir
    )


def onboard_regional_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean exports with unknown date formats and publish best sellers and an initial forecast."""
    exports_path = get_table_path(sf_dir, "regional_export_lines")
    output_dir = create_scratch_folder(spark, "region")
    return onboarding.onboard_exports(spark, exports_path, FIRST_MONDAY, output_dir)


def forecast_overdue_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast only the active products that have not sold for more than three weeks."""
    settings = ForecastSettings(min_idle_weeks=3)
    forecaster = two_stage.fit(sales_history(spark, sf_dir), settings=settings)
    forecast_df = forecaster.forecast(*get_forecast_date_range(1))
    return forecast_df.select(*get_forecast_headers("pno"), "days_since_last_sale")


def forecast_likeliest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast using only the ten candidate lines with the highest sell probability."""
    settings = ForecastSettings(likeliest_lines=10)
    forecaster = two_stage.fit(sales_history(spark, sf_dir), settings=settings)
    detail_cols = [F.col("kept_lines").cast("int"), "best_line_id", "sell_probability"]
    return forecaster.forecast(*get_forecast_date_range(1)).select(
        *get_forecast_headers("pno"), *detail_cols
    )


def forecast_from_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on all but the last two weeks, save the models, and forecast without retraining."""
    history_df = read_table(spark, sf_dir, "sales_history")
    model_dir = create_scratch_folder(spark, "models")
    forecasting.train_models(
        history_df.where(F.col("sold_at") < timestamp_ntz_literal(TRAINING_CUTOFF)),
        model_dir,
    )
    forecast_df = forecasting.forecast_from_saved_models(
        history_df, model_dir, *get_forecast_date_range(2)
    )
    return forecast_df.drop("sell_probability")
