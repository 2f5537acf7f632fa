"""Queries for individual forecast stages: guards, calendar, training, prediction and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.periods import mondays_between
from shelfcast.models import evaluation, two_stage
from shelfcast.operators.forecast import count_possible_candidates
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.activity import HISTORY_DIAGNOSTICS_SQL, history_diagnostics
from shelfcast.plans.baselines import BASELINE_FORECAST_SQL, baseline_forecast
from shelfcast.plans.forecasting import get_forecast_date_range
from shelfcast.plans.requests import validate_forecast_requests
from shelfcast.plans.shared_sql import HISTORY_CTE, REQUESTS_CTE
from shelfcast.sources.forecast_files import ForecastFiles, as_json_records
from shelfcast.sources.scratch import create_scratch_folder


def empty_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag stores whose forecast would stop before training because they have no active lines."""
    stops_col = (~F.col("can_forecast")).alias("stops")
    return history_diagnostics(spark, sf_dir).select("store", "active_lines", stops_col)


EMPTY_GUARD_SQL = f"""
SELECT store, active_lines, active_lines = 0 AS stops FROM ({HISTORY_DIAGNOSTICS_SQL})
"""


def no_candidates_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag stores with active lines whose forecast would be empty regardless of the classifier."""
    return count_possible_candidates(sales_history(spark, sf_dir))


NO_CANDIDATES_GUARD_SQL = f"""
WITH {HISTORY_CTE},
means AS (
    SELECT store,
           avg(qty) OVER (
               PARTITION BY store, pno ORDER BY sold_at, line_id ROWS 3 PRECEDING
           ) AS mean
    FROM sold
    QUALIFY max(sold_at) OVER (PARTITION BY store, pno) >= store_anchor - INTERVAL 28 DAY
)
SELECT store, count(*) FILTER (mean > 1) AS possible_lines, possible_lines = 0 AS stops
FROM means
GROUP BY store
"""


def monday_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each request into one row per Monday in its inclusive date range."""
    mondays_col = F.explode(mondays_between(F.col("first_day"), F.col("last_day")))
    requests_df = validate_forecast_requests(spark, sf_dir)
    return requests_df.select("request_id", mondays_col.alias("forecast_date"))


MONDAY_CALENDAR_SQL = f"""
WITH {REQUESTS_CTE} SELECT request_id, unnest(monday_list) AS forecast_date FROM requests
"""


def fit_sell_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the classifier and return its Brier score on the training and holdout splits."""
    scored_df = evaluation.score_lines(sales_history(spark, sf_dir))
    return evaluation.compute_mse_by_split(
        scored_df, "will_sell_next_week", "sell_probability"
    )


def score_sell_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted sell probability for each sales line of an active product."""
    scored_df = evaluation.score_lines(sales_history(spark, sf_dir))
    return scored_df.select("line_id", "pno", "sell_probability")


def fit_qty_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the regressor and return its mean squared error on the training and holdout splits."""
    predictions_df = evaluation.predict_quantities(sales_history(spark, sf_dir))
    return evaluation.compute_mse_by_split(predictions_df, "qty", "estimated_qty")


def predict_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regressor's predictions for four Mondays before and after capping and rounding."""
    forecast_df = two_stage.fit(sales_history(spark, sf_dir)).forecast(
        *get_forecast_date_range(4)
    )
    return forecast_df.select(
        "forecast_date", "pno", "estimated_qty", "max_qty", "predicted_quantity"
    )


def _save_baseline_forecast(spark: SparkSession, sf_dir: str) -> ForecastFiles:
    files = ForecastFiles.under(create_scratch_folder(spark, "forecast"))
    files.write(baseline_forecast(spark, sf_dir), by_store=True)
    return files


def forecast_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the baseline forecast and read it back from the CSV output."""
    return _save_baseline_forecast(spark, sf_dir).read(spark, "csv", by_store=True)


FORECAST_CSV_SINK_SQL = f"""
SELECT forecast_date, pno, nullif(product_name, '') AS product_name, predicted_quantity, store
FROM ({BASELINE_FORECAST_SQL})
"""


def forecast_json_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the baseline forecast and read it back from the JSON output."""
    return _save_baseline_forecast(spark, sf_dir).read(spark, "json", by_store=True)


FORECAST_JSON_SINK_SQL = (
    f"SELECT * EXCLUDE (store), store FROM ({BASELINE_FORECAST_SQL})"
)


def forecast_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute control totals per store and forecast date from the saved baseline forecast."""
    grouped = forecast_csv_sink(spark, sf_dir).groupBy("store", "forecast_date")
    return grouped.agg(
        F.count("*").alias("products"), F.sum("predicted_quantity").alias("quantity")
    )


FORECAST_SCAN_SQL = f"""
SELECT store, forecast_date, count(*) AS products, sum(predicted_quantity) AS quantity
FROM ({BASELINE_FORECAST_SQL})
GROUP BY store, forecast_date
"""


def to_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each baseline forecast row as a JSON record for a message queue or web page."""
    return as_json_records(baseline_forecast(spark, sf_dir))
