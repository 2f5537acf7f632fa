"""Queries for baseline forecasts that require no trained model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.forecasting import publish_by_store
from shelfcast.operators import baselines
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import (
    HISTORY_CTE,
    WEEKLY_FEATURES_CTE,
    PRODUCT_STATES_CTE,
)
from shelfcast.sources.scratch import create_scratch_folder


def baseline_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every store's next four Mondays from each product's last four sales lines."""
    return baselines.build_baseline_forecast(sales_history(spark, sf_dir))


BASELINE_FORECAST_SQL = f"""
WITH {PRODUCT_STATES_CTE}
SELECT store,
       CAST(date_trunc('week', store_anchor) AS DATE) + unnest([7, 14, 21, 28]) AS forecast_date,
       pno, product_name, predicted_quantity
FROM prepared
"""


def publish_forecast_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the baseline forecast per store as CSV and JSON, and read both back."""
    output_dir = create_scratch_folder(spark, "forecast")
    return publish_by_store(
        baseline_forecast(spark, sf_dir), f"{output_dir}/csv", f"{output_dir}/json"
    )


PUBLISH_FORECAST_FILES_SQL = f"""
SELECT unnest(['csv', 'json']) AS file_format, * REPLACE (nullif(product_name, '') AS product_name)
FROM ({BASELINE_FORECAST_SQL})
"""


def baseline_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest three baseline forecasts on every past Monday and report MAE and RMSE."""
    return baselines.backtest_baselines(sales_history(spark, sf_dir))


BASELINE_BACKTEST_SQL = f"""
WITH {WEEKLY_FEATURES_CTE},
means AS (
    SELECT pno, sold_at,
           avg(qty) OVER (PARTITION BY pno ORDER BY sold_at, line_id ROWS 3 PRECEDING) AS mean
    FROM sold
    QUALIFY line_id = max(line_id) OVER (PARTITION BY pno, sold_at)
),
predictions AS (
    SELECT week_start, next_qty,
           unnest(['last_week', 'four_week_mean', 'four_line_mean']) AS method,
           ceil(unnest([qty_last_week, qty_last_4w / 4, coalesce(mean, 0)])) AS predicted
    FROM mondays ASOF JOIN means
      ON mondays.pno = means.pno AND CAST(week_start AS TIMESTAMP) > sold_at
)
SELECT method, week_start, count(*) AS products,
       sum(predicted) AS predicted_total, sum(next_qty) AS actual_total,
       avg(abs(predicted - next_qty)) AS mae, sqrt(avg((predicted - next_qty) ** 2)) AS rmse
FROM predictions
GROUP BY method, week_start
"""


def recursive_weekly_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast eight weeks ahead by recursively applying a four-week moving average."""
    return baselines.build_recursive_forecast(sales_history(spark, sf_dir))


RECURSIVE_WEEKLY_FORECAST_SQL = f"""
WITH RECURSIVE {HISTORY_CTE},
recent AS (
    SELECT pno, coalesce(qty, 0) AS qty, CAST(date_trunc('week', anchor) AS DATE) AS monday,
           (monday - CAST(date_trunc('week', sold_at) AS DATE)) // 7 AS weeks_ago
    FROM sold
    WHERE weeks_ago <= 3
),
rolled(pno, monday, weeks_ahead, a, b, c, d) AS (
    SELECT pno, monday, 0, sum(if(weeks_ago = 3, qty, 0)), sum(if(weeks_ago = 2, qty, 0)),
           sum(if(weeks_ago = 1, qty, 0)), sum(if(weeks_ago = 0, qty, 0))
    FROM recent
    GROUP BY pno, monday
    UNION ALL
    SELECT pno, monday + 7, weeks_ahead + 1, b, c, d, (a + b + c + d) / 4
    FROM rolled
    WHERE weeks_ahead < 8
)
SELECT pno, weeks_ahead, monday AS forecast_date, d AS expected_qty,
       ceil(d) + 0 AS predicted_quantity
FROM rolled
WHERE weeks_ahead > 0
"""


def intermittent_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast a weekly rate for intermittent demand using Croston's method.

    Demand size and the interval between demands are smoothed separately.
    """
    return baselines.build_croston_forecast(sales_history(spark, sf_dir))


INTERMITTENT_DEMAND_FORECAST_SQL = f"""
WITH {HISTORY_CTE},
demands AS (
    SELECT pno, CAST(date_trunc('week', sold_at) AS DATE) AS week, sum(qty) AS size
    FROM sold
    GROUP BY ALL
    HAVING size > 0
),
weighted AS (
    SELECT pno, size, (week - lag(week) OVER (PARTITION BY pno ORDER BY week)) / 7 AS wait,
           if(wait IS NULL, 1, 0.1)
               * 0.9 ** (row_number() OVER (PARTITION BY pno ORDER BY week DESC) - 1) AS weight
    FROM demands
)
SELECT pno, count(*) AS demand_weeks, sum(weight * size) AS demand_size,
       sum(weight * coalesce(wait, 1)) AS demand_interval,
       demand_size / demand_interval AS weekly_rate
FROM weighted
GROUP BY pno
"""
