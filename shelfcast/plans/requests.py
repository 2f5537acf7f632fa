"""Queries over the forecast request log."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import requests
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import REQUESTS_CTE
from shelfcast.sources.tables import read_table


def _load_validated_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    requests_df = read_table(spark, sf_dir, "forecast_requests")
    return requests.validate_requests(requests_df, read_table(spark, sf_dir, "stores"))


def validate_forecast_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request's store and date range, and count the Mondays in the range."""
    columns = ["request_id", "store", "first_day", "last_day", "mondays", "status"]
    return _load_validated_requests(spark, sf_dir).select(*columns)


VALIDATE_FORECAST_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, store, first_day, last_day, mondays, status FROM requests
"""


def requested_mondays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's requested Mondays with the forecast horizon from its latest sale."""
    return requests.summarize_requested_mondays(
        _load_validated_requests(spark, sf_dir), sales_history(spark, sf_dir)
    )


REQUESTED_MONDAYS_SQL = f"""
WITH {REQUESTS_CTE},
anchors AS (SELECT store, CAST(max(sold_at) AS DATE) AS anchor FROM sales_history GROUP BY store)
SELECT store, forecast_date, count(*) AS requests, min(submitted_at) AS first_submitted_at,
       CAST(weekofyear(forecast_date) AS INT) AS iso_week,
       CAST(month(forecast_date) AS INT) AS sale_month,
       CAST(forecast_date - anchor AS INT) AS days_ahead
FROM (SELECT *, unnest(monday_list) AS forecast_date FROM requests WHERE status = 'ok')
LEFT JOIN anchors USING (store)
GROUP BY store, forecast_date, anchor
"""
