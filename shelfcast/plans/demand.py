"""Queries that describe each product's demand over time."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import estimates, patterns, weekly
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import HISTORY_CTE


def weekly_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a zero-filled weekly series per product, with rolling four-week totals and means."""
    return weekly.weekly_demand(sales_history(spark, sf_dir))


WEEKLY_DEMAND_SQL = f"""
WITH {HISTORY_CTE},
weeks AS (
    SELECT pno, CAST(unnest(generate_series(date_trunc('week', min(sold_at)), max(anchor),
                                            INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM sold
    GROUP BY pno
),
series AS (
    SELECT weeks.pno, week_start, count(line_id) AS lines, coalesce(sum(qty), 0) AS qty
    FROM weeks LEFT JOIN sold ON sold.pno = weeks.pno AND date_trunc('week', sold_at) = week_start
    GROUP BY ALL
)
SELECT *, sum(qty) OVER four_weeks AS four_week_qty, avg(qty) OVER four_weeks AS four_week_mean
FROM series
WINDOW four_weeks AS (PARTITION BY pno ORDER BY week_start ROWS 3 PRECEDING)
"""


def four_week_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the product's trailing 28-day line count and quantity for each sales line."""
    return patterns.compute_four_week_sales(sales_history(spark, sf_dir))


FOUR_WEEK_SALES_SQL = f"""
WITH {HISTORY_CTE}
SELECT line_id, pno, sold_at,
       count(*) OVER four_weeks AS lines_28d, coalesce(sum(qty) OVER four_weeks, 0) AS qty_28d
FROM sold
WINDOW four_weeks AS (PARTITION BY pno ORDER BY sold_at RANGE INTERVAL 28 DAY PRECEDING)
"""


def seasonal_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a seasonal demand index per product and calendar month."""
    return patterns.compute_seasonal_indexes(sales_history(spark, sf_dir))


SEASONAL_INDEXES_SQL = f"""
WITH {HISTORY_CTE},
span_dates AS (
    SELECT pno, unnest(generate_series(CAST(min(sold_at) AS DATE), CAST(max(sold_at) AS DATE),
                                       INTERVAL 1 DAY)) AS day
    FROM sold
    GROUP BY pno
),
spans AS (SELECT pno, month(day) AS sale_month, count(*) AS span_days FROM span_dates GROUP BY ALL),
totals AS (SELECT pno, month(sold_at) AS sale_month, sum(qty) AS total FROM sold GROUP BY ALL)
SELECT pno, CAST(sale_month AS INT) AS sale_month, CAST(span_days AS INT) AS span_days,
       coalesce(total, 0) AS qty,
       CASE WHEN sum(total) OVER product > 0
            THEN (qty / span_days) / (sum(total) OVER product / sum(span_days) OVER product)
       END AS seasonal_index
FROM spans LEFT JOIN totals USING (pno, sale_month)
WINDOW product AS (PARTITION BY pno)
QUALIFY sum(span_days) OVER product >= 365
"""


def quantity_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines above the point-in-time forecast cap: 1.5 times the product's prior maximum."""
    return patterns.find_quantity_spikes(sales_history(spark, sf_dir))


QUANTITY_SPIKES_SQL = f"""
WITH {HISTORY_CTE}
SELECT line_id, store, pno, sold_at, qty,
       count(*) OVER earlier AS earlier_lines, max(qty) OVER earlier AS earlier_max,
       qty / earlier_max AS ratio
FROM sold
WHERE qty IS NOT NULL
WINDOW earlier AS (
    PARTITION BY pno ORDER BY sold_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY earlier_max > 0 AND qty > 1.5 * earlier_max
"""


def approx_quantity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate line quantity quantiles per product, a more robust basis for forecast caps."""
    return estimates.estimate_quantity_quantiles(sales_history(spark, sf_dir))


def demand_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy.

    Use the pattern to choose a suitable forecasting method.
    """
    return patterns.classify_demand_patterns(sales_history(spark, sf_dir))


DEMAND_PATTERNS_SQL = f"""
WITH {HISTORY_CTE},
demands AS (
    SELECT pno, date_diff('day', date_trunc('week', sold_at), anchor) // 7 + 1 AS weeks_since,
           sum(qty) AS size
    FROM sold
    GROUP BY ALL
    HAVING size > 0
)
SELECT pno, count(*) AS demand_weeks, max(weeks_since) / count(*) AS mean_interval,
       var_pop(size) / avg(size) ^ 2 AS size_variation,
       if(round(size_variation, 9) > 0.49, if(mean_interval > 1.32, 'lumpy', 'erratic'),
          if(mean_interval > 1.32, 'intermittent', 'smooth')) AS pattern
FROM demands
GROUP BY pno
"""
