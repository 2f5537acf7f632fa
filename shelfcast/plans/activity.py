"""Queries for store-level product activity."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import activity, estimates, history_audit
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import HISTORY_CTE
from shelfcast.sources.tables import read_table


def history_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute data quality metrics per store and flag whether its history supports a forecast."""
    stores = read_table(spark, sf_dir, "stores")
    return activity.compute_history_diagnostics(sales_history(spark, sf_dir), stores)


HISTORY_DIAGNOSTICS_SQL = f"""
WITH {HISTORY_CTE},
marked AS (
    SELECT *, pno IS NOT NULL
              AND max(sold_at) OVER (PARTITION BY store, pno) >= store_anchor - INTERVAL 28 DAY
                  AS is_active
    FROM history
)
SELECT store, bool_or(store_name IS NOT NULL) AS listed,
       count(line_id) AS lines,
       count(line_id) - count(sold_at) AS undated_lines,
       count(line_id) - count(pno) AS uncoded_lines,
       count(line_id) - count(qty) AS no_qty_lines,
       max(sold_at) AS anchor_at,
       count(DISTINCT pno) FILTER (is_active) AS active_products,
       count(sold_at) FILTER (is_active) AS active_lines,
       active_lines > 0 AS can_forecast
FROM stores FULL JOIN marked USING (store)
GROUP BY store
"""


def active_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products sold in each store's last four weeks, with recency metrics."""
    return activity.active_products(sales_history(spark, sf_dir))


ACTIVE_PRODUCTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT store, pno, max(sold_at) AS last_sold_at,
       date_sub('day', last_sold_at, store_anchor) AS days_since_last_sale,
       days_since_last_sale / 7 AS recency_score,
       count(*) FILTER (sold_at >= store_anchor - INTERVAL 28 DAY) AS recent_lines,
       coalesce(sum(qty) FILTER (sold_at >= store_anchor - INTERVAL 28 DAY), 0) AS recent_qty,
       count(*) AS history_lines
FROM sold
GROUP BY store, pno, store_anchor
HAVING recent_lines > 0
"""


def lapsed_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products sold in a store's last six months but not in its last four weeks.

    These products are excluded from the forecast.
    """
    return activity.find_lapsed_products(sales_history(spark, sf_dir))


LAPSED_PRODUCTS_SQL = f"""
WITH {HISTORY_CTE},
selling AS (SELECT DISTINCT store, pno FROM sold WHERE sold_at >= store_anchor - INTERVAL 28 DAY)
SELECT store, pno, max(sold_at) AS last_sold_at,
       date_sub('day', last_sold_at, store_anchor) AS days_since_last_sale,
       coalesce(sum(qty), 0) AS six_month_qty,
       (SELECT count(*) FROM selling WHERE selling.pno = sold.pno) AS active_stores
FROM sold ANTI JOIN selling USING (store, pno)
WHERE sold_at >= store_anchor - INTERVAL 6 MONTH
GROUP BY store, pno, store_anchor
"""


def active_products_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active, newly active and newly inactive products per store and week."""
    return activity.count_active_products_by_week(sales_history(spark, sf_dir))


ACTIVE_PRODUCTS_BY_WEEK_SQL = f"""
WITH {HISTORY_CTE},
selling AS (
    SELECT DISTINCT store, pno, CAST(date_trunc('week', sold_at) AS DATE) AS week FROM sold
),
weeks AS (
    SELECT store,
           CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM selling
    GROUP BY store
),
presence AS (
    SELECT weeks.store, week_start, pno,
           bool_or(week >= week_start - 21) AS is_active, bool_or(week < week_start) AS was_active
    FROM weeks
    LEFT JOIN selling ON selling.store = weeks.store AND week BETWEEN week_start - 28 AND week_start
    GROUP BY ALL
)
SELECT store, week_start,
       count(*) FILTER (is_active) AS active_products,
       count(*) FILTER (is_active AND NOT was_active) AS entered,
       count(*) FILTER (was_active AND NOT is_active) AS dropped
FROM presence
GROUP BY store, week_start
"""


def reorder_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize days between sales per store and product, and estimate the next sale date."""
    return activity.compute_reorder_intervals(sales_history(spark, sf_dir))


REORDER_INTERVALS_SQL = f"""
WITH {HISTORY_CTE},
gaps AS (
    SELECT *, CAST(day - lag(day) OVER (PARTITION BY store, pno ORDER BY day) AS INT) AS gap
    FROM (SELECT DISTINCT store, pno, CAST(sold_at AS DATE) AS day FROM sold)
)
SELECT store, pno, count(*) AS sale_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap) AS max_gap, count(*) FILTER (gap <= 7) / count(gap) AS within_week_share,
       max(day) + CAST(ceil(median_gap) AS INT) AS next_due
FROM gaps
GROUP BY store, pno
HAVING sale_days > 1
"""


def approx_products_sold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each store's distinct product count per month and per six months."""
    return estimates.estimate_distinct_products(sales_history(spark, sf_dir))


def double_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate sales recorded under different line IDs, with their surplus quantity."""
    return history_audit.find_duplicate_sales(sales_history(spark, sf_dir))


DOUBLE_BOOKINGS_SQL = f"""
WITH {HISTORY_CTE}
SELECT store, pno, sold_at, memo, qty, min(line_id) AS first_line_id, count(*) AS lines,
       coalesce(sum(qty) - qty, 0) AS surplus_qty, CAST(sold_at AS TIME) > '00:00' AS has_time
FROM sold
GROUP BY store, pno, sold_at, memo, qty
HAVING count(*) > 1
"""


def quantity_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect drift in each store's recent line quantities using the population stability index."""
    return history_audit.compute_quantity_drift(sales_history(spark, sf_dir))


QUANTITY_DRIFT_SQL = f"""
WITH {HISTORY_CTE},
bands AS (
    SELECT store, if(qty <= 0, -1, least(ceil(log2(greatest(qty, 1))), 7)) AS band,
           count(*) FILTER (sold_at < store_anchor - INTERVAL 28 DAY) AS earlier,
           count(*) FILTER (sold_at >= store_anchor - INTERVAL 28 DAY) AS recent
    FROM sold
    WHERE qty IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT store, CAST(sum(earlier) AS BIGINT) AS earlier_lines,
           CAST(sum(recent) AS BIGINT) AS recent_lines
    FROM bands
    GROUP BY store
    HAVING earlier_lines > 0 AND recent_lines > 0
),
shares AS (
    SELECT *, if(earlier = 0, 0.5, earlier) / earlier_lines AS old,
           if(recent = 0, 0.5, recent) / recent_lines AS new
    FROM bands JOIN sizes USING (store)
)
SELECT store, earlier_lines, recent_lines, sum((new - old) * ln(new / old)) AS stability_index,
       stability_index > 0.25 AS has_drifted
FROM shares
GROUP BY store, earlier_lines, recent_lines
"""
