"""Queries that rank best sellers."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import ranking as jobs
from shelfcast.operators import estimates, ranking
from shelfcast.plans._inputs import sales_history, read_pos_history
from shelfcast.plans.shared_sql import (
    EXPORTS_CTE,
    HISTORY_CTE,
    PRODUCT_STATES_CTE,
    STORE_RANKING_CTE,
)
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_table, get_table_path

MIN_VOLUME_SHARE = 0.0015

_TOP_TEN_QUERY = """
top_ten AS (
    SELECT pno, coalesce(sum(qty), 0) AS total,
           CAST(row_number() OVER (ORDER BY total DESC, pno) AS INT) AS sales_rank
    FROM sold
    WHERE sold_at >= anchor - INTERVAL 6 MONTH
    GROUP BY pno
    QUALIFY sales_rank <= 10
)
SELECT DISTINCT pno, memo, total AS qty, sales_rank FROM top_ten JOIN sold USING (pno)
"""


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products of the last six months, with one row per name ever used."""
    return jobs.top_products(read_table(spark, sf_dir, "sales_history"))


TOP_PRODUCTS_SQL = f"WITH {HISTORY_CTE}, {_TOP_TEN_QUERY}"


def export_to_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the exports, write the history as CSV, then read it back and rank its products."""
    history_path = create_scratch_folder(spark, "history")
    return jobs.clean_and_rank_products(
        spark, get_table_path(sf_dir, "export_lines"), history_path
    )


EXPORT_TO_TOP_PRODUCTS_SQL = f"""
WITH {EXPORTS_CTE},
sold AS (SELECT *, (SELECT max(sold_at) FROM cleaned) AS anchor FROM cleaned WHERE pno <> 'N/A'),
{_TOP_TEN_QUERY}
"""


def top_products_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's top ten products over the six months up to that store's latest sale."""
    stores_df = read_table(spark, sf_dir, "stores")
    return ranking.top_products_by_store(sales_history(spark, sf_dir), stores_df)


TOP_PRODUCTS_BY_STORE_SQL = f"""
WITH {PRODUCT_STATES_CTE}, {STORE_RANKING_CTE}
SELECT store, pno, store_name, sales_rank, qty, product_name
FROM store_ranking JOIN states USING (store, pno) LEFT JOIN stores USING (store)
"""


def top_products_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling six-month top ten for each month, with the previous month's ranks."""
    return ranking.top_products_by_month(sales_history(spark, sf_dir))


TOP_PRODUCTS_BY_MONTH_SQL = f"""
WITH {HISTORY_CTE},
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(sold_at)), max(sold_at),
                                       INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM sold
),
lists AS (
    SELECT month_start, pno, coalesce(sum(qty), 0) AS total,
           CAST(row_number() OVER (PARTITION BY month_start ORDER BY total DESC, pno) AS INT)
               AS sales_rank
    FROM months
    JOIN sold ON sold_at >= month_start - INTERVAL 5 MONTH
             AND sold_at < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, pno
    QUALIFY sales_rank <= 10
)
SELECT this.month_start, this.pno, this.sales_rank, this.total AS qty,
       earlier.sales_rank AS previous_rank
FROM lists AS this
LEFT JOIN lists AS earlier
       ON earlier.pno = this.pno AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
"""


def product_volume_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all products by six-month volume and assign ABC classes by cumulative share."""
    return ranking.assign_abc_classes(sales_history(spark, sf_dir))


PRODUCT_VOLUME_CLASSES_SQL = f"""
WITH {HISTORY_CTE},
totals AS (
    SELECT pno, sum(qty) AS qty
    FROM sold
    WHERE sold_at >= anchor - INTERVAL 6 MONTH
    GROUP BY pno
    HAVING sum(qty) > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(qty) OVER best_first AS so_far, sum(qty) OVER () AS volume
    FROM totals
    WINDOW best_first AS (ORDER BY qty DESC, pno)
)
SELECT pno, qty, sales_rank, so_far / volume AS cumulative_share,
       CASE WHEN (so_far - qty) / volume < 0.8 THEN 'A'
            WHEN (so_far - qty) / volume < 0.95 THEN 'B'
            ELSE 'C'
       END AS volume_class
FROM ranked
"""


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy-hitter SKUs that account for at least 0.15% of the last six months' volume."""
    return estimates.find_heavy_hitters(
        read_pos_history(spark, sf_dir), "sku", MIN_VOLUME_SHARE
    )


APPROX_BEST_SELLERS_SQL = f"""
SELECT sku, sum(qty) AS estimated_qty, sum(sum(qty)) OVER () AS total_qty
FROM sku_lines
WHERE sku IS NOT NULL AND qty > 0 AND NOT isnan(qty)
  AND sold_at >= (SELECT max(sold_at) - INTERVAL 6 MONTH FROM sku_lines)
GROUP BY sku
QUALIFY estimated_qty >= total_qty * {MIN_VOLUME_SHARE}
"""
