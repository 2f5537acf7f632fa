"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import KEPT
from shelfcast.plans.shared_sql import (
    EXPORTS_CTE,
    HISTORY_CTE,
    MERGED_CTE,
    REQUESTS_CTE,
    PRODUCT_STATES_CTE,
    STORE_RANKING_CTE,
)
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.streaming import exports, launch, products, ranking, requests
from shelfcast.streaming.running import await_all


def _run_stream_to_completion(
    launcher: launch.Launcher, spark: SparkSession, sf_dir: str
) -> str:
    """Run a stream over all available input in a new scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, "stream")
    await_all(launcher(spark, sf_dir, output_dir, None))
    return output_dir


def stream_clean_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean streamed export rows into history and quarantine tables and return their union."""
    output_dir = _run_stream_to_completion(launch.cleaning, spark, sf_dir)
    base_schema = "seq bigint, store string"
    line_schema = f"{base_schema}, sold_at timestamp_ntz, pno string, qty double"
    valid_df = (
        spark.read.schema(line_schema)
        .parquet(f"{output_dir}/history")
        .withColumn("outcome", F.lit(KEPT))
    )
    quarantined_df = spark.read.schema(f"{base_schema}, outcome string").parquet(
        f"{output_dir}/quarantine"
    )
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


STREAM_CLEAN_SALES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT seq, checked.store, outcome, cleaned.sold_at, cleaned.pno, cleaned.qty
FROM checked LEFT JOIN cleaned USING (seq)
"""


def stream_history_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the export stream into the history table, keeping each line's latest version."""
    output_dir = _run_stream_to_completion(launch.history_upsert, spark, sf_dir)
    return exports.open_history_table(spark, output_dir).read()


STREAM_HISTORY_UPSERT_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def stream_weekly_sku_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weekly demand per SKU from the POS stream, deduplicating redelivered lines."""
    output_dir = _run_stream_to_completion(launch.weekly_sku_demand, spark, sf_dir)
    return products.open_weekly_demand_table(spark, output_dir).read()


STREAM_WEEKLY_SKU_DEMAND_SQL = """
SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, count(*) AS lines,
       coalesce(sum(units), 0) AS qty, max(units) AS max_qty
FROM (SELECT DISTINCT line_id, sku, sold_at, if(isnan(qty), NULL, qty) AS units FROM sku_lines)
WHERE sku IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL
"""


def stream_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each store's six-month top ten products as sales lines arrive."""
    output_dir = _run_stream_to_completion(launch.top_products, spark, sf_dir)
    return ranking.open_ranking_table(spark, output_dir).read()


STREAM_TOP_PRODUCTS_SQL = f"""
WITH {HISTORY_CTE}, {STORE_RANKING_CTE}
SELECT store, pno, sales_rank, qty, anchor_at FROM store_ranking
"""


def stream_product_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the latest forecast features for each store and product."""
    output_dir = _run_stream_to_completion(launch.product_states, spark, sf_dir)
    feature_cols = [
        "last_sold_at",
        "sales_last_4w",
        "avg_weekly_sales",
        "max_qty",
        "product_name",
    ]
    states_df = products.open_product_state_table(spark, output_dir).read()
    return states_df.select("store", "pno", "lines", *feature_cols)


STREAM_PRODUCT_STATE_SQL = (
    f"WITH {PRODUCT_STATES_CTE} SELECT * EXCLUDE (store_anchor) FROM states"
)


def stream_selling_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize streamed sales into periods of continuous activity per store and product."""
    output_dir = _run_stream_to_completion(launch.selling_spells, spark, sf_dir)
    return products.open_spell_table(spark, output_dir).read()


STREAM_SELLING_SPELLS_SQL = f"""
WITH {HISTORY_CTE},
marked AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY store, pno ORDER BY sold_at)
                        + INTERVAL 28 DAY AS follows_gap
    FROM sold
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY store, pno ORDER BY sold_at) AS spell
    FROM marked
)
SELECT store, pno, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS lines,
       coalesce(sum(qty), 0) AS qty
FROM numbered
GROUP BY store, pno, spell
"""


def stream_forecast_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Respond once to each streamed request, using the store's baseline forecast quantities."""
    output_dir = _run_stream_to_completion(launch.request_answers, spark, sf_dir)
    return requests.read_answers(spark, output_dir)


STREAM_FORECAST_REQUESTS_SQL = f"""
WITH {PRODUCT_STATES_CTE}, {REQUESTS_CTE},
offers AS (
    SELECT store, count(*) AS size, sum(predicted_quantity) AS weekly FROM prepared GROUP BY store
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN mondays END AS mondays,
       CASE WHEN status = 'ok' THEN coalesce(size, 0) END AS products,
       CASE WHEN status = 'ok' THEN mondays * coalesce(weekly, 0) END AS total_quantity
FROM requests LEFT JOIN offers USING (store)
"""
