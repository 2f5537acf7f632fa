"""Filters and aggregations behind ranking and forecasting, exposed for individual validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.operators import features, history, ranking
from shelfcast.operators.numbering import with_row_numbers
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.forecasting import SELECTED_STORE
from shelfcast.plans.shared_sql import FEATURES_CTE, HISTORY_CTE

_LINE_COLUMNS = "line_id, store, sold_at, pno, memo, qty"

_ALL_TIME_TOP_TEN_CTE = f"""{HISTORY_CTE},
top_ten AS (
    SELECT pno, coalesce(sum(qty), 0) AS total,
           CAST(row_number() OVER (ORDER BY total DESC, pno) AS INT) AS sales_rank
    FROM sold
    GROUP BY pno
    QUALIFY sales_rank <= 10
)"""


def store_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales lines used to forecast the selected store."""
    return history.of_store(sales_history(spark, sf_dir), SELECTED_STORE)


STORE_SELECT_SQL = f"WITH {HISTORY_CTE} SELECT {_LINE_COLUMNS} FROM history WHERE store = '{SELECTED_STORE}'"


def sort_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers to the dated sales lines in chronological order."""
    lines_df = history.filter_dated_lines(sales_history(spark, sf_dir))
    return with_row_numbers(lines_df, "row_no", history.LINE_ORDER)


SORT_BY_DATE_SQL = f"""
WITH {HISTORY_CTE}
SELECT {_LINE_COLUMNS}, row_number() OVER (ORDER BY sold_at, line_id) AS row_no
FROM history
WHERE sold_at IS NOT NULL
"""


def anchor_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest sale timestamp, which anchors all lookback windows."""
    return sales_history(spark, sf_dir).agg(F.max("sold_at").alias("anchor_at"))


ANCHOR_DATE_SQL = "SELECT max(sold_at) AS anchor_at FROM sales_history"


def attach_anchor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sales line with its store-level and overall anchor timestamps."""
    lines_df = sales_history(spark, sf_dir)
    overall_anchor = history.anchor(lines_df).alias("overall_anchor_at")
    anchored_df = history.with_store_anchor(lines_df, lines_df)
    return anchored_df.select("line_id", "sold_at", "anchor_at", overall_anchor)


ATTACH_ANCHOR_SQL = f"""
WITH {HISTORY_CTE}
SELECT line_id, sold_at, store_anchor AS anchor_at, anchor AS overall_anchor_at FROM history
"""


def trailing_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales lines in the trailing six-month window used for ranking."""
    return history.filter_trailing_months(sales_history(spark, sf_dir))


TRAILING_MONTHS_SQL = f"""
WITH {HISTORY_CTE} SELECT {_LINE_COLUMNS} FROM history WHERE sold_at >= anchor - INTERVAL 6 MONTH
"""


def trailing_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales lines in the trailing four-week window that defines active products."""
    return history.filter_trailing_days(sales_history(spark, sf_dir))


TRAILING_WEEKS_SQL = f"""
WITH {HISTORY_CTE} SELECT {_LINE_COLUMNS} FROM history WHERE sold_at >= anchor - INTERVAL 28 DAY
"""


def active_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all dated sales lines for active products, regardless of age."""
    lines_df = sales_history(spark, sf_dir)
    return features.filter_active_history(lines_df).select(*lines_df.columns)


ACTIVE_HISTORY_SQL = (
    f"WITH {FEATURES_CTE} SELECT {_LINE_COLUMNS} FROM sold SEMI JOIN active USING (pno)"
)


def input_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the anchor and the active and undated line counts for an all-store forecast."""
    lines_df = sales_history(spark, sf_dir)
    active_products = features.find_active_products(lines_df)
    return lines_df.agg(
        timestamp_ntz_literal(active_products.anchor).alias("anchor_at"),
        F.lit(active_products.active_lines).cast("long").alias("active_lines"),
        F.count_if(F.col("sold_at").isNull()).alias("undated_lines"),
    )


INPUT_DIAGNOSTICS_SQL = f"""
WITH {FEATURES_CTE}
SELECT max(sold_at) AS anchor_at, (SELECT count(*) FROM features) AS active_lines,
       count(*) - count(sold_at) AS undated_lines
FROM sales_history
"""


def qty_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total quantity per product across all sales lines."""
    return ranking.sum_qty_by_product(sales_history(spark, sf_dir))


QTY_BY_PRODUCT_SQL = f"""
WITH {HISTORY_CTE}
SELECT pno, coalesce(sum(qty), 0) AS qty FROM history WHERE pno IS NOT NULL GROUP BY pno
"""


def top_k_by_qty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by quantity across all dated sales lines."""
    lines_df = history.filter_dated_lines(sales_history(spark, sf_dir))
    return ranking.rank_top_products(ranking.sum_qty_by_product(lines_df))


TOP_K_BY_QTY_SQL = (
    f"WITH {_ALL_TIME_TOP_TEN_CTE} SELECT pno, total AS qty, sales_rank FROM top_ten"
)


def attach_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products across all dated sales lines, with one row per distinct name."""
    lines_df = history.filter_dated_lines(sales_history(spark, sf_dir))
    return ranking.rank_best_sellers_with_names(lines_df, lines_df)


ATTACH_NAMES_SQL = f"""
WITH {_ALL_TIME_TOP_TEN_CTE}
SELECT DISTINCT pno, memo, total AS qty, sales_rank FROM top_ten JOIN sold USING (pno)
"""


def historical_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's maximum line quantity, which is the basis of its forecast cap."""
    lines_df = history.filter_product_lines(sales_history(spark, sf_dir))
    return lines_df.groupBy("pno").agg(F.max("qty").alias("max_qty"))


HISTORICAL_MAX_SQL = (
    f"WITH {HISTORY_CTE} SELECT pno, max(qty) AS max_qty FROM sold GROUP BY pno"
)


def first_product_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's display name in forecasts: the memo of its earliest sales line."""
    lines_df = history.filter_product_lines(sales_history(spark, sf_dir))
    return lines_df.groupBy("pno").agg(history.first_name().alias("product_name"))


FIRST_PRODUCT_NAME_SQL = f"""
WITH {HISTORY_CTE}
SELECT pno, first(memo ORDER BY sold_at, line_id) AS product_name FROM sold GROUP BY pno
"""
