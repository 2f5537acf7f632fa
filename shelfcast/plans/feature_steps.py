"""Queries for individual features, avoiding the cost of computing the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.periods import calendar_features
from shelfcast.models.two_stage import prepare_model_lines, filter_training_lines
from shelfcast.operators.corrections import compute_rolling_features
from shelfcast.operators.features import (
    LABEL,
    find_active_products,
    build_feature_table,
    get_model_inputs,
)
from shelfcast.operators.history import filter_dated_lines, filter_product_lines
from shelfcast.operators.lookup import join_lookup
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import FEATURES_CTE, HISTORY_CTE

_ROLLING_WINDOW = "OVER (PARTITION BY pno ORDER BY sold_at, line_id ROWS 3 PRECEDING)"


def _select_rolling_feature(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    return compute_rolling_features(sales_history(spark, sf_dir)).select(
        "line_id", "pno", column
    )


def _select_active_product_feature(
    spark: SparkSession, sf_dir: str, column: str
) -> DataFrame:
    return find_active_products(sales_history(spark, sf_dir)).products.select(
        "pno", column
    )


def _select_active_line_feature(
    spark: SparkSession, sf_dir: str, column: str
) -> DataFrame:
    lines = filter_product_lines(sales_history(spark, sf_dir))
    products = _select_active_product_feature(spark, sf_dir, column)
    return join_lookup(lines, products, ["pno"]).select("line_id", "pno", column)


def _select_calendar_feature(
    spark: SparkSession, sf_dir: str, column: str
) -> DataFrame:
    lines = filter_dated_lines(sales_history(spark, sf_dir))
    return lines.withColumns(calendar_features(F.col("sold_at"))).select(
        "line_id", "sold_at", column
    )


def rolling_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four-line rolling sum of quantity per product, including inactive products."""
    return _select_rolling_feature(spark, sf_dir, "sales_last_4w")


ROLLING_SUM_SQL = f"""
WITH {HISTORY_CTE} SELECT line_id, pno, sum(qty) {_ROLLING_WINDOW} AS sales_last_4w FROM sold
"""


def rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four-line rolling mean of quantity per product, including inactive products."""
    return _select_rolling_feature(spark, sf_dir, "avg_weekly_sales")


ROLLING_MEAN_SQL = f"""
WITH {HISTORY_CTE} SELECT line_id, pno, avg(qty) {_ROLLING_WINDOW} AS avg_weekly_sales FROM sold
"""


def next_sale_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product's next sale timestamp for each line, including inactive products."""
    return _select_rolling_feature(spark, sf_dir, "next_sold_at")


NEXT_SALE_DATE_SQL = f"""
WITH {HISTORY_CTE} SELECT line_id, pno, lead(sold_at) {_ROLLING_WINDOW} AS next_sold_at FROM sold
"""


def sell_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier label for all products' lines; a product's last line is labelled 0."""
    return _select_rolling_feature(spark, sf_dir, LABEL)


SELL_LABEL_SQL = f"""
WITH {HISTORY_CTE}
SELECT line_id, pno,
       if(lead(sold_at) {_ROLLING_WINDOW} <= anchor + INTERVAL 7 DAY, 1, 0) AS will_sell_next_week
FROM sold
"""


def last_sale_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product's latest sale timestamp for each line of an active product."""
    return _select_active_line_feature(spark, sf_dir, "last_sold_at")


LAST_SALE_DATE_SQL = f"""
WITH {FEATURES_CTE}
SELECT line_id, pno, max(sold_at) OVER (PARTITION BY pno) AS last_sold_at FROM features
"""


def days_since_last_sale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whole days between each active product's last sale and the anchor timestamp."""
    return _select_active_product_feature(spark, sf_dir, "days_since_last_sale")


DAYS_SINCE_LAST_SALE_SQL = (
    f"WITH {FEATURES_CTE} SELECT pno, days_since_last_sale FROM active"
)


def recency_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fractional weeks since each active product's last sale."""
    return _select_active_product_feature(spark, sf_dir, "recency_score")


RECENCY_SCORE_SQL = f"""
WITH {FEATURES_CTE} SELECT pno, days_since_last_sale / 7 AS recency_score FROM active
"""


def iso_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ISO week number for each line with a sale date."""
    return _select_calendar_feature(spark, sf_dir, "iso_week")


ISO_WEEK_SQL = """
SELECT line_id, sold_at, CAST(weekofyear(sold_at) AS INT) AS iso_week
FROM sales_history
WHERE sold_at IS NOT NULL
"""


def calendar_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calendar month for each line with a sale date."""
    return _select_calendar_feature(spark, sf_dir, "sale_month")


CALENDAR_MONTH_SQL = """
SELECT line_id, sold_at, CAST(month(sold_at) AS INT) AS sale_month
FROM sales_history
WHERE sold_at IS NOT NULL
"""


def key_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mapping from active product codes to the encoded keys used by the models."""
    return _select_active_product_feature(spark, sf_dir, "pno_encoded")


KEY_DICTIONARY_SQL = f"WITH {FEATURES_CTE} SELECT pno, pno_encoded FROM active"


def encode_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoded product key for each line of an active product."""
    return _select_active_line_feature(spark, sf_dir, "pno_encoded")


ENCODE_KEYS_SQL = f"WITH {FEATURES_CTE} SELECT line_id, pno, pno_encoded FROM features"


def feature_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each row's five features into an array column for use by external models."""
    feature_array = F.array(*get_model_inputs("pno")).alias("inputs")
    return build_feature_table(sales_history(spark, sf_dir)).select(
        "line_id", feature_array, LABEL, "qty"
    )


FEATURE_VECTOR_SQL = f"""
WITH {FEATURES_CTE}
SELECT line_id,
       [pno_encoded, iso_week, sale_month, days_since_last_sale, avg_weekly_sales] AS inputs,
       will_sell_next_week, qty
FROM features
"""


def train_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier's training split (80% of the feature rows)."""
    training_lines = filter_training_lines(
        prepare_model_lines(build_feature_table(sales_history(spark, sf_dir)))
    )
    return training_lines.select("line_id", *get_model_inputs("pno"), LABEL)
