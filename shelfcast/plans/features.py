"""Queries that build model features."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.two_stage import with_holdout_flag
from shelfcast.operators import weekly
from shelfcast.operators.features import filter_active_history, build_feature_table
from shelfcast.plans._inputs import sales_history, read_pos_history
from shelfcast.plans.shared_sql import (
    FEATURES_CTE,
    FEATURES_FROM_SOLD_CTE,
    WEEKLY_FEATURES_CTE,
)


def sales_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table: five features and the label for each line of an active product."""
    return build_feature_table(sales_history(spark, sf_dir))


SALES_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def sku_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table for the POS feed, which has numeric keys and duplicate rows."""
    return build_feature_table(read_pos_history(spark, sf_dir), "sku", has_copies=True)


SKU_FEATURES_SQL = f"""
WITH sold AS (
    SELECT line_id, sku AS pno, sold_at, if(isnan(qty), NULL, qty) AS qty,
           (SELECT max(sold_at) FROM sku_lines) AS anchor
    FROM sku_lines
    WHERE sku IS NOT NULL AND sold_at IS NOT NULL
), {FEATURES_FROM_SOLD_CTE}
SELECT * RENAME (pno AS sku, pno_encoded AS sku_encoded) FROM features
"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign active products' lines to a reproducible random 80/20 train/holdout split."""
    lines = with_holdout_flag(filter_active_history(sales_history(spark, sf_dir)))
    return lines.select("line_id", "pno", "sold_at", "is_holdout")


def next_week_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build point-in-time features for each Monday, labelled with the following week's sales."""
    return weekly.compute_next_week_features(sales_history(spark, sf_dir))


NEXT_WEEK_FEATURES_SQL = f"WITH {WEEKLY_FEATURES_CTE} SELECT * FROM mondays"
