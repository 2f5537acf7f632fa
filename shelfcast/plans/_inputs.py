"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.history import normalize_history
from shelfcast.sources.tables import read_table


def sales_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stores' sales history, keyed by product code."""
    return normalize_history(read_table(spark, sf_dir, "sales_history"))


def read_pos_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the point-of-sale (POS) feed as a sales history, keyed by SKU."""
    return normalize_history(read_table(spark, sf_dir, "sku_lines"), "sku")
