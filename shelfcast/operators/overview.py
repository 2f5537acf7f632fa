"""Per-product summaries of the sales history, used by reports that combine them with a forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal, ranked_since
from shelfcast.functions.quantities import total
from shelfcast.operators.activity import is_active
from shelfcast.operators.history import first_name, filter_product_lines


def build_product_overview(history: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Summarize each product's sales history.

    Includes its earliest name, line count, first and last sale, six-month total, sales rank and
    active flag.
    """
    anchor = timestamp_ntz_literal(history.agg(F.max("sold_at")).first()[0])
    ranking_period_qty = F.when(F.col("sold_at") >= ranked_since(anchor), F.col("qty"))
    return (
        filter_product_lines(history)
        .groupBy("pno")
        .agg(
            first_name().alias("product_name"),
            F.count("*").alias("lines"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            total(ranking_period_qty).alias("six_month_qty"),
        )
        .join(best_sellers.select("pno", "sales_rank").distinct(), "pno", "left")
        .withColumn("is_active", is_active(anchor))
    )


def get_current_products(history: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Return the overview rows for products that are active or best sellers."""
    overview = build_product_overview(history, best_sellers)
    return overview.where(F.col("is_active") | F.col("sales_rank").isNotNull())
