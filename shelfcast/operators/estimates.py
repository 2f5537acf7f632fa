"""Summary statistics that support partial aggregation, using sketches where exactness is costly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import month_start
from shelfcast.operators.history import (
    filter_keyed_lines,
    filter_product_lines,
    filter_trailing_months,
)
from shelfcast.settings import RANKING_MONTHS
from shelfcast.sources.scratch import checkpoint

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"qty_p50": 0.5, "qty_p90": 0.9, "qty_p99": 0.99}


def estimate_distinct_products(history: DataFrame) -> DataFrame:
    """Estimate each store's distinct product count per month and over the trailing six months.

    The input is scanned once; the six-month estimate comes from merging the monthly sketches.
    """
    month = F.col("month_start")
    # Hash the codes first: HLL sketches ignore the empty string, which is a valid code.
    sketch = F.hll_sketch_agg(F.xxhash64("pno"), _SKETCH_BITS)
    month_window = Window.partitionBy("store").orderBy(
        F.year(month) * 12 + F.month(month)
    )
    trailing_sketch = F.hll_union_agg("sketch").over(
        month_window.rangeBetween(1 - RANKING_MONTHS, 0)
    )
    return (
        filter_product_lines(history)
        .groupBy("store", month_start(F.col("sold_at")).alias("month_start"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .select(
            "store",
            "month_start",
            "lines",
            F.hll_sketch_estimate("sketch").alias("products"),
            F.hll_sketch_estimate(trailing_sketch).alias("products_6m"),
        )
    )


def estimate_quantity_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each product's line quantities."""
    quantiles = F.percentile_approx(
        "qty", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_product_lines(history)
        .where(F.col("qty").isNotNull())
        .groupBy("pno")
        .agg(
            F.count("*").alias("lines"),
            F.max("qty").alias("max_qty"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_hitters(history: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return products with at least ``min_share`` of the last six months' positive quantities.

    Partial aggregation already shuffles only one value per product and task, so a sketch would
    save little. Despite its name, estimated_qty is exact.
    """
    sales = filter_keyed_lines(filter_trailing_months(history), key).where(
        F.col("qty") > 0
    )
    totals = checkpoint(sales.groupBy(key).agg(F.sum("qty").alias("estimated_qty")))
    with_grand_total = totals.withColumn(
        "total_qty", totals.agg(F.sum("estimated_qty")).scalar()
    )
    return with_grand_total.where(
        F.col("estimated_qty") >= F.col("total_qty") * min_share
    )
