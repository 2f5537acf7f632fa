"""Data quality checks on a cleaned history for issues that can distort rankings and forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import activity_cutoff
from shelfcast.operators.history import filter_product_lines, with_store_anchor

# A line's bin index is the number of these edges that its qty exceeds.
SIZE_BIN_EDGES = (0, 1, 2, 4, 8, 16, 32, 64)
# Conventional population stability index (PSI) threshold for a major shift.
DRIFT_THRESHOLD = 0.25
# Pseudocount for empty bins, which keeps the logarithm finite.
_EMPTY_BIN_PSEUDOCOUNT = 0.5


def find_duplicate_sales(history: DataFrame) -> DataFrame:
    """Find duplicate sales, i.e. lines that are identical except for line_id.

    Rankings and forecasts include every duplicate, so surplus_qty is the overcounted quantity.
    Where has_time is false, the store records only dates, so two distinct sales on the same day
    can look like duplicates.
    """
    sold_at = F.col("sold_at")
    return (
        filter_product_lines(history)
        .groupBy("store", "pno", "sold_at", "memo", "qty")
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
        .withColumn(
            "surplus_qty", F.coalesce((F.col("lines") - 1) * F.col("qty"), F.lit(0.0))
        )
        .withColumn("has_time", sold_at != sold_at.cast("date").cast("timestamp_ntz"))
    )


def compute_quantity_drift(history: DataFrame) -> DataFrame:
    """Measure drift in line quantities between each store's last four weeks and its earlier sales.

    The metric is the population stability index over fixed quantity bins. A store that has drifted,
    e.g. by switching from cases to single units, needs its models retrained. Stores without both
    recent and earlier quantities are omitted.
    """
    bin_index = sum((F.col("qty") > edge).cast("int") for edge in SIZE_BIN_EDGES)
    is_recent = F.col("sold_at") >= activity_cutoff(F.col("anchor_at"))
    bin_counts = (
        with_store_anchor(
            filter_product_lines(history).where(F.col("qty").isNotNull()), history
        )
        .groupBy("store", bin_index.alias("band"))
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
    )
    store_window = Window.partitionBy("store")
    earlier_share, recent_share = (
        F.try_divide(
            F.greatest(period, F.lit(_EMPTY_BIN_PSEUDOCOUNT)),
            F.sum(period).over(store_window),
        )
        for period in ("earlier", "recent")
    )
    return (
        bin_counts.withColumn(
            "shift",
            (recent_share - earlier_share) * F.log(recent_share / earlier_share),
        )
        .where(F.col("shift").isNotNull())
        .groupBy("store")
        .agg(
            F.sum("earlier").alias("earlier_lines"),
            F.sum("recent").alias("recent_lines"),
            F.sum("shift").alias("stability_index"),
            (F.sum("shift") > DRIFT_THRESHOLD).alias("has_drifted"),
        )
    )
