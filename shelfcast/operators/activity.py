"""Product activity metrics, measured relative to each store's own anchor timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import (
    activity_cutoff,
    add_weeks,
    mondays_between,
    ranked_since,
    week_start,
    weeks_between,
    whole_days,
)
from shelfcast.functions.quantities import total
from shelfcast.operators.history import (
    STORE_PRODUCT_KEY,
    filter_product_lines,
    with_store_anchor,
)
from shelfcast.settings import ACTIVE_DAYS
from shelfcast.sources.scratch import checkpoint, materialize

_ACTIVE_WEEKS = ACTIVE_DAYS // 7


def is_active(anchor: Column) -> Column:
    """Return whether a product's last_sold_at is within four weeks of the anchor."""
    return F.col("last_sold_at") >= activity_cutoff(anchor)


def weeks_since_last_sale(days_since_sale: Column) -> Column:
    """Return the recency score: the time since a product's last sale, in fractional weeks."""
    return days_since_sale / 7


def recency_columns(anchor: Column) -> dict[str, Column]:
    """Return columns for the time from last_sold_at to the anchor, in whole days and in weeks."""
    days_since_sale = whole_days(F.col("last_sold_at"), anchor)
    return {
        "days_since_last_sale": days_since_sale,
        "recency_score": weeks_since_last_sale(days_since_sale),
    }


def active_products(history: DataFrame) -> DataFrame:
    """Return the products that each store sold in its last four weeks."""
    anchor = F.col("anchor_at")
    is_recent = F.col("sold_at") >= activity_cutoff(anchor)
    return (
        with_store_anchor(filter_product_lines(history), history)
        .groupBy(*STORE_PRODUCT_KEY, anchor)
        .agg(
            F.max("sold_at").alias("last_sold_at"),
            F.count_if(is_recent).alias("recent_lines"),
            total(F.when(is_recent, F.col("qty"))).alias("recent_qty"),
            F.count("*").alias("history_lines"),
        )
        .where(is_active(anchor))
        .withColumns(recency_columns(anchor))
        .select(
            *STORE_PRODUCT_KEY,
            "last_sold_at",
            "days_since_last_sale",
            "recency_score",
            "recent_lines",
            "recent_qty",
            "history_lines",
        )
    )


def find_lapsed_products(history: DataFrame) -> DataFrame:
    """Return the products that a store sold in its last six months but not its last four weeks."""
    anchor = F.col("anchor_at")
    return (
        with_store_anchor(filter_product_lines(history), history)
        .where(F.col("sold_at") >= ranked_since(anchor))
        .groupBy(*STORE_PRODUCT_KEY, anchor)
        .agg(
            F.max("sold_at").alias("last_sold_at"), total("qty").alias("six_month_qty")
        )
        .withColumn(
            "active_stores",
            F.count_if(is_active(anchor)).over(Window.partitionBy("pno")),
        )
        .where(~is_active(anchor))
        .withColumns(recency_columns(anchor))
        .select(
            *STORE_PRODUCT_KEY,
            "last_sold_at",
            "days_since_last_sale",
            "six_month_qty",
            "active_stores",
        )
    )


def compute_history_diagnostics(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Report data quality and forecast readiness per store, including stores not in ``stores``."""
    product_stats = materialize(
        history.groupBy(*STORE_PRODUCT_KEY).agg(
            F.count("*").alias("lines"),
            F.count("sold_at").alias("dated_lines"),
            F.count("qty").alias("qty_lines"),
            F.max("sold_at").alias("sold_at"),
        )
    )
    lines = F.col("lines")
    dated_lines = F.col("dated_lines")
    has_pno = F.col("pno").isNotNull()
    is_active_product = has_pno & (
        F.col("sold_at") >= activity_cutoff(F.col("anchor_at"))
    )
    store_stats = (
        with_store_anchor(product_stats, product_stats)
        .groupBy("store")
        .agg(
            F.sum(lines).alias("lines"),
            F.sum(lines - dated_lines).alias("undated_lines"),
            F.sum(F.when(~has_pno, lines)).alias("uncoded_lines"),
            F.sum(lines - F.col("qty_lines")).alias("no_qty_lines"),
            F.max("anchor_at").alias("anchor_at"),
            F.count_if(is_active_product).alias("active_products"),
            F.sum(F.when(is_active_product, dated_lines)).alias("active_lines"),
        )
    )
    return (
        stores.select("store", F.lit(True).alias("listed"))
        .join(store_stats, "store", "full")
        .fillna(False)
        .fillna(0)
        .withColumn("can_forecast", F.col("active_lines") > 0)
    )


def count_active_products_by_week(history: DataFrame) -> DataFrame:
    """Count the active, newly active and newly inactive products per store and week.

    A product is active in a week if it sold in that week or the previous three. Only status changes
    are counted per product; the active count is the running total of entries minus drops.
    """
    week = F.col("week_start")
    product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(week)

    def is_activity_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(weeks_between(earlier, later) > _ACTIVE_WEEKS, F.lit(True))

    selling_weeks = (
        filter_product_lines(history)
        .select(*STORE_PRODUCT_KEY, week_start(F.col("sold_at")).alias("week_start"))
        .distinct()
    )
    events = selling_weeks.select(
        "store",
        week.alias("sold"),
        F.when(is_activity_gap(F.lag(week).over(product_window), week), week).alias(
            "entered"
        ),
        F.when(
            is_activity_gap(week, F.lead(week).over(product_window)),
            add_weeks(week, _ACTIVE_WEEKS),
        ).alias("dropped"),
    )
    event_types = ["sold", "entered", "dropped"]
    event_counts = checkpoint(
        events.unpivot("store", event_types, "kind", "week_start")
        .groupBy("store", week)
        .agg(
            *[
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in event_types
            ]
        )
    )
    calendar = (
        event_counts.where(F.col("sold") > 0)
        .groupBy("store")
        .agg(F.explode(mondays_between(F.min(week), F.max(week))).alias("week_start"))
    )
    cumulative_window = Window.partitionBy("store").orderBy(week)
    active_count = F.sum(F.col("entered") - F.col("dropped")).over(cumulative_window)
    return (
        calendar.join(event_counts, ["store", "week_start"], "left")
        .fillna(0)
        .select(
            "store", week, active_count.alias("active_products"), "entered", "dropped"
        )
    )


def compute_reorder_intervals(history: DataFrame) -> DataFrame:
    """Summarize the gaps between sale days per store and product, and estimate the next sale date.

    Lines are deduplicated by day first, so group size is bounded by the number of calendar days.
    """
    day, gap = F.col("day"), F.col("gap")
    product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(day)
    return (
        filter_product_lines(history)
        .select(*STORE_PRODUCT_KEY, F.col("sold_at").cast("date").alias("day"))
        .distinct()
        .withColumn("gap", F.datediff(day, F.lag(day).over(product_window)))
        .where(gap.isNotNull())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            (F.count("*") + 1).alias("sale_days"),
            F.avg(gap).alias("mean_gap"),
            F.median(gap).alias("median_gap"),
            F.max(gap).alias("max_gap"),
            F.avg((gap <= 7).cast("int")).alias("within_week_share"),
            F.date_add(F.max(day), F.ceil(F.median(gap)).cast("int")).alias("next_due"),
        )
    )
