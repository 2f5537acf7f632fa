"""Weekly demand per product. Weeks run from Monday to Sunday.

Lines are aggregated by product and week before any window function, so a window partition holds at
most one row per calendar week, regardless of how many lines the product has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.periods import (
    add_weeks,
    calendar_features,
    steps,
    week_start,
    weeks_between,
)
from shelfcast.functions.quantities import total
from shelfcast.operators.history import anchor, filter_product_lines

PRODUCT_WEEK_KEY = ["pno", "week_start"]
LOOKBACK_WEEKS = 4


def with_week_start(history: DataFrame) -> DataFrame:
    """Keep lines with a date and product code, and add the Monday of their week as week_start."""
    return filter_product_lines(history).withColumn(
        "week_start", week_start(F.col("sold_at"))
    )


def compute_weekly_totals(history: DataFrame) -> DataFrame:
    """Compute the line count, total qty and last sale date for each product and week with sales."""
    return (
        with_week_start(history)
        .groupBy(*PRODUCT_WEEK_KEY)
        .agg(
            F.count("*").alias("lines"),
            total("qty").alias("qty"),
            F.max("sold_at").cast("date").alias("last_day"),
        )
    )


def lookback_window(furthest: int | None = None, nearest: int = 1) -> WindowSpec:
    """Return a per-product window from ``furthest`` through ``nearest`` weeks before each row.

    If ``furthest`` is None, the frame starts at the product's first row.
    """
    start = Window.unboundedPreceding if furthest is None else -7 * furthest
    return Window.partitionBy("pno").orderBy("day_no").rangeBetween(start, -7 * nearest)


def _fill_missing_weeks(totals: DataFrame, last_week: Column) -> DataFrame:
    """Fill in the missing weeks after each week with sales, up to ``last_week`` at most.

    Filled weeks have 0 for lines and qty, and null in all other value columns.
    """
    week = F.col("week_start")
    offset = F.col("_offset")
    next_week = F.lead(week).over(Window.partitionBy("pno").orderBy(week))
    span_weeks = F.least(
        weeks_between(week, next_week), weeks_between(week, last_week) + 1
    )
    value_cols = [name for name in totals.columns if name not in PRODUCT_WEEK_KEY]
    return (
        totals.withColumn("_span", span_weeks)
        .withColumn("_offset", F.explode(steps(F.col("_span"))))
        .select(
            "pno",
            add_weeks(week, offset).alias("week_start"),
            *[F.when(offset == 0, F.col(name)).alias(name) for name in value_cols],
        )
        .fillna(0, ["lines", "qty"])
        .withColumn("day_no", F.unix_date(week))
    )


def weekly_demand(history: DataFrame) -> DataFrame:
    """Build a gap-filled series per product up to the latest week, with 4-week sums and means."""
    four_week_window = lookback_window(LOOKBACK_WEEKS - 1, nearest=0)
    return _fill_missing_weeks(
        compute_weekly_totals(history), week_start(anchor(history))
    ).select(
        *PRODUCT_WEEK_KEY,
        "lines",
        "qty",
        F.sum("qty").over(four_week_window).alias("four_week_qty"),
        F.avg("qty").over(four_week_window).alias("four_week_mean"),
    )


def compute_monday_features(
    totals: DataFrame, latest_sale: Column, **extra_features: Column
) -> DataFrame:
    """Compute features as of each Monday for recently sold products, labeled with the week's sales.

    Args:
        totals: The output of ``compute_weekly_totals``, optionally with extra columns.
        latest_sale: The history's anchor timestamp. Weeks that end after its date are excluded.
        extra_features: Additional features, as window expressions over ``lookback_window`` frames.
    """
    monday = F.col("week_start")
    four_week_window = lookback_window(LOOKBACK_WEEKS)
    columns = {
        "qty_last_week": F.coalesce(F.sum("qty").over(lookback_window(1)), F.lit(0.0)),
        "qty_last_4w": F.sum("qty").over(four_week_window),
        "lines_last_4w": F.sum("lines").over(four_week_window),
        "days_since_last_sale": F.datediff(
            monday, F.max("last_day").over(four_week_window)
        ).cast("long"),
        **calendar_features(monday),
        **extra_features,
        "will_sell": (F.col("lines") > 0).cast("int"),
        "next_qty": F.col("qty"),
    }
    return (
        _fill_missing_weeks(totals, add_weeks(monday, LOOKBACK_WEEKS))
        .withColumns(columns)
        .where(
            (F.col("lines_last_4w") > 0)
            & (F.date_add(monday, 6) <= latest_sale.cast("date"))
        )
        .select(*PRODUCT_WEEK_KEY, *columns)
    )


def compute_next_week_features(history: DataFrame) -> DataFrame:
    """Compute features as of each Monday, labeled with the sales of the week starting that day."""
    return compute_monday_features(compute_weekly_totals(history), anchor(history))
