"""Time series patterns in product sales: rolling totals, spikes, seasonality and demand classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import days, period_number, week_start, weeks_between
from shelfcast.functions.quantities import total
from shelfcast.operators.blocks import (
    max_before,
    sum_after,
    sum_before,
    with_running_totals,
)
from shelfcast.operators.history import LINE_ORDER, anchor, filter_product_lines
from shelfcast.operators.weekly import compute_weekly_totals
from shelfcast.settings import ACTIVE_DAYS, CAP_FACTOR
from shelfcast.sources.scratch import materialize

_DAYS_PER_YEAR = 365
_MONTHS = range(1, 13)

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49

# Event order within a timestamp: sales enter the window, lines read its total, then sales leave.
_ENTERS, _READS, _LEAVES = range(3)


def compute_four_week_sales(history: DataFrame) -> DataFrame:
    """Compute each line's trailing 28-day line count and qty for its product, both ends inclusive.

    Sales enter the rolling window at their timestamp and leave it 28 days later. With time bucketed
    into fixed 28-day periods, a line's total is the sum of the earlier enter events and the later
    leave events in its period. These two running sums take linear time, can be split into blocks,
    and need no subtraction, so an outlier leaves no floating-point error in later totals.
    """
    lines = filter_product_lines(history)
    sold_at = F.col("sold_at")

    def make_event(event_type: int, event_time: Column) -> Column:
        return F.struct(F.lit(event_type).alias("step"), event_time.alias("at"))

    timestamp_totals = materialize(
        lines.groupBy("pno", sold_at).agg(
            F.count("*").alias("lines"), total("qty").alias("qty")
        )
    )
    window_events = F.array(
        make_event(_ENTERS, sold_at), make_event(_LEAVES, sold_at + days(ACTIVE_DAYS))
    )
    read_events = lines.select(
        "pno", "line_id", F.lit(_READS).alias("step"), sold_at.alias("at")
    )
    events = (
        timestamp_totals.select("pno", "lines", "qty", F.inline(window_events))
        .unionByName(read_events, allowMissingColumns=True)
        .withColumn("period", period_number(F.col("at"), ACTIVE_DAYS))
    )
    event_type = F.col("step")
    running_sums = {}
    for name in ("lines", "qty"):
        running_sums[f"{name}_entered"] = sum_before(
            F.when(event_type == _ENTERS, F.col(name))
        )
        running_sums[f"{name}_leaving"] = sum_after(
            F.when(event_type == _LEAVES, F.col(name))
        )
    return (
        with_running_totals(
            events, ["pno", "period"], ["at", "step", "line_id"], running_sums
        )
        .where(event_type == _READS)
        .select(
            "line_id",
            "pno",
            F.col("at").alias("sold_at"),
            (F.col("lines_entered") + F.col("lines_leaving")).alias("lines_28d"),
            (F.col("qty_entered") + F.col("qty_leaving")).alias("qty_28d"),
        )
    )


def find_quantity_spikes(history: DataFrame, factor: float = CAP_FACTOR) -> DataFrame:
    """Find lines whose qty exceeds ``factor`` times the product's prior maximum, if positive."""
    qty = F.col("qty")
    earlier_max = F.col("earlier_max")
    columns = ["line_id", "store", "pno", "sold_at", "qty"]
    lines = filter_product_lines(history).where(qty.isNotNull()).select(*columns)
    running_aggs = {
        "earlier_lines": sum_before(F.lit(1)),
        "earlier_max": max_before(qty),
    }
    return (
        with_running_totals(lines, ["pno"], LINE_ORDER, running_aggs)
        .where((earlier_max > 0) & (qty > earlier_max * factor))
        .select(*columns, *running_aggs, (qty / earlier_max).alias("ratio"))
    )


def _span_days_in_month(first_day: Column, last_day: Column, month: Column) -> Column:
    """Count the days in an inclusive date range that fall in the given month of any year."""

    def add_year_overlap(acc: Column, year: Column) -> Column:
        start = F.make_date(year, month, F.lit(1))
        overlap = (
            F.datediff(
                F.least(F.last_day(start), last_day), F.greatest(start, first_day)
            )
            + 1
        )
        return acc + F.greatest(overlap, F.lit(0))

    return F.aggregate(
        F.sequence(F.year(first_day), F.year(last_day)), F.lit(0), add_year_overlap
    )


def compute_seasonal_indexes(history: DataFrame) -> DataFrame:
    """Compute each month's daily demand relative to the mean, for products spanning 365+ days."""
    day = F.col("day")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    month = F.col("sale_month")
    qty = F.col("qty")
    total_qty = F.col("total_qty")
    total_days = F.datediff(last_day, first_day) + 1
    seasonal_index = F.when(
        total_qty > 0, (qty / F.col("span_days")) / (total_qty / total_days)
    )
    return (
        filter_product_lines(history)
        .withColumn("day", F.col("sold_at").cast("date"))
        .withColumn("sale_month", F.month(day))
        .groupBy("pno")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            total(qty).alias("total_qty"),
            F.array(
                *[total(F.when(month == month_no, qty)) for month_no in _MONTHS]
            ).alias("by_month"),
        )
        .where(total_days >= _DAYS_PER_YEAR)
        .select("*", F.posexplode("by_month").alias("month_index", "qty"))
        .withColumn("sale_month", F.col("month_index") + 1)
        .withColumn("span_days", _span_days_in_month(first_day, last_day, month))
        .select(
            "pno",
            "sale_month",
            "span_days",
            "qty",
            seasonal_index.alias("seasonal_index"),
        )
    )


def classify_demand_patterns(history: DataFrame) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy.

    A demand week is a week with a positive total. mean_interval is the average demand interval
    (ADI): the number of weeks from the first demand week through the anchor week, divided by the
    number of demand weeks. size_variation is the squared coefficient of variation of their totals.
    A moving average suits smooth demand; for the other classes see ``build_croston_forecast``.
    """
    total_weeks = weeks_between(F.col("first_week"), week_start(anchor(history))) + 1
    has_high_adi = F.col("mean_interval") > _ADI_THRESHOLD
    has_high_cv = F.round("size_variation", 9) > _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(has_high_adi & has_high_cv, "lumpy")
        .when(has_high_adi, "intermittent")
        .when(has_high_cv, "erratic")
        .otherwise("smooth")
    )
    return (
        compute_weekly_totals(history)
        .where(F.col("qty") > 0)
        .groupBy("pno")
        .agg(
            F.count("*").alias("demand_weeks"),
            F.min("week_start").alias("first_week"),
            ((F.stddev_pop("qty") / F.avg("qty")) ** 2).alias("size_variation"),
        )
        .withColumn("mean_interval", total_weeks / F.col("demand_weeks"))
        .select(
            "pno",
            "demand_weeks",
            "mean_interval",
            "size_variation",
            pattern.alias("pattern"),
        )
    )
