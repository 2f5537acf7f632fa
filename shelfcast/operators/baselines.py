"""Model-free forecasts, used as fallbacks and as baselines for evaluating the models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import add_weeks, steps, week_start, weeks_between
from shelfcast.functions.quantities import array_sum, round_up, total
from shelfcast.operators.activity import is_active
from shelfcast.operators.history import anchor, with_store_anchor
from shelfcast.operators.product_state import (
    last_lines,
    average_quantities,
    take_latest_lines,
    product_states,
)
from shelfcast.operators.weekly import (
    LOOKBACK_WEEKS,
    PRODUCT_WEEK_KEY,
    with_week_start,
    compute_monday_features,
    compute_weekly_totals,
    lookback_window,
)
from shelfcast.settings import DEFAULT_SETTINGS, ROLLING_LINES


def compute_baseline_quantities(history: DataFrame) -> DataFrame:
    """Return the four-line mean per store and active product, rounded up, where it exceeds one."""
    avg_sales = F.col("avg_weekly_sales")
    return (
        with_store_anchor(product_states(history), history)
        .where(
            is_active(F.col("anchor_at")) & (avg_sales > DEFAULT_SETTINGS.min_average)
        )
        .withColumn("predicted_quantity", round_up(avg_sales))
        .select("store", "anchor_at", "pno", "product_name", "predicted_quantity")
    )


def build_baseline_forecast(history: DataFrame, weeks: int = 4) -> DataFrame:
    """Repeat the baseline quantities for the ``weeks`` Mondays after each store's latest sale."""
    next_monday = F.next_day(F.col("anchor_at").cast("date"), "Mon")
    return (
        compute_baseline_quantities(history)
        .withColumn("week", F.explode(steps(weeks)))
        .withColumn("forecast_date", add_weeks(next_monday, F.col("week")))
        .select("store", "forecast_date", "pno", "product_name", "predicted_quantity")
    )


def _compute_week_end_means(history: DataFrame) -> DataFrame:
    """Compute each product's four-line mean at the end of each week with sales, or 0 if unknown."""
    # Each week with sales has at least one line, so four such weeks cover the last four lines.
    window = (
        Window.partitionBy("pno")
        .orderBy("week_start")
        .rowsBetween(1 - ROLLING_LINES, 0)
    )
    latest_lines = take_latest_lines(
        F.flatten(F.collect_list("last_lines").over(window))
    )
    return (
        compute_weekly_totals(history)
        .join(last_lines(with_week_start(history), PRODUCT_WEEK_KEY), PRODUCT_WEEK_KEY)
        .withColumn("last_lines", latest_lines)
        .withColumn(
            "closing_mean",
            F.coalesce(average_quantities(F.col("last_lines")), F.lit(0.0)),
        )
        .drop("last_lines")
    )


def backtest_baselines(history: DataFrame) -> DataFrame:
    """Backtest three baseline methods on every past Monday and return their error metrics."""
    latest_mean = F.last("closing_mean", ignorenulls=True).over(
        lookback_window(LOOKBACK_WEEKS)
    )
    features = compute_monday_features(
        _compute_week_end_means(history), anchor(history), four_line_mean=latest_mean
    )
    methods = {
        "last_week": round_up(F.col("qty_last_week")),
        "four_week_mean": round_up(F.col("qty_last_4w") / LOOKBACK_WEEKS),
        "four_line_mean": round_up(F.col("four_line_mean")),
    }
    error = F.col("predicted") - F.col("next_qty")
    return (
        features.withColumns(methods)
        .unpivot(["week_start", "next_qty"], list(methods), "method", "predicted")
        .groupBy("method", "week_start")
        .agg(
            F.count("*").alias("products"),
            F.sum("predicted").alias("predicted_total"),
            F.sum("next_qty").alias("actual_total"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def build_recursive_forecast(history: DataFrame, weeks: int = 8) -> DataFrame:
    """Forecast with a four-week moving average, feeding each prediction into the next step."""
    first_week = add_weeks(week_start(F.max("sold_at")), 1 - LOOKBACK_WEEKS)
    lookback_start = history.agg(first_week.cast("timestamp_ntz")).scalar()
    actuals = [
        total(F.when(F.col("week") == week, F.col("qty")))
        for week in range(LOOKBACK_WEEKS)
    ]

    def append_forecast(acc: Column, _: Column) -> Column:
        last_weeks = F.slice(acc, -LOOKBACK_WEEKS, LOOKBACK_WEEKS)
        return F.array_append(acc, array_sum(last_weeks) / LOOKBACK_WEEKS)

    week = F.col("week")
    series = F.aggregate(
        steps(weeks), F.col("known").cast("array<double>"), append_forecast
    )
    return (
        with_week_start(history.where(F.col("sold_at") >= lookback_start))
        .withColumn(
            "week", weeks_between(lookback_start.cast("date"), F.col("week_start"))
        )
        .groupBy("pno")
        .agg(F.array(*actuals).alias("known"))
        .select("pno", F.posexplode(series).alias("week", "expected_qty"))
        .where(week >= LOOKBACK_WEEKS)
        .select(
            "pno",
            (week - LOOKBACK_WEEKS + 1).alias("weeks_ahead"),
            add_weeks(lookback_start.cast("date"), week).alias("forecast_date"),
            "expected_qty",
            round_up(F.col("expected_qty")).alias("predicted_quantity"),
        )
    )


def build_croston_forecast(history: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Forecast a weekly rate for intermittent demand using Croston's method (1972).

    Demand size and inter-demand interval are exponentially smoothed separately, over weeks with a
    positive total. The collected array holds at most one entry per product and calendar week.
    """

    def build_state(week: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            week.alias("week_start"), size.alias("size"), interval.alias("interval")
        )

    def smooth(estimate: Column, observed: Column) -> Column:
        return (1 - smoothing) * estimate + smoothing * observed

    def update_state(state: Column, demand: Column) -> Column:
        interval = weeks_between(state["week_start"], demand["week_start"])
        size = smooth(state["size"], demand["qty"])
        return build_state(
            demand["week_start"], size, smooth(state["interval"], interval)
        )

    demands = F.col("demands")
    initial_state = build_state(demands[0]["week_start"], demands[0]["qty"], F.lit(1.0))
    return (
        compute_weekly_totals(history)
        .where(F.col("qty") > 0)
        .groupBy("pno")
        .agg(
            F.sort_array(F.collect_list(F.struct("week_start", "qty"))).alias("demands")
        )
        .withColumn(
            "final",
            F.aggregate(
                F.slice(demands, 2, F.size(demands)), initial_state, update_state
            ),
        )
        .select(
            "pno",
            F.size(demands).cast("long").alias("demand_weeks"),
            F.col("final.size").alias("demand_size"),
            F.col("final.interval").alias("demand_interval"),
            (F.col("final.size") / F.col("final.interval")).alias("weekly_rate"),
        )
    )
