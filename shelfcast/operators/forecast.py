"""Build a forecast from scored lines. Scores and estimates are plain columns from any model."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import date_literal, calendar_features, mondays_between
from shelfcast.functions.quantities import cap_estimate, round_up
from shelfcast.operators.activity import active_products
from shelfcast.operators.features import (
    ActiveProducts,
    find_active_products,
    with_rolling_features,
)
from shelfcast.operators.history import (
    LINE_ORDER,
    STORE_PRODUCT_KEY,
    filter_product_lines,
)
from shelfcast.operators.numbering import with_row_numbers
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources.scratch import materialize


def find_forecast_products(history: DataFrame, key: str = "pno") -> ActiveProducts:
    """Return the active products, each with the max_qty used to cap its forecast."""
    return find_active_products(history, key, max_qty=F.max("qty"))


def predicted_sell(settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    """Return 1 if a line's sell_probability is above the threshold, else 0."""
    return (F.col("sell_probability") > settings.sell_threshold).cast("int")


def is_candidate(settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether a scored line qualifies its product for the forecast."""
    is_eligible = F.col("avg_weekly_sales") > settings.min_average
    if settings.min_idle_weeks is not None:
        is_eligible &= F.col("recency_score") > settings.min_idle_weeks
    return is_eligible & (predicted_sell(settings) == 1)


def filter_candidate_lines(
    scored_lines: DataFrame,
    key: str = "pno",
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the candidate lines, limited to the top ``settings.likeliest_lines`` by score if set."""
    candidates = scored_lines.where(is_candidate(settings))
    if settings.likeliest_lines is None:
        return candidates
    sort_order = [F.desc("sell_probability"), key, *LINE_ORDER]
    return candidates.orderBy(*sort_order).limit(settings.likeliest_lines)


def count_possible_candidates(
    history: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each store's active lines whose rolling mean exceeds the candidate threshold.

    No model is fitted. ``stops`` flags stores with no such lines, for example those that only sell
    single units, whose forecast will be empty.
    """
    lines = filter_product_lines(history).select(*STORE_PRODUCT_KEY, *LINE_ORDER, "qty")
    active_keys = materialize(active_products(history).select(*STORE_PRODUCT_KEY))
    eligible_count = F.count_if(F.col("avg_weekly_sales") > settings.min_average)
    return (
        with_rolling_features(lines, STORE_PRODUCT_KEY, active_keys)
        .groupBy("store")
        .agg(
            eligible_count.alias("possible_lines"), (eligible_count == 0).alias("stops")
        )
    )


def select_best_lines(candidates: DataFrame, key: str = "pno") -> DataFrame:
    """Return each product's top-scoring line (earliest on ties) and candidate count, kept_lines."""
    line = F.struct(
        F.col("line_id").alias("best_line_id"), "sell_probability", "avg_weekly_sales"
    )
    best_line = F.min_by(line, F.struct(-F.col("sell_probability"), *LINE_ORDER))
    return (
        candidates.groupBy(key)
        .agg(best_line.alias("best"), F.count("*").alias("kept_lines"))
        .select(key, "best.*", "kept_lines")
    )


def build_candidate_profiles(
    candidates: DataFrame, active: ActiveProducts
) -> DataFrame:
    """Return the best line, index, recency, max_qty and name of each product with a candidate line.

    The name lookup does not depend on the candidates, so Spark runs it concurrently with scoring.
    """
    return select_best_lines(candidates, active.key).join(
        active.with_names(active.products), active.key
    )


def explode_mondays(products: DataFrame, start: date, end: date) -> DataFrame:
    """Repeat every row for each Monday from start through end, as forecast_date."""
    mondays = mondays_between(date_literal(start), date_literal(end))
    return products.withColumn("forecast_date", F.explode(mondays))


def build_forecast_grid(
    candidates: DataFrame, active: ActiveProducts, start: date, end: date
) -> DataFrame:
    """Build the model inputs for every Monday and every product with a candidate line.

    Only the calendar features vary by date. The other features come from the product's best line.
    """
    grid = explode_mondays(build_candidate_profiles(candidates, active), start, end)
    return grid.withColumns(calendar_features(F.col("forecast_date")))


def forecast_from_candidates(
    candidates: DataFrame,
    active: ActiveProducts,
    estimate_qty: Callable[[DataFrame], DataFrame],
    start: date,
    end: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the forecast grid with predicted_quantity: the estimate, capped and then rounded up.

    ``active`` comes from ``find_forecast_products``, and ``estimate_qty`` adds estimated_qty to
    the grid.
    """
    capped_qty = cap_estimate(
        F.col("estimated_qty"), F.col("max_qty"), settings.cap_factor
    )
    grid = build_forecast_grid(candidates, active, start, end)
    return estimate_qty(grid).withColumn("predicted_quantity", round_up(capped_qty))


def forecast_sort_order(key: str = "pno") -> list[Column]:
    """Return the forecast sort order: by date, descending sell_probability, then product key."""
    return [F.col("forecast_date"), -F.col("sell_probability"), F.col(key)]


def with_forecast_row_numbers(forecast: DataFrame, key: str = "pno") -> DataFrame:
    """Add row_no, numbering the rows in forecast sort order."""
    return with_row_numbers(materialize(forecast), "row_no", forecast_sort_order(key))


def forecast_from_scores(
    scored_lines: DataFrame,
    active: ActiveProducts,
    estimate_qty: Callable[[DataFrame], DataFrame],
    start: date,
    end: date,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the final forecast from any two models, including each row's best line and row_no.

    Args:
        scored_lines: The output of ``compute_line_features`` with a sell_probability for every line.
        active: The output of ``find_forecast_products`` for the same history.
        estimate_qty: Adds estimated_qty to rows that have the five model inputs.
        start: The first day to forecast.
        end: The last day to forecast.
        settings: The candidate thresholds and the quantity cap.
    """
    candidates = filter_candidate_lines(scored_lines, active.key, settings)
    forecast = forecast_from_candidates(
        candidates, active, estimate_qty, start, end, settings
    )
    output_columns = [
        "product_name",
        "best_line_id",
        "sell_probability",
        "predicted_quantity",
    ]
    return with_forecast_row_numbers(
        forecast.select("forecast_date", active.key, *output_columns), active.key
    )
