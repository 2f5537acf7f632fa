"""Fixed-size aggregate state per store and product, which can be merged incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.quantities import array_sum
from shelfcast.operators.history import (
    LINE_ORDER,
    STORE_PRODUCT_KEY,
    filter_product_lines,
)
from shelfcast.operators.leaders import top_n_per_group
from shelfcast.settings import ROLLING_LINES

STATE_SCHEMA = (
    "store string, pno string, lines bigint, max_qty double, "
    "first_line struct<sold_at timestamp_ntz, line_id bigint, memo string>, "
    "last_lines array<struct<sold_at timestamp_ntz, line_id bigint, qty double>>, "
    "last_sold_at timestamp_ntz, sales_last_4w double, avg_weekly_sales double, product_name string"
)


def take_latest_lines(lines: Column) -> Column:
    """Return the latest four elements of an array of (sold_at, line_id, qty), newest first."""
    return F.slice(F.sort_array(lines, asc=False), 1, ROLLING_LINES)


def sum_quantities(lines: Column) -> Column:
    """Sum the non-null quantities in an array of lines, or return null if there are none."""
    quantities = F.array_compact(lines["qty"])
    return F.when(F.size(quantities) > 0, array_sum(F.reverse(quantities)))


def average_quantities(lines: Column) -> Column:
    """Average the non-null quantities in an array of lines, or return null if there are none."""
    return F.try_divide(sum_quantities(lines), F.size(F.array_compact(lines["qty"])))


def last_lines(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's latest four lines into the array column last_lines."""
    latest_lines = top_n_per_group(
        lines, group_cols, [F.desc(name) for name in LINE_ORDER], ROLLING_LINES
    )
    collected = F.collect_list(F.struct(*LINE_ORDER, "qty"))
    return latest_lines.groupBy(*group_cols).agg(
        take_latest_lines(collected).alias("last_lines")
    )


def _with_model_inputs(states: DataFrame) -> DataFrame:
    latest_lines = F.col("last_lines")
    return states.withColumns(
        {
            "last_sold_at": latest_lines[0]["sold_at"],
            "sales_last_4w": sum_quantities(latest_lines),
            "avg_weekly_sales": average_quantities(latest_lines),
            "product_name": F.col("first_line.memo"),
        }
    )


def product_states(history: DataFrame) -> DataFrame:
    """Build the state for each store and product, including the derived forecast features."""
    lines = filter_product_lines(history)
    totals = lines.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count("*").alias("lines"),
        F.max("qty").alias("max_qty"),
        F.min(F.struct(*LINE_ORDER, "memo")).alias("first_line"),
    )
    return _with_model_inputs(
        totals.join(last_lines(lines, STORE_PRODUCT_KEY), STORE_PRODUCT_KEY)
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states built from disjoint sets of lines, regardless of their chronological order."""
    merged = states.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum("lines").alias("lines"),
        F.max("max_qty").alias("max_qty"),
        F.min("first_line").alias("first_line"),
        take_latest_lines(F.flatten(F.collect_list("last_lines"))).alias("last_lines"),
    )
    return _with_model_inputs(merged)
