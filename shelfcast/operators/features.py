"""Build the feature table for the two-stage forecast: one row per dated line of an active product.

Some column names are misleading, but downstream consumers depend on them as is. ``sales_last_4w``
and ``avg_weekly_sales`` cover the last four *lines*, including the current one, and the label
``will_sell_next_week`` only indicates that the product has a later line. For true calendar weeks,
see ``shelfcast.operators.weekly``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.periods import calendar_features, timestamp_ntz_literal
from shelfcast.operators.activity import (
    weeks_since_last_sale,
    is_active,
    recency_columns,
)
from shelfcast.operators.blocks import with_sliding_columns
from shelfcast.operators.history import (
    LINE_ORDER,
    filter_keyed_lines,
    first_name,
    filter_product_lines,
    filter_trailing_days,
)
from shelfcast.operators.lookup import fits_broadcast, join_lookup
from shelfcast.operators.numbering import with_row_numbers
from shelfcast.operators.sieve import split_by_key_bitmap
from shelfcast.settings import ROLLING_LINES
from shelfcast.sources.scratch import checkpoint, materialize

LABEL = "will_sell_next_week"


def get_code_column(key: str) -> str:
    """Return the name of the column that holds the encoded product key."""
    return f"{key}_encoded"


def get_model_inputs(key: str) -> list[str]:
    """Return the five feature columns used by both models."""
    return [
        get_code_column(key),
        "iso_week",
        "sale_month",
        "days_since_last_sale",
        "avg_weekly_sales",
    ]


def get_active_keys(history: DataFrame, key: str = "pno") -> DataFrame:
    """Return the keys of products sold in the last four weeks, reading only those weeks' lines."""
    return filter_keyed_lines(filter_trailing_days(history), key).select(key).distinct()


def filter_active_history(history: DataFrame, key: str = "pno") -> DataFrame:
    """Return all dated lines of the active products, regardless of age."""
    return join_lookup(
        filter_product_lines(history, key),
        get_active_keys(history, key),
        [key],
        "left_semi",
    )


def index_products(
    products: DataFrame, key: str = "pno", start: int = 0, count: int | None = None
) -> DataFrame:
    """Assign sequential indexes to distinct products in key order. Numeric keys sort numerically."""
    return with_row_numbers(
        products, get_code_column(key), [key], start=start, row_count=count
    )


@dataclass(frozen=True)
class ActiveProducts:
    """The active products of a sales history.

    Attributes:
        history: The full sales history.
        key: The name of the product key column.
        products: One row per active product, with its index, first and last sale, and recency.
        anchor: The latest sale timestamp, or None if no line is dated.
        active_lines: The number of dated lines for active products.
        dated_lines: The number of dated lines in the full history.
        undated_lines: The number of undated lines in the full history.
    """

    history: DataFrame
    key: str
    products: DataFrame
    anchor: datetime | None
    active_lines: int
    dated_lines: int
    undated_lines: int

    def with_names(self, products: DataFrame) -> DataFrame:
        """Add product_name to a materialized subset of ``products``.

        If the subset is small enough to broadcast, only the lines at each product's first sale time
        are aggregated. Otherwise a bitmap filter selects those lines, plus a few later false
        positives that do not affect the names.
        """
        lines = filter_product_lines(self.history, self.key)
        first_sales = products.select(self.key, F.col("first_sold_at").alias("sold_at"))
        if fits_broadcast(first_sales):
            lines = lines.join(
                F.broadcast(first_sales), first_sales.columns, "left_semi"
            )
        else:
            lines, _ = split_by_key_bitmap(lines, first_sales, first_sales.columns)
        product_names = lines.groupBy(self.key).agg(first_name().alias("product_name"))
        return products.join(product_names, self.key)


def find_active_products(
    history: DataFrame, key: str = "pno", **aggregates: Column
) -> ActiveProducts:
    """Find and index the active products in one pass, computing any extra per-product aggregates."""
    is_dated = F.col("is_dated")
    line_count = F.col("lines")
    product_stats = checkpoint(
        history.groupBy(key, F.col("sold_at").isNotNull().alias("is_dated")).agg(
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            F.count("*").alias("lines"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    anchor, *history_line_counts = product_stats.agg(
        F.max("last_sold_at"),
        F.sum(F.when(is_dated, line_count)),
        F.sum(F.when(~is_dated, line_count)),
    ).first()
    active_stats = (
        filter_keyed_lines(product_stats, key)
        .where(is_active(timestamp_ntz_literal(anchor)))
        .drop("is_dated")
    )
    product_count, active_line_count = active_stats.agg(
        F.count("*"), F.sum(line_count)
    ).first()
    products = index_products(active_stats, key, count=product_count).withColumns(
        recency_columns(timestamp_ntz_literal(anchor))
    )
    counts = [count or 0 for count in (active_line_count, *history_line_counts)]
    return ActiveProducts(history, key, materialize(products), anchor, *counts)


def rolling_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the four-line rolling sum and mean, next sale time and label over a product window."""
    rolling_window = window.rowsBetween(1 - ROLLING_LINES, 0)
    next_sold_at = F.lead("sold_at").over(window)
    return {
        "sales_last_4w": F.sum("qty").over(rolling_window),
        "avg_weekly_sales": F.avg("qty").over(rolling_window),
        "next_sold_at": next_sold_at,
        LABEL: next_sold_at.isNotNull().cast("int"),
    }


def with_rolling_features(
    lines: DataFrame,
    partition_keys: Sequence[str] = ("pno",),
    products: DataFrame | None = None,
    line_count: int | None = None,
) -> DataFrame:
    """Add the four-line rolling sum and mean, next sale time and label to dated, keyed lines.

    ``partition_keys`` are the columns that identify a series. If ``products`` is given, only its
    series are kept, and its columns are joined to their lines.
    """
    preceding_rows = ROLLING_LINES - 1
    return with_sliding_columns(
        lines,
        partition_keys,
        LINE_ORDER,
        preceding_rows,
        rolling_columns,
        products,
        line_count,
    )


def compute_line_features(
    history: DataFrame, active: ActiveProducts, has_copies: bool = False
) -> DataFrame:
    """Compute the feature table from a sales history and its active products.

    Set ``has_copies`` if the same line_id can occur more than once. Each duplicate then gets a
    unique ID first, so that even a line repeated millions of times is distributed across tasks.
    """
    key = active.key
    lines = filter_product_lines(history, key).select("line_id", key, "sold_at", "qty")
    if has_copies:
        unique_line_id = F.struct(
            "line_id", F.monotonically_increasing_id().alias("copy_no")
        )
        lines = materialize(lines.withColumn("line_id", unique_line_id))
    products = active.products.select(key, get_code_column(key), "days_since_last_sale")
    features = with_rolling_features(lines, [key], products, active.dated_lines)
    return features.withColumns(calendar_features(F.col("sold_at"))).select(
        "line_id.line_id" if has_copies else "line_id",
        key,
        "sold_at",
        "qty",
        "sales_last_4w",
        "avg_weekly_sales",
        "days_since_last_sale",
        weeks_since_last_sale(F.col("days_since_last_sale")).alias("recency_score"),
        "iso_week",
        "sale_month",
        get_code_column(key),
        "next_sold_at",
        LABEL,
    )


def build_feature_table(
    history: DataFrame, key: str = "pno", has_copies: bool = False
) -> DataFrame:
    """Find the active products in a sales history and build their feature table."""
    return compute_line_features(
        history, find_active_products(history, key), has_copies
    )
