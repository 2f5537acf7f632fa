"""Normalize and filter the sales history used for ranking and forecasting.

A history has one row per sales line with sold_at, a product key, memo and qty, and usually a
line_id and a store. Operators expect the output of ``normalize_history``, in which missing dates,
product keys and quantities are null.

Lookback periods are measured from the *anchor*, the latest sale in the data, never from the current
time. Lines without a product key can set the anchor but are neither ranked nor forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import require_columns
from shelfcast.functions.codes import NO_CODE
from shelfcast.functions.dates import history_date
from shelfcast.functions.periods import activity_cutoff, ranked_since
from shelfcast.functions.quantities import nan_as_null
from shelfcast.functions.text import parse_number
from shelfcast.operators.free_dates import parse_date_column
from shelfcast.operators.lookup import join_lookup
from shelfcast.schemas import invert_header_mapping, get_history_headers
from shelfcast.settings import ACTIVE_DAYS, RANKING_MONTHS

LINE_ORDER = ["sold_at", "line_id"]
STORE_PRODUCT_KEY = ["store", "pno"]


def normalize_history(
    df: DataFrame, key: str = "pno", date_formats: Sequence[str] = ()
) -> DataFrame:
    """Validate an input DataFrame and normalize it to the history schema.

    Columns may use their schema names or their CSV headers (Date, PNo or SKU, Memo, Qty), and dates
    and quantities may be typed or strings. String dates are parsed with the default formats and as
    ISO 8601, unless ``date_formats`` is given; see ``parse_date_column``.
    """
    headers = get_history_headers(key)
    if any(header in df.columns for name, header in headers.items() if header != name):
        require_columns(df.columns, headers.values(), "the history")
        df = df.withColumnsRenamed(invert_header_mapping(headers))
    require_columns(df.columns, headers, "the history")

    column_types = dict(df.dtypes)
    sold_at = F.col("sold_at")
    product_key = F.col(key)
    qty = F.col("qty")
    if column_types["sold_at"] == "string" and date_formats:
        df = parse_date_column(df, "sold_at", date_formats)
    elif column_types["sold_at"] == "string":
        sold_at = history_date(sold_at)
    if column_types[key] == "string":
        product_key = F.nullif(product_key, F.lit(NO_CODE))
    qty = (
        parse_number(qty)
        if column_types["qty"] == "string"
        else nan_as_null(qty.cast("double"))
    )
    return df.withColumns(
        {"sold_at": sold_at.cast("timestamp_ntz"), key: product_key, "qty": qty}
    )


def filter_dated_lines(history: DataFrame) -> DataFrame:
    """Return the lines that have a sale timestamp."""
    return history.where(F.col("sold_at").isNotNull())


def filter_keyed_lines(history: DataFrame, key: str = "pno") -> DataFrame:
    """Return the lines that have a product key."""
    return history.where(F.col(key).isNotNull())


def filter_product_lines(history: DataFrame, key: str = "pno") -> DataFrame:
    """Return the lines that have both a sale timestamp and a product key."""
    return filter_keyed_lines(filter_dated_lines(history), key)


def of_store(history: DataFrame, store: str) -> DataFrame:
    """Return one store's lines. Partition pruning applies if the history is partitioned by store."""
    return history.where(F.col("store") == store)


def anchor(history: DataFrame) -> Column:
    """Return the latest sale timestamp as a scalar subquery."""
    return history.agg(F.max("sold_at")).scalar()


def filter_trailing_months(
    history: DataFrame, months: int = RANKING_MONTHS
) -> DataFrame:
    """Return the lines in the trailing calendar months up to the anchor, both bounds inclusive."""
    cutoff = history.agg(ranked_since(F.max("sold_at"), months)).scalar()
    return history.where(F.col("sold_at") >= cutoff)


def filter_trailing_days(history: DataFrame, day_count: int = ACTIVE_DAYS) -> DataFrame:
    """Return the lines in the trailing days up to the anchor, both bounds inclusive."""
    cutoff = history.agg(activity_cutoff(F.max("sold_at"), day_count)).scalar()
    return history.where(F.col("sold_at") >= cutoff)


def get_store_anchors(history: DataFrame) -> DataFrame:
    """Return each store's latest sale timestamp as anchor_at."""
    return history.groupBy("store").agg(F.max("sold_at").alias("anchor_at"))


def with_store_anchor(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add anchor_at by joining on store. It is null if the store has no dated lines."""
    return join_lookup(df, get_store_anchors(history), ["store"], "left")


def first_name() -> Column:
    """Return an aggregate expression for the memo of the earliest line, even if it is null."""
    return F.min_by("memo", F.struct(*LINE_ORDER))
