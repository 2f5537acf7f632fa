"""Data quality reports for raw export rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import NO_CODE, code_rule, is_cut_code, product_code
from shelfcast.functions.columns import with_pushdown_barrier
from shelfcast.functions.dates import date_form
from shelfcast.functions.periods import days, weeks_between
from shelfcast.functions.quantities import total
from shelfcast.functions.text import blank_missing, money
from shelfcast.operators.cleaning import (
    KEPT,
    nullify_missing_markers,
    clean,
    with_cleaning_outcome,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.schemas import EXPORT_HEADERS
from shelfcast.sources.scratch import materialize

EXPORT_KEY = ["store", "exported_at"]
"""The composite key that identifies an export."""

# A sale older than this at export time has missed its weekly export.
_LATE_AFTER_DAYS = 8
# Prices and amounts are rounded to the cent, so each may be off by this much.
_AMOUNT_TOLERANCE = 0.005


def summarize_cleaning(exports: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the issues in kept rows, per export."""
    outcome, line = F.col("outcome"), F.col("line")
    is_late = line["sold_at"] < F.col("exported_at") - days(_LATE_AFTER_DAYS)
    return (
        with_cleaning_outcome(exports)
        .groupBy(*EXPORT_KEY)
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(outcome == "incomplete").alias("incomplete_rows"),
            F.count_if(outcome == "credit").alias("credit_rows"),
            F.count_if(outcome == "bad_date").alias("bad_date_rows"),
            F.count_if(outcome == KEPT).alias("kept_rows"),
            F.count_if(line["pno"] == NO_CODE).alias("uncoded_rows"),
            F.count_if(line.isNotNull() & line["qty"].isNull()).alias(
                "unreadable_qty_rows"
            ),
            F.count_if(is_late).alias("late_rows"),
            total(line["qty"]).alias("kept_qty"),
            F.max(line["sold_at"]).alias("last_sold_at"),
        )
    )


def audit_date_formats(exports: DataFrame) -> DataFrame:
    """Report the format of each export's first parseable date and count the rows that differ."""
    date_text = F.col("date_text")
    date_format = F.col("form")
    row_count = F.col("rows")
    format_counts = exports.groupBy(
        *EXPORT_KEY,
        date_form(date_text).alias("form"),
        blank_missing(date_text).isNull().alias("is_missing")
    ).agg(F.count("*").alias("rows"), F.min("seq").alias("first_seq"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    first_parseable_seq = F.when(date_format.isNotNull(), F.col("first_seq"))
    same_format_count = F.coalesce(F.min_by(row_count, first_parseable_seq), F.lit(0))
    return format_counts.groupBy(*EXPORT_KEY).agg(
        F.min_by(date_format, first_parseable_seq).alias("date_form"),
        same_format_count.alias("same_form_rows"),
        (count_rows_where(date_format.isNotNull()) - same_format_count).alias(
            "other_form_rows"
        ),
        count_rows_where(F.col("is_missing")).alias("missing_rows"),
        count_rows_where(date_format.isNull() & ~F.col("is_missing")).alias(
            "unreadable_rows"
        ),
    )


def find_duplicate_lines(exports: DataFrame) -> DataFrame:
    """Return the lines exported more than once and the quantity overcounted as a result.

    ``versions`` is 1 for exact duplicates and higher for corrections. ``surplus_qty`` sums all kept
    rows of a line except the latest. Duplicate IDs are found first, using only the ID column, so
    that only their rows are parsed and have their text columns shuffled.
    """
    id_counts = exports.where(F.col("line_id").isNotNull()).groupBy("line_id").count()
    duplicate_ids = id_counts.where(F.col("count") > 1).select("line_id")
    duplicates = with_cleaning_outcome(
        nullify_missing_markers(
            join_lookup(exports, duplicate_ids, ["line_id"], "left_semi")
        )
    )
    is_kept = F.col("outcome") == KEPT
    versions = materialize(
        duplicates.groupBy("line_id", "store", *EXPORT_HEADERS)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if(is_kept).alias("kept_rows"),
            F.max("line.qty").alias("kept_qty"),
        )
        .drop("store", *EXPORT_HEADERS)
    )
    latest_kept_versions = (
        versions.where(F.col("kept_rows") > 0)
        .groupBy("line_id")
        .agg(F.max("last_seq").alias("last_seq"), F.lit(1).alias("valid_rows"))
    )
    surplus_count = F.col("kept_rows") - F.coalesce("valid_rows", F.lit(0))
    return (
        versions.join(latest_kept_versions, ["line_id", "last_seq"], "left")
        .groupBy("line_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("kept_rows").alias("kept_rows"),
            total(F.when(surplus_count > 0, F.col("kept_qty") * surplus_count)).alias(
                "surplus_qty"
            ),
        )
    )


def summarize_item_codes(exports: DataFrame) -> DataFrame:
    """Return each distinct item with its product code, extraction rule and row count."""
    item = F.col("item")
    item_counts = exports.groupBy(blank_missing(item).alias("item")).agg(
        F.count("*").alias("lines")
    )
    return item_counts.select(
        "item",
        product_code(item).alias("pno"),
        code_rule(item).alias("code_rule"),
        is_cut_code(item).alias("is_cut"),
        "lines",
    )


def find_amount_mismatches(exports: DataFrame) -> DataFrame:
    """Return the kept rows whose quantity does not reconcile with their price and amount.

    Cleaning only checks that these fields are present. ``finding`` is ``unreadable_qty`` or
    ``mismatch``, and implied_qty (amount divided by price) is the suggested correction. Rows whose
    price or amount cannot be parsed as currency cannot be checked and are excluded.
    """
    qty = F.col("qty")
    price = F.col("sales_price")
    amount = F.col("amount")
    is_mismatch = F.abs(qty * price - amount) > _AMOUNT_TOLERANCE * (F.abs(qty) + 1)
    finding = F.when(qty.isNull(), "unreadable_qty").when(is_mismatch, "mismatch")
    numeric_fields = F.struct(
        qty, money(price).alias("sales_price"), money(amount).alias("amount")
    )
    return (
        clean(exports)
        .withColumn("figures", with_pushdown_barrier(numeric_fields))
        .select("seq", "store", "sold_at", "pno", "figures.*")
        .where(price.isNotNull() & amount.isNotNull() & finding.isNotNull())
        .withColumns({"finding": finding, "implied_qty": F.try_divide(amount, price)})
    )


def compute_export_delays(exports: DataFrame) -> DataFrame:
    """Count each store's kept rows by the number of whole weeks between sale and export.

    ``share_exported`` is the cumulative share exported within that delay, which shows how
    incomplete the latest weeks are at forecast time. Rows dated after their export count as 0 weeks.
    """
    delay_weeks = weeks_between(
        F.col("sold_at").cast("date"), F.col("exported_at").cast("date")
    )
    store_window = Window.partitionBy("store")
    cumulative_share = F.sum("lines").over(store_window.orderBy("weeks_late")) / F.sum(
        "lines"
    ).over(store_window)
    return (
        clean(exports)
        .groupBy("store", F.greatest(delay_weeks, F.lit(0)).alias("weeks_late"))
        .agg(F.count("*").alias("lines"), total("qty").alias("qty"))
        .withColumn("share_exported", cumulative_share)
    )
