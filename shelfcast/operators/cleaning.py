"""Clean raw export rows into sales lines.

An export row has the string fields date_text, memo, item, qty, sales_price and amount. It is
dropped if it is incomplete, is a credit, or has no valid date, in that order of precedence. Other
columns pass through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import require_columns
from shelfcast.functions.codes import product_code
from shelfcast.functions.columns import with_pushdown_barrier, named
from shelfcast.functions.dates import readable_date
from shelfcast.functions.text import blank_missing, plain_number
from shelfcast.operators.free_dates import parse_date_column
from shelfcast.schemas import EXPORT_HEADERS

KEPT = "kept"

_NUMERIC_FIELDS = ["qty", "sales_price", "amount"]
# Delivery metadata is exempt from missing-value handling: "NA" can be a valid store name.
_DELIVERY_COLUMNS = ("store", "file_name")


def _is_credit(memo: Column) -> Column:
    return F.coalesce(memo.rlike("(?i)credit"), F.lit(False))


def _missing_fields(get_field: Callable[[str], Column]) -> list[Column]:
    return [
        F.when(blank_missing(get_field(name)).isNull(), name)
        for name in _NUMERIC_FIELDS
    ]


def outcome(get_field: Callable[[str], Column], is_bad_date: Column) -> Column:
    """Classify a row as incomplete, credit, bad_date or kept. ``get_field`` looks up raw fields."""
    return (
        F.when(F.coalesce(*_missing_fields(get_field)).isNotNull(), "incomplete")
        .when(_is_credit(get_field("memo")), "credit")
        .when(is_bad_date, "bad_date")
        .otherwise(KEPT)
    )


def nullify_missing_markers(exports: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all exported fields."""
    require_columns(exports.columns, ["memo", "item", *_NUMERIC_FIELDS], "the export")
    string_columns = [name for name, dtype in exports.dtypes if dtype == "string"]
    fields = [name for name in string_columns if name not in _DELIVERY_COLUMNS]
    return exports.withColumns({name: blank_missing(named(name)) for name in fields})


def drop_incomplete(exports: DataFrame) -> DataFrame:
    """Drop rows with a null quantity, price or amount. Keep zero, negative and non-numeric values."""
    for name in _NUMERIC_FIELDS:
        exports = exports.where(F.col(name).isNotNull())
    return exports


def drop_credits(exports: DataFrame) -> DataFrame:
    """Drop rows whose memo contains "credit" (case-insensitive). Null memos are kept."""
    return exports.where(~_is_credit(F.col("memo")))


def drop_bad_dates(exports: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Replace date_text with the parsed timestamp sold_at and drop rows that fail to parse.

    ``date_formats`` overrides the default formats; see ``parse_date_column``.
    """
    require_columns(exports.columns, ["date_text"], "the export")
    if date_formats:
        exports = parse_date_column(exports, "date_text", date_formats)
    else:
        exports = exports.withColumn(
            "date_text", with_pushdown_barrier(readable_date(F.col("date_text")))
        )
    return exports.withColumnRenamed("date_text", "sold_at").where(
        F.col("sold_at").isNotNull()
    )


def with_product_code(exports: DataFrame) -> DataFrame:
    """Add the item's product code as pno, replacing any column of that name."""
    return exports.withColumn("pno", product_code(F.col("item")))


def clean_without_dates(exports: DataFrame) -> DataFrame:
    """Drop incomplete rows and credits and add pno. Dates and quantities are left unparsed."""
    return with_product_code(
        drop_credits(drop_incomplete(nullify_missing_markers(exports)))
    )


def clean(exports: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Clean an export into sales lines. An unparseable qty becomes null and its row is kept."""
    lines = clean_without_dates(drop_bad_dates(exports, date_formats))
    return lines.withColumn("qty", plain_number(F.col("qty")))


def with_cleaning_outcome(exports: DataFrame) -> DataFrame:
    """Annotate each row with its cleaning outcome, leaving the raw fields unchanged.

    Adds ``outcome`` (incomplete, credit, bad_date or kept), the validation results missing_fields,
    is_credit and bad_date, and ``line``: a struct of the cleaned sold_at, pno and qty, which is
    null for rejected rows.
    """
    require_columns(exports.columns, EXPORT_HEADERS, "the export")
    is_bad_date = F.col("_sold_at").isNull()
    cleaned_line = F.struct(
        F.col("_sold_at").alias("sold_at"),
        product_code(F.col("item")).alias("pno"),
        plain_number(F.col("qty")).alias("qty"),
    )
    validation_columns = {
        "outcome": outcome(F.col, is_bad_date),
        "missing_fields": F.array_compact(F.array(*_missing_fields(F.col))),
        "is_credit": _is_credit(F.col("memo")),
        "bad_date": is_bad_date,
    }
    return (
        exports.withColumn(
            "_sold_at", with_pushdown_barrier(readable_date(F.col("date_text")))
        )
        .withColumns(validation_columns)
        .withColumn("line", F.when(F.col("outcome") == KEPT, cleaned_line))
        .drop("_sold_at")
    )


def get_rejected_rows(exports: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw fields, rejection reason and validation results."""
    rejected = with_cleaning_outcome(exports).where(F.col("outcome") != KEPT)
    return rejected.withColumnRenamed("outcome", "reason").drop("line")
