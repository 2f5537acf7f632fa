"""Parse dates with automatic format detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import with_pushdown_barrier, named
from shelfcast.functions.dates import parse_date_with_formats
from shelfcast.functions.periods import days
from shelfcast.functions.text import ascii_lower
from shelfcast.operators.lookup import join_lookup
from shelfcast.schemas import SOURCE_FILE

AUTO_DATE_FORMATS = ("auto",)
"""Pass this as ``date_formats`` to detect the formats automatically."""

# English month names. Any prefix of three or more letters is accepted.
_MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

# Filler tokens to strip from a date such as "Tuesday, 12th of March 2024".
_WEEKDAY_PATTERN = (
    r"^(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\.?,? +"
)
_ORDINAL_SUFFIX_PATTERN = r"(?<=\d)(?:st|nd|rd|th)(?: of)?\b"

_COMPACT_DATE_PATTERN = r"^((?:19|20)\d\d)(\d\d)(\d\d)(?!\d)"
_DATE_PART_PATTERN = r"(\d{4}|\d{1,2}|[a-z]{3,9})"
_SEPARATOR_PATTERN = r"[-/., ]{1,3}"
_SECONDS_PATTERN = r"(?::([0-5]\d(?:\.\d{1,6}+)?)(?:(?<=\.\d{6})\d+)?)?"
_TIMEZONE_PATTERN = r"(?: ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?))?"
_TIME_PATTERN = rf"(?:(?:,? +|t)(\d{{1,2}}):([0-5]\d){_SECONDS_PATTERN}(?: ?([ap]m))?{_TIMEZONE_PATTERN})?"
_DATE_PATTERN = rf"^{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}{_SEPARATOR_PATTERN}{_DATE_PART_PATTERN}{_TIME_PATTERN}\z"

# The columns that identify an export. Only those present in the table are used.
_EXPORT_COLUMNS = ("store", "exported_at", SOURCE_FILE)
# A parsed date is plausible if it falls within this many days before the export.
_RECENT_DAYS = 35
# Two-digit years map to 1950-2049. An erroneous future year would become the anchor.
_MAX_TWO_DIGIT_YEAR = 2049


def _normalize_date_text(text: Column) -> Column:
    """Lowercase the text, strip filler tokens and insert separators into compact dates."""
    text = F.trim(text)
    without_fillers = F.regexp_replace(
        ascii_lower(text), f"{_WEEKDAY_PATTERN}|{_ORDINAL_SUFFIX_PATTERN}", ""
    )
    # Most dates contain no letters, so skip the lowercasing and replacement for them.
    text = F.when(text.rlike("[A-Za-z]"), without_fillers).otherwise(text)
    return F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")


def _parts(text: Column) -> Column:
    """Split into three date parts in input order, hour, minute, second and am/pm; null if no match."""
    normalized = _normalize_date_text(text)
    space_delimited = F.regexp_replace(
        normalized, _DATE_PATTERN, "$1 $2 $3 $4 $5 $6 $7"
    )
    return F.when(normalized.rlike(_DATE_PATTERN), F.split(space_delimited, " "))


def _parse_month(part: Column) -> Column:
    month_number = F.array_position(
        F.lit([name[:3] for name in _MONTH_NAMES]), F.left(part, F.lit(3))
    )
    is_month_name = F.get(F.lit(_MONTH_NAMES), month_number.cast("int") - 1).startswith(
        part
    )
    return F.when(is_month_name, month_number.cast("int")).otherwise(
        part.try_cast("int")
    )


def _parse_year(part: Column) -> Column:
    year = part.try_cast("int")
    four_digit_year = _MAX_TWO_DIGIT_YEAR - F.pmod(
        _MAX_TWO_DIGIT_YEAR - year, F.lit(100)
    )
    return F.when(F.length(part) == 2, four_digit_year).when(
        (F.length(part) == 4) & (year > 0), year
    )


def _build_timestamp(parts: Column, date_order: Column) -> Column:
    """Build a timestamp from the parts in the given date order: ``ymd``, ``mdy`` or ``dmy``."""
    year, month, day = (
        F.get(parts, F.instr(date_order, letter) - 1) for letter in "ymd"
    )
    hour, minute, second = (F.concat(F.lit("0"), parts[index]) for index in (3, 4, 5))
    hour, am_pm = hour.cast("int"), parts[6]
    hour_24 = hour % 12 + F.when(am_pm == "pm", 12).otherwise(0)
    hour = F.when(am_pm == "", hour).when(hour.between(1, 12), hour_24)
    return F.try_make_timestamp_ntz(
        _parse_year(year),
        _parse_month(month),
        day.try_cast("int"),
        hour,
        minute.cast("int"),
        second.cast("decimal(8,6)"),
    )


def _infer_date_order(parts: Column) -> Column:
    """Infer the date order from the parts alone, or return null if day and month are ambiguous."""
    first_part, second_part = parts[0], parts[1]
    return (
        F.when(first_part.rlike(r"\d{4}"), "ymd")
        .when(first_part.rlike("[a-z]"), "mdy")
        .when(second_part.rlike("[a-z]") | (first_part.try_cast("int") > 12), "dmy")
        .when(second_part.try_cast("int") > 12, "mdy")
    )


def _exported_at(df: DataFrame) -> Column:
    is_datetime = (
        dict(df.dtypes).get("exported_at", "").startswith(("timestamp", "date"))
    )
    return (F.col("exported_at") if is_datetime else F.lit(None)).cast("timestamp_ntz")


def _is_recent(sold_at: Column, exported_at: Column) -> Column:
    return sold_at.between(exported_at - days(_RECENT_DAYS), exported_at)


def _extract_numeric_date(text: Column) -> Column:
    return F.trim(F.regexp_substr(text, F.lit(r"^ *\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}")))


def _with_dominant_date_order(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_usual_order``: dmy where day-first parsing fits better, per export and separator.

    Day-first must yield at least two distinct plausible dates, and more than month-first does.
    Dot-separated dates are day-first unless month-first yields more plausible dates.
    """

    def count_plausible_dates(date_order: str) -> Column:
        sold_at = _build_timestamp(F.col("_parts"), F.lit(date_order))
        is_recent = _is_recent(sold_at, F.col("_exported_at"))
        return F.count_if(F.coalesce(is_recent, sold_at.isNotNull()))

    dmy_count = F.col("dmy")
    mdy_count = F.col("mdy")
    is_dot_separated = F.col("_separator") == "."
    export_keys = [name for name in _EXPORT_COLUMNS if name in df.columns]
    with_separator = df.withColumn(
        "_separator", F.regexp_substr(_extract_numeric_date(text), F.lit(r"\D"))
    )
    day_first_groups = (
        with_separator.withColumns(
            {"_exported_at": _exported_at(df), "_day": _extract_numeric_date(text)}
        )
        .select(*export_keys, "_separator", "_exported_at", "_day")
        .distinct()
        .withColumn("_parts", with_pushdown_barrier(_parts(F.col("_day"))))
        .groupBy(*export_keys, "_separator")
        .agg(
            count_plausible_dates("dmy").alias("dmy"),
            count_plausible_dates("mdy").alias("mdy"),
        )
        .where(
            F.when(is_dot_separated, dmy_count >= mdy_count).otherwise(
                (dmy_count > mdy_count) & (dmy_count >= 2)
            )
        )
        .select(*export_keys, "_separator", F.lit("dmy").alias("_usual_order"))
    )
    joined = join_lookup(
        with_separator, day_first_groups, [*export_keys, "_separator"], "left"
    )
    return joined.select(*map(named, df.columns), "_usual_order")


def _with_parsed_date(df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed ``_sold_at`` and the date ``_order`` used to parse it.

    If the dominant order puts an ambiguous date after its export, day and month are swapped,
    provided that this yields a plausible date.
    """
    parts = F.col("_parts")
    exported_at = _exported_at(df)
    dominant_order = F.coalesce("_usual_order", F.lit("mdy"))
    swapped_order = F.translate(dominant_order, "md", "dm")
    is_future = _build_timestamp(parts, dominant_order) > exported_at
    corrected_order = F.when(
        is_future & _is_recent(_build_timestamp(parts, swapped_order), exported_at),
        swapped_order,
    )
    return (
        _with_dominant_date_order(df, text)
        .withColumn("_parts", with_pushdown_barrier(_parts(text)))
        .withColumn(
            "_order",
            F.coalesce(_infer_date_order(parts), corrected_order, dominant_order),
        )
        .withColumn("_sold_at", _build_timestamp(parts, F.col("_order")))
        .drop("_parts", "_usual_order")
    )


def parse_free_form_dates(exports: DataFrame) -> DataFrame:
    """Parse date_text in any common format, adding sold_at and the detected date_order.

    Supports year-first, month-first and day-first dates with month names or numbers, two- or
    four-digit years, and an optional time. Times are local to the store, so time zones are ignored.
    An ambiguous date such as 3/4/2024 is parsed month-first unless its export is detected as
    day-first. Invalid dates and all other text yield null in both columns.
    """
    date_order = F.when(F.col("_sold_at").isNotNull(), F.col("_order"))
    parsed = _with_parsed_date(exports, F.col("date_text"))
    output_columns = {"date_order": date_order, "sold_at": F.col("_sold_at")}
    return parsed.withColumns(output_columns).drop("_sold_at", "_order")


def parse_date_column(
    df: DataFrame, column_name: str, date_formats: Sequence[str]
) -> DataFrame:
    """Convert a string column to timestamps, with null for unparseable values.

    ``date_formats`` is a sequence of Spark datetime patterns, or ``AUTO_DATE_FORMATS`` to detect
    formats as ``parse_free_form_dates`` does. A table with no store, export time or source file
    column is treated as a single export.
    """
    if tuple(date_formats) != AUTO_DATE_FORMATS:
        return df.withColumn(
            column_name,
            with_pushdown_barrier(
                parse_date_with_formats(F.col(column_name), date_formats)
            ),
        )
    parsed = _with_parsed_date(df, F.col(column_name))
    return parsed.withColumn(
        column_name, with_pushdown_barrier(F.col("_sold_at"))
    ).drop("_sold_at", "_order")
