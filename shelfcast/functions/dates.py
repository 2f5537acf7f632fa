"""Date parsing. Results are timezone-naive and independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_US_DATE = rf"\d{{1,2}}/\d{{1,2}}/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def readable_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` or ``yyyy-MM-dd`` with an optional `` HH:mm:ss``; null otherwise."""
    normalized = F.regexp_replace(text, r"^ *(\d++)/(\d++)/(\d++)", "$3-$1-$2")
    is_well_formed = text.rlike(rf"^ *(?:{_US_DATE}|{_ISO_DATE})(?: {_TIME})? *\z")
    return F.when(is_well_formed, normalized.try_cast("timestamp_ntz"))


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse with the first matching Spark datetime pattern, such as ``d.M.yy``; null otherwise."""
    # Spark only parses leniently into timezone-aware timestamps, so parse the text as UTC.
    utc_text = F.concat(F.trim(text), F.lit(" UTC"))
    timestamp = F.coalesce(
        *[F.try_to_timestamp(utc_text, F.lit(f"{fmt} VV")) for fmt in formats]
    )
    micros = F.unix_micros(timestamp).cast("decimal(19,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=micros / 1_000_000
    )


def date_form(text: Column) -> Column:
    """Detect the date format: ``us``, ``iso``, ``us_time`` or ``iso_time``; null if unparseable."""
    base_format = F.when(text.contains("/"), "us").otherwise("iso")
    format_name = F.concat_ws("_", base_format, F.when(text.contains(":"), "time"))
    return F.when(readable_date(text).isNotNull(), format_name)


def history_date(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, ignoring any UTC offset, or fall back to ``readable_date``."""
    is_iso = text.rlike(rf"^{_ISO_DATE}[T ]{_TIME}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z")
    return F.when(is_iso, text.try_cast("timestamp_ntz")).otherwise(readable_date(text))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; null otherwise."""
    return F.when(text.rlike(rf"^{_ISO_DATE}\z"), text.try_cast("date"))
