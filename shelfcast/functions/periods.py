"""Calendar arithmetic on dates and timezone-naive timestamps.

These helpers avoid Spark functions that convert through the session time zone (``date_trunc``,
``timestamp_diff``, date sequences), which give incorrect results around DST transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import ACTIVE_DAYS, RANKING_MONTHS


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return F.lit(day.isoformat()).cast("date")


def days(num_days: int) -> Column:
    """Create an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def activity_cutoff(anchor: Column, num_days: int = ACTIVE_DAYS) -> Column:
    """Return the earliest sale timestamp for which a product still counts as active."""
    return anchor - days(num_days)


def ranked_since(anchor: Column, months: int = RANKING_MONTHS) -> Column:
    """Subtract calendar months from the anchor, keeping the time of day and clamping to month end."""
    return anchor - F.make_ym_interval(months=F.lit(months))


def whole_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour days between two timestamps, so 23:00 to 01:00 is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def period_number(timestamp: Column, period_days: int) -> Column:
    """Return the index of the tumbling window of ``period_days`` days containing a date or timestamp."""
    return F.floor(F.unix_date(timestamp.cast("date")) / period_days)


def add_weeks(day: Column, weeks: Column | int) -> Column:
    """Add a number of weeks to a date."""
    return F.date_add(day, weeks * 7)


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of weeks between two dates, rounded down."""
    return F.floor(F.datediff(end, start) / 7).cast("int")


def first_monday(day: Column) -> Column:
    """Return the Monday on or after a date."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def count_mondays(first_day: Column, last_day: Column) -> Column:
    """Count the Mondays in an inclusive range; 0 if it is reversed, null if either bound is null."""
    count = weeks_between(first_monday(first_day), last_day) + 1
    return F.when(count < 0, 0).otherwise(count)


def steps(count: Column | int) -> Column:
    """Build the array 0 .. count - 1 for use with ``explode``; null if the count is not positive."""
    count = F.lit(count)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def mondays_between(first_day: Column, last_day: Column) -> Column:
    """Return the array of Mondays in an inclusive date range, or null if there are none."""
    week_offsets = steps(count_mondays(first_day, last_day))
    return F.transform(
        week_offsets, lambda offset: add_weeks(first_monday(first_day), offset)
    )


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the ISO week and month features. Note that 2024-12-30 is in ISO week 1 but month 12."""
    day = timestamp.cast("date")
    return {"iso_week": F.weekofyear(day), "sale_month": F.month(day)}
