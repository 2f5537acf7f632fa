"""Arithmetic on quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles this large have no fractional part, and larger ones can overflow ``ceil``'s integer result.
_MIN_INTEGRAL_DOUBLE = float(2**52)


def nan_as_null(qty: Column) -> Column:
    """Replace NaN with null, since Spark propagates NaN in sums and sorts it above all numbers."""
    return F.nanvl(qty, F.lit(None))


def total(qty: Column | str) -> Column:
    """Aggregate function: sum the non-null quantities, returning 0 if there are none."""
    return F.coalesce(F.sum(qty), F.lit(0.0))


def array_sum(quantities: Column) -> Column:
    """Sum the elements of an array, which must not contain nulls."""
    return F.aggregate(quantities, F.lit(0.0), lambda acc, qty: acc + qty)


def round_up(qty: Column) -> Column:
    """Return the ceiling as a double. Negative values are not clamped to zero, so -1.2 gives -1."""
    return F.when(
        F.abs(qty) < _MIN_INTEGRAL_DOUBLE, F.ceil(qty).cast("double")
    ).otherwise(qty)


def cap_estimate(estimate: Column, max_qty: Column, factor: float) -> Column:
    """Cap the estimate at ``factor`` times the largest line quantity. A null estimate stays null."""
    return F.when(estimate > max_qty * factor, max_qty * factor).otherwise(estimate)
