"""Column helpers for building query plans."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown. Use in ``withColumn`` or ``select``.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. This is expensive for parsed records and exponential for chained projections.
    Filters on a generator's output are not pushed below it.
    """
    return F.explode(F.array(column))
