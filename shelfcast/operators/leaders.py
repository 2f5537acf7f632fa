"""Top-N rows per group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in column ``rank`` if given.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles at
    most ``n`` rows per group, for ``n`` up to spark.sql.optimizer.windowGroupLimitThreshold.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    top_rows = df.withColumn("_place", row_number).where(F.col("_place") <= n)
    return (
        top_rows.withColumnRenamed("_place", rank) if rank else top_rows.drop("_place")
    )
