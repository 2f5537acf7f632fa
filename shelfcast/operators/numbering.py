"""Consecutive row numbering without an unpartitioned window over the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import named
from shelfcast.operators.blocks import sum_before, with_running_totals
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint

ROW_ID = "_row_id"


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, in ascending ``order_by`` order."""
    indexed = with_running_totals(
        df, [], order_by, {output_col: sum_before(F.lit(1))}, row_count
    )
    return indexed.withColumn(output_col, F.col(output_col) + start)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ids that capture the current row order for ``assign_row_numbers_by_run``.

    Materialize the result before using it.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def assign_row_numbers_by_run(
    df: DataFrame, output_col: str, run_cols: Sequence[str]
) -> DataFrame:
    """Convert materialized row ids to consecutive 1-based row numbers without shuffling the rows.

    A *run* is a sequence of rows that were contiguous in one partition when their ids were
    assigned, such as the rows of one file. ``run_cols`` identify the runs and define their order.
    """
    runs = df.groupBy(*run_cols).agg(
        F.count("*").alias("size"), F.min(ROW_ID).alias("first_id")
    )
    runs = with_running_totals(
        checkpoint(runs), [], run_cols, {"before": sum_before(F.col("size"))}
    )
    offsets = runs.select(
        *run_cols, (F.col("before") - F.col("first_id") + 1).alias("_shift")
    )
    columns = [named(column) for column in df.columns if column != ROW_ID]
    row_number = F.col(ROW_ID) + F.col("_shift")
    return join_lookup(df, offsets, run_cols).select(
        *columns, row_number.alias(output_col)
    )
