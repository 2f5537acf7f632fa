"""Clean exports that share a schema and write them as a CSV sales history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning
from shelfcast.operators.free_dates import AUTO_DATE_FORMATS
from shelfcast.operators.numbering import assign_row_numbers_by_run, with_row_ids
from shelfcast.sources import storage
from shelfcast.sources.csv_files import (
    sort_by_sale_time,
    read_exports,
    write_sales_lines,
)
from shelfcast.sources.scratch import checkpoint


def clean_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    date_formats: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Clean exports, overwrite the CSV history and return the cleaned rows.

    The output has every input column plus PNo and is sorted by sale time, oldest first.

    Args:
        spark: The Spark session.
        input_path: Path to CSV files that share a schema, or to Parquet data.
        output_path: Output directory for the history.
        date_formats: Formats for exports with non-standard dates; see ``parse_date_column``.
        numbered: Whether to add each returned row's position in the history as row_no. The sorted
            rows are then checkpointed so the output files and row numbers come from the same sort.
    """
    storage.require_disjoint_paths(spark, [output_path], [input_path])
    cleaned_df = cleaning.clean(read_exports(spark, input_path), date_formats)
    sorted_df = sort_by_sale_time(
        cleaned_df, are_costly=tuple(date_formats) == AUTO_DATE_FORMATS
    )
    if not numbered:
        write_sales_lines(sorted_df, output_path)
        return sorted_df
    checkpointed_df = checkpoint(
        with_row_ids(sorted_df).withColumn("_part", F.spark_partition_id())
    )
    write_sales_lines(checkpointed_df.drop("_part"), output_path)
    return assign_row_numbers_by_run(checkpointed_df, "row_no", ["_part"]).drop("_part")


def clean_without_dates(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Like ``clean_sales``, but dates are optional and not parsed, and row order is preserved."""
    storage.require_disjoint_paths(spark, [output_path], [input_path])
    cleaned_df = cleaning.clean_without_dates(
        read_exports(spark, input_path, with_dates=False)
    )
    write_sales_lines(cleaned_df, output_path)
    return cleaned_df


def quarantine(exports: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with the rejected rows and their rejection reasons, and return it."""
    rejected_df = cleaning.get_rejected_rows(exports)
    storage.create_overwrite_writer(rejected_df, path).save(format="parquet")
    return exports.sparkSession.read.schema(rejected_df.schema).parquet(path)
