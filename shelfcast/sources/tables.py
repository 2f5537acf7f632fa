"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import require_columns
from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.sources import storage

# Cap the micro-batch size so that an interruption during a backlog loses only one batch of work.
_BATCH_BYTES = 256 * 2**30


def get_table_path(folder: str, table_name: str) -> str:
    """Return a table's path under ``folder``. It may be a single file or a folder of files."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table, raising an error if a column of its declared schema is missing."""
    df = spark.read.parquet(get_table_path(folder, table_name))
    required_columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    require_columns(df.columns, required_columns, table_name)
    return df.select(*required_columns)


def read_export_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export_files table, repartitioning single-file input across all cores.

    The table has few but large rows, so a single Parquet file tends to be one row group and one
    task. Splitting the text costs far more than shuffling it, so the repartition pays off.
    """
    files_df = read_table(spark, folder, "export_files")
    if storage.is_file(spark, get_table_path(folder, "export_files")):
        return files_df.repartition(spark.sparkContext.defaultParallelism, "file_id")
    return files_df


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    size_limit = {"maxBytesPerTrigger": _BATCH_BYTES}
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger}
        if max_files_per_trigger
        else size_limit
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(**rate_limit)
    path = get_table_path(folder, table_name)
    if storage.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        path = get_table_path(folder, "{" + table_name + "}")
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. With no rows, the optimizer knows it is empty."""
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_literals = literals.cast(f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(typed_literals))
    return df if rows else df.limit(0)
