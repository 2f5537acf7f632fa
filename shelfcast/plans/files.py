"""Queries that ingest raw CSV export files."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import export_files as jobs
from shelfcast.operators import export_files
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_export_files_table


def read_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read files with differing schemas into one raw table, with missing-value markers as null."""
    records = export_files.read_records(read_export_files_table(spark, sf_dir))
    return records.drop("file_name", "extra_fields")


def clean_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean every file into a date-sorted CSV history and return the lines with row_no."""
    files = read_export_files_table(spark, sf_dir)
    lines = jobs.clean_files(files, create_scratch_folder(spark, "cleaned")).lines
    return lines.drop("file_name", "extra_fields")


def infer_export_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema to detect quantities or amounts that would be read as strings."""
    return export_files.infer_schemas(read_export_files_table(spark, sf_dir))


def recover_irregular_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover sales from files with duplicate or misspelled column names, or no Date column."""
    files = read_export_files_table(spark, sf_dir)
    return jobs.recover_files(files, create_scratch_folder(spark, "recovered")).drop(
        "file_name"
    )


def quarantine_malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine records with the wrong field count, along with their source file positions."""
    files = read_export_files_table(spark, sf_dir)
    return jobs.quarantine_files(files, create_scratch_folder(spark, "malformed")).drop(
        "file_name"
    )


def load_new_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each file into the stored history exactly once and return the ingestion ledger."""
    files = read_export_files_table(spark, sf_dir)
    return jobs.load_new_files(files, create_scratch_folder(spark, "loaded"))
