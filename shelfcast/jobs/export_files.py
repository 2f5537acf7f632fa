"""Read, clean and load exports that arrive as whole files with different schemas."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import join_fields
from shelfcast.operators import export_files
from shelfcast.operators.cleaning import KEPT
from shelfcast.operators.lookup import join_lookup
from shelfcast.schemas import EXPORT_HEADERS, KEY_HEADERS
from shelfcast.sources import storage
from shelfcast.sources.csv_files import read_export_folder, write_sales_lines
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_CLEANED_FIELDS = ["sold_at", "memo", "item", "qty", "sales_price", "amount", "pno"]
_LINES_SCHEMA = (
    "file_id bigint, record_no bigint, store string, sold_at timestamp_ntz, memo string, "
    "item string, qty double, sales_price string, amount string, pno string, "
    "extra_fields array<struct<name string, value string>>"
)
_LEDGER_SCHEMA = (
    "file_id bigint, store string, status string, repeat_of bigint, "
    "missing_columns array<string>, records bigint, loaded_lines bigint, digest string"
)


@dataclass(frozen=True)
class CleanedFiles:
    """Valid sales lines with their per-file row_no, and rejected files with their missing columns."""

    lines: DataFrame
    refused: DataFrame


def read_folder(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Read the CSV files under a folder into a single DataFrame of raw fields."""
    return export_files.read_records(read_export_folder(spark, folder, store))


def _write_combined_csv(lines: DataFrame, path: str) -> None:
    """Write one CSV output for all files, serializing extra columns as JSON in the last column."""
    extras_json = F.when(F.size("extra_fields") > 0, F.to_json("extra_fields")).alias(
        "Extra Fields"
    )
    lineage_columns = ["file_id", "file_name", "store", "record_no"]
    write_sales_lines(
        lines.select(*lineage_columns, *_CLEANED_FIELDS, extras_json), path
    )


def _write_csv_per_file(
    lines: DataFrame, names: Column, values: Column, path: str
) -> None:
    """Write one CSV per input file, sorted by sale time, from arrays of column names and values."""
    headers_df = lines.select("file_id", join_fields(names).alias("text")).distinct()
    records_df = lines.select(
        "file_id", "sold_at", "record_no", join_fields(values).alias("text")
    )
    # Header rows have null sold_at and record_no, so they sort first.
    sorted_df = (
        records_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_id")
        .sortWithinPartitions("file_id", "sold_at", "record_no")
    )
    writer = storage.create_overwrite_writer(sorted_df.select("file_id", "text"), path)
    writer.save(format="text", partitionBy="file_id")


def _write_separately(lines: DataFrame, path: str) -> None:
    """Write one CSV per input file, keeping its extra columns under their original headers."""
    names = F.lit([*EXPORT_HEADERS.values(), KEY_HEADERS["pno"]])
    extras = F.col("extra_fields")
    values = F.array(*[F.col(name).cast("string") for name in _CLEANED_FIELDS])
    names = F.concat(names, extras["name"])
    values = F.concat(values, extras["value"])
    _write_csv_per_file(lines, names, values, path)


def _report_rejected_files(rejected_df: DataFrame, output_folder: str) -> DataFrame:
    report_path = f"{output_folder}/refused"
    storage.create_overwrite_writer(rejected_df, report_path).save(format="json")
    rejected_df = rejected_df.sparkSession.read.json(report_path, rejected_df.schema)
    if count := rejected_df.count():
        log.warning(
            "Refused %d files that lack required columns; see %s", count, report_path
        )
    return rejected_df


def clean_files(
    files_df: DataFrame, output_folder: str, separately: bool = False
) -> CleanedFiles:
    """Clean a DataFrame of export files into ``history`` and report rejected files in ``refused``.

    Each file's records are written oldest first. By default all files share one CSV output to
    avoid the small files problem; set ``separately`` to write one CSV per input file.
    """
    rejected_df = _report_rejected_files(
        export_files.find_rejected_files(files_df), output_folder
    )
    cleaned_df = checkpoint(export_files.clean_records(files_df))
    write_fn = _write_separately if separately else _write_combined_csv
    write_fn(cleaned_df, f"{output_folder}/history")
    return CleanedFiles(cleaned_df, rejected_df)


def clean_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    store: str | None = None,
    separately: bool = False,
) -> CleanedFiles:
    """Clean the CSV files under a folder; see ``clean_files``."""
    storage.require_disjoint_paths(spark, [output_folder], [input_folder])
    return clean_files(
        read_export_folder(spark, input_folder, store), output_folder, separately
    )


def recover_files(files_df: DataFrame, output_folder: str) -> DataFrame:
    """Recover export files with non-standard headers and return each record's outcome.

    Each file's valid records are written to a separate CSV in ``history``, with all its columns
    plus PNo. Files still missing a required column other than Date are reported in ``refused``.
    """
    _report_rejected_files(
        export_files.find_unrecoverable_files(files_df), output_folder
    )
    records_df = materialize(export_files.recover_records(files_df))
    valid_df = records_df.where(F.col("outcome") == KEPT)
    _write_csv_per_file(
        valid_df, F.col("header"), F.col("values"), f"{output_folder}/history"
    )
    return records_df.drop("header", "values")


def recover_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Recover the CSV files with non-standard headers under a folder; see ``recover_files``."""
    storage.require_disjoint_paths(spark, [output_folder], [input_folder])
    return recover_files(read_export_folder(spark, input_folder), output_folder)


def quarantine_files(files_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with the export files' malformed records, and return it."""
    malformed_df = export_files.find_malformed_records(files_df)
    storage.create_overwrite_writer(malformed_df, path).save(format="parquet")
    return files_df.sparkSession.read.schema(malformed_df.schema).parquet(path)


def quarantine_folder(
    spark: SparkSession, input_folder: str, path: str, store: str | None = None
) -> DataFrame:
    """Quarantine malformed records from the CSV files under a folder, regardless of file size."""
    storage.require_disjoint_paths(spark, [path], [input_folder])
    return quarantine_files(read_export_folder(spark, input_folder, store), path)


def loaded_lines(spark: SparkSession, folder: str) -> StoredTable:
    """Open the history table that ``load_new_files`` appends to."""
    return StoredTable(spark, f"{folder}/history", _LINES_SCHEMA, partition_by="store")


def open_file_ledger(spark: SparkSession, folder: str) -> StoredTable:
    """Open the ledger table that tracks every file processed by ``load_new_files``."""
    return StoredTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)


def load_new_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Incrementally load files that are not yet in the ledger and return the full ledger.

    Sales lines are written before their ledger entries. If a run fails between the two writes,
    the files are in the history but not the ledger, and the next run only adds their ledger entries.
    """
    spark = files_df.sparkSession
    history = loaded_lines(spark, folder)
    ledger = open_file_ledger(spark, folder)
    ledger_df = ledger.read()
    min_new_file_id = (
        files_df.join(ledger_df, "file_id", "left_anti")
        .agg(F.min("file_id"))
        .first()[0]
    )
    if min_new_file_id is None:
        return ledger_df.drop("digest")

    # This filter lets Parquet statistics skip the file contents and sales lines of earlier runs.
    is_recent = F.col("file_id") >= min_new_file_id
    new_entries_df = materialize(
        export_files.classify_new_files(files_df.where(is_recent), ledger_df)
    )
    excluded_df = new_entries_df.where(F.col("status") != export_files.LOADED).select(
        "file_id"
    )
    processed_df = (
        ledger_df.select("file_id")
        .union(history.read().select("file_id"))
        .where(is_recent)
    )
    skipped_df = (
        excluded_df.union(processed_df).distinct().withColumn("is_skipped", F.lit(True))
    )
    # Avoid an anti-join: Spark would push it below the parsing step and shuffle entire files.
    parsed_df = export_files.clean_records(files_df.where(is_recent))
    history.append(
        join_lookup(parsed_df, skipped_df, ["file_id"], "left").where(
            "is_skipped IS NULL"
        )
    )

    loaded_df = history.read().where(is_recent)
    counts_df = loaded_df.groupBy("file_id").agg(F.count("*").alias("loaded_lines"))
    ledger.append(
        new_entries_df.join(counts_df, "file_id", "left").fillna({"loaded_lines": 0})
    )
    return ledger.read().drop("digest")
