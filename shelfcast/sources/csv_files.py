"""Read and write export and history files. CSV or Parquet input is detected from file content."""

import re
from collections.abc import Collection, Sequence
from contextlib import suppress
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MixedLayoutsError, UnclosedQuoteError, require_columns
from shelfcast.functions.columns import with_pushdown_barrier, named
from shelfcast.functions.csv_text import (
    has_cr_line_endings,
    split_fields,
    normalize_line_endings,
)
from shelfcast.functions.text import blank_missing
from shelfcast.operators.history import normalize_history
from shelfcast.operators.numbering import ROW_ID, assign_row_numbers_by_run
from shelfcast.schemas import (
    EXPORT_HEADERS,
    SOURCE_FILE,
    invert_header_mapping,
    get_history_headers,
)
from shelfcast.session import get_conf_bytes
from shelfcast.sources import csv_records, storage
from shelfcast.sources.csv_records import LINE_END, POSITION, SPLIT
from shelfcast.sources.scratch import checkpoint, materialize

# Escape quotes by doubling them (RFC 4180). Spark's default escape characters are backslash and NUL.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Without an explicit lineSep, Spark also normalizes line breaks inside quoted fields.
QUOTED_LINE_BREAKS = {"multiLine": True, "lineSep": "\n"}

RECORDS_PER_PART = 1024
"""CSV records per row of the deliveries table, for files too large to fit in a single row."""

# Parsing a file loaded as a single value takes many times its size in memory.
_WHOLE_FILES_PER_TASK = 16
_HEADER_BEFORE_LONE_CR = re.compile(
    r'(?!BZh)\r*(?:[^\x00-\x1f"\ufffd]|"[^"]*")+\r(?!\r*\n)'
)
_LINE_HEADERS = {**EXPORT_HEADERS, **get_history_headers("pno")}


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return storage.read_first_bytes(spark, path, 4) == b"PAR1"


def _has_cr_header(spark: SparkSession, path: str) -> bool:
    """Check whether one sampled file is uncompressed and its header ends in a legacy bare CR."""
    sample = storage.read_first_bytes(spark, path, 2**16).decode("utf-8-sig", "replace")
    return bool(_HEADER_BEFORE_LONE_CR.match(sample))


def _resolve_column_names(header: Sequence[str], headers: dict[str, str]) -> list[str]:
    """Return a unique column name per field, mapping the first occurrence of each known header.

    Spark column names are case-insensitive, so ``qty`` alongside ``Qty`` counts as a duplicate
    and becomes ``qty.1``.
    """
    header_to_column = invert_header_mapping(headers)
    names = []
    used_names = {
        name.lower()
        for name in [*headers, *header_to_column, *_LINE_HEADERS, *POSITION]
    }
    for index, field in enumerate(header):
        name = header_to_column.pop(field, None)
        if name is None:
            field = field or f"Unnamed: {index}"
            candidates = (
                f"{field}.{suffix}" if suffix else field for suffix in count()
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        names.append(name)
    return names


def _number_and_validate_lines(lines: DataFrame) -> DataFrame:
    numbered = csv_records.add_line_numbers(lines)
    if location := csv_records.find_unclosed_quote(numbered):
        raise UnclosedQuoteError(
            f"the record in line {location[1]} of {location[0]} leaves a quote open"
        )
    return numbered


def _require_single_header(records: DataFrame) -> list[str]:
    """Return the header shared by all files. Raise if headers differ, to avoid misaligned columns.

    A CR-delimited file split on LF reads as one long header, so a bare CR is used as its placeholder.
    """
    header = F.when(has_cr_line_endings(F.col("value")), "\r").otherwise(F.col("value"))
    fields = split_fields(header).alias("fields")
    by_header = records.where(F.col(ROW_ID) == 0).groupBy(fields)
    layouts = by_header.agg(F.min(SOURCE_FILE).alias("file")).orderBy("file").take(2)
    if len(layouts) > 1:
        expected = ", ".join(layouts[0]["fields"])
        raise MixedLayoutsError(
            f"CSV header does not conform to {expected}: {layouts[1]['file']}"
        )
    return layouts[0]["fields"] if layouts else []


def _parse_multiline_records(
    lines: DataFrame, in_order: bool
) -> tuple[list[str], DataFrame]:
    records = csv_records.assemble_records(_number_and_validate_lines(lines))
    data_df = records.where(F.col(ROW_ID) > 0)
    return _require_single_header(records), (
        data_df.orderBy(*POSITION) if in_order else data_df
    )


def _parse_lf_records(
    text_df: DataFrame, in_order: bool
) -> tuple[list[str], DataFrame]:
    lines = csv_records.add_position_columns(text_df)
    if parsed := csv_records.try_parse_single_line_records(lines):
        header, records = parsed
        header_df = text_df.sparkSession.sql("SELECT 1").select(
            split_fields(F.lit(header))
        )
        return header_df.first()[0], records
    return _parse_multiline_records(lines.withColumn(LINE_END, F.lit("\n")), in_order)


def _read_header_and_records(
    spark: SparkSession, path: str, in_order: bool
) -> tuple[list[str], DataFrame]:
    """Read the header and records, skipping the scan for CR files unless a header suggests one."""

    def read_text(separator: str | None) -> DataFrame:
        return spark.read.text(path, lineSep=separator)

    if not _has_cr_header(spark, path):
        with suppress(MixedLayoutsError):
            header, records = _parse_lf_records(read_text("\n"), in_order)
            if not any("\r" in name for name in header):
                return header, records
    return _parse_multiline_records(csv_records.read_lines(read_text), in_order)


def _read_csv(
    spark: SparkSession,
    path: str,
    headers: dict[str, str],
    optional: Collection[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Read CSV files that share a header into named string columns, plus each row's position.

    The result does not depend on file sizes or input splits. Empty and missing fields are null,
    and extra fields are ignored. For files with different headers, see ``read_export_folder``.
    """
    header, records = _read_header_and_records(spark, path, in_order)
    require_columns(
        header, [headers[name] for name in headers if name not in optional], path
    )
    # Partition directories such as store=north add columns that override CSV fields of the same name.
    extra_columns = records.drop("value").columns
    fields = [
        F.nullif(F.get("value", index), F.lit("")).alias(name)
        for index, name in enumerate(_resolve_column_names(header, headers))
        if name.lower() not in map(str.lower, extra_columns)
    ]
    parsed_df = records.withColumn(
        "value", with_pushdown_barrier(split_fields(F.col("value")))
    )
    return parsed_df.select(*fields, *map(named, extra_columns))


def read_exports(spark: SparkSession, path: str, with_dates: bool = True) -> DataFrame:
    """Read raw export rows, raising if a required column is missing.

    If ``with_dates`` is false, CSV row order is preserved, as there are no dates to sort by later.
    """
    optional = ["pno"] if with_dates else ["pno", "date_text"]
    if not _is_parquet(spark, path):
        headers = {**EXPORT_HEADERS, "pno": _LINE_HEADERS["pno"]}
        return _read_csv(spark, path, headers, optional, in_order=not with_dates)
    exports = spark.read.parquet(path)
    required = ["seq", *(name for name in EXPORT_HEADERS if name not in optional)]
    require_columns(exports.columns, required, path)
    return exports


def read_history(
    spark: SparkSession,
    path: str,
    key: str = "pno",
    ordered: bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a sales history, raising if a required column is missing.

    CSV is parsed once into a scratch table, and missing-value markers such as ``N/A`` become null.
    If ``ordered``, each line gets a line_id in file order. Forecasts need it to break timestamp
    ties; rankings do not. For ``date_formats``, see ``parse_date_column``.
    """
    if _is_parquet(spark, path):
        return normalize_history(spark.read.parquet(path), key, date_formats)
    headers = get_history_headers(key)
    fields = [blank_missing(F.col(name)).alias(name) for name in headers]
    # A history's part files are not separate exports, so they share a single date format.
    split_keys = ["_part_file", *SPLIT[1:]]
    raw_df = (
        _read_csv(spark, path, headers)
        .select(*fields, *POSITION)
        .toDF(*headers, *split_keys, ROW_ID)
    )
    lines = normalize_history(raw_df, key, date_formats)
    if not ordered:
        return materialize(lines.select(*headers))
    return assign_row_numbers_by_run(materialize(lines), "line_id", split_keys).select(
        "line_id", *headers
    )


def _read_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each small CSV file and each part of a large one."""
    max_bytes = (
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        // _WHOLE_FILES_PER_TASK
    )

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
        )

    def read_large_files(separator: str | None) -> DataFrame:
        return (
            create_reader()
            .text(folder, lineSep=separator)
            .where(F.col("_metadata.file_size") > max_bytes)
        )

    files = create_reader().load(folder, "binaryFile")
    path = F.input_file_name().alias("path")
    is_large = F.col("length") > max_bytes
    content = normalize_line_endings(F.col("content").cast("string")).alias("content")
    small_files = files.where(~is_large).select(path, content)
    # Spark lists empty files but never scans them.
    empty_files = storage.list_input_files(files).join(
        files.select(path), "path", "left_anti"
    )
    small_files = small_files.union(empty_files.withColumn("content", F.lit("")))
    if files.where(is_large).isEmpty():
        return small_files
    lines = csv_records.read_lines(read_large_files, old_end=None).withColumn(
        SOURCE_FILE, path
    )
    parts = csv_records.split_into_file_parts(
        _number_and_validate_lines(lines), RECORDS_PER_PART
    )
    # Use a checkpoint because the Parquet reader would load thousands of these large values per batch.
    parts = checkpoint(parts.withColumnRenamed(SOURCE_FILE, "path"))
    return parts.unionByName(small_files, allowMissingColumns=True).fillna(0)


def read_export_folder(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Read the CSV files under a folder into a deliveries table, splitting large files into parts.

    ``file_id`` is a hash of the file path, so it needs no join and is stable when files are added.
    ``store`` defaults to the name of each file's parent folder.
    """

    def get_path_segment(index: int) -> Column:
        encoded = F.split_part("path", F.lit("/"), F.lit(index))
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    contents = _read_file_contents(spark, folder)
    return contents.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("file_id"),
        (F.lit(store) if store else get_path_segment(-2)).alias("store"),
        get_path_segment(-1).alias("file_name"),
        *contents.drop("path").columns,
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV, including a header, so that strings round-trip unchanged."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: named(name).cast("string") for name in timestamp_columns}
    )
    writer = storage.create_overwrite_writer(output_df, path).options(
        **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.save(format="csv", partitionBy=list(partition_by))


def sort_by_sale_time(lines: DataFrame, are_costly: bool = False) -> DataFrame:
    """Sort cleaned sales lines by sale time, breaking ties by export order.

    A global sort reads its input twice, first to sample it. The lines are therefore materialized
    first if they come from CSV or if ``are_costly`` marks them as expensive to recompute.
    """
    if ROW_ID not in lines.columns:
        return (materialize(lines) if are_costly else lines).orderBy("sold_at", "seq")
    return materialize(lines).orderBy("sold_at", *POSITION).drop(*POSITION)


def write_sales_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with sales lines as CSV with headers, keeping order across part files."""
    write_csv(lines.drop(*POSITION).withColumnsRenamed(_LINE_HEADERS), path)
