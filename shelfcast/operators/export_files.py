"""Parse and validate exports delivered as whole CSV files, each with its own schema.

The input table has one row per file, with its file_id, store, file_name and content. A file too
large for one row is split into *parts*, one row each. Every part repeats the header and stores its
offset within the file, in data records (records_before) and in lines (lines_before).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import product_code
from shelfcast.functions.columns import with_pushdown_barrier
from shelfcast.functions.csv_text import (
    first_record,
    records_by_line,
    split_fields,
    split_records,
)
from shelfcast.functions.dates import readable_date
from shelfcast.functions.periods import steps
from shelfcast.functions.text import (
    ascii_lower,
    blank_missing,
    is_plain_number,
    plain_number,
)
from shelfcast.operators.blocks import sum_before, with_running_totals
from shelfcast.operators.cleaning import (
    KEPT,
    nullify_missing_markers,
    outcome,
    with_product_code,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.schemas import EXPORT_HEADERS, KEY_HEADERS
from shelfcast.sources.scratch import materialize

LOADED = "loaded"

_FIELDS = list(EXPORT_HEADERS)
_REQUIRED = list(EXPORT_HEADERS.values())
_DATE_FIELD_INDEX = _FIELDS.index("date_text")
_SOURCE_COLUMNS = ["file_id", "record_no", "store", "file_name"]

# Ordered from narrowest to widest. A column takes the widest type among its values.
_COLUMN_TYPES = ["empty", "integer", "decimal", "text"]


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's header as an array of names, and absent required names as missing_columns."""
    column_names = split_fields(F.col("header"))
    return (
        files.withColumn(
            "header", with_pushdown_barrier(first_record(F.col("content")))
        )
        .withColumn("header", F.coalesce(column_names, F.array().cast("array<string>")))
        .withColumn("missing_columns", F.array_except(F.lit(_REQUIRED), "header"))
    )


def _has_split_files(files: DataFrame) -> bool:
    return "records_before" in files.columns


def _to_file_position(
    files: DataFrame, position: Column, offset_column: str = "records_before"
) -> Column:
    """Convert a position within a row's content to a position within the whole file."""
    return (
        position + F.col(offset_column) if _has_split_files(files) else position
    ).cast("long")


def _explode_records(files: DataFrame, with_headers: bool = False) -> DataFrame:
    """Return one row per record, with its array of fields and its record_no (0 for a header)."""
    records = files.select(
        "*", F.posexplode(split_records(F.col("content"))).alias("_no", "_text")
    )
    is_data = F.col("_no") > 0
    return (
        records.where(is_data | with_headers)
        .withColumn(
            "record_no",
            F.when(is_data, _to_file_position(files, F.col("_no"))).otherwise(0),
        )
        .withColumn("fields", with_pushdown_barrier(split_fields(F.col("_text"))))
        .drop("content", "_no", "_text")
    )


def _places(header: Column, names: Sequence[str]) -> Column:
    """Return the index of each name's first occurrence in the header, or -1 if it is absent."""
    return F.array(*[F.array_position(header, name).cast("int") - 1 for name in names])


def _with_field_indexes(files: DataFrame, field_indexes: Column) -> DataFrame:
    """Add the indexes of the six export fields and the indexes of all extra fields."""
    indexed_files = files.withColumn("_places", with_pushdown_barrier(field_indexes))
    return indexed_files.withColumn(
        "_extras", F.array_except(steps(F.size("header")), "_places")
    )


def _get_field(fields: Column, name: str) -> Column:
    return F.get(fields, F.col("_places")[_FIELDS.index(name)])


def _extra_fields() -> Column:
    def build_extra_field(index: Column) -> Column:
        value = blank_missing(F.get("fields", index))
        return F.struct(F.get("header", index).alias("name"), value.alias("value"))

    return F.transform("_extras", build_extra_field).alias("extra_fields")


def _validate_and_sort_records(files: DataFrame) -> Column:
    """Return a file's records with their fields and outcome, sorted by sale time, then file order.

    Each file is a single row, so its records are sorted within an array, without a shuffle.
    """

    def parse_record(fields: Column, index: Column) -> Column:
        sold_at = readable_date(_get_field(fields, "date_text")).alias("sold_at")
        record_no = _to_file_position(files, index + 1).alias("record_no")
        return F.struct(sold_at, record_no, fields.alias("fields"))

    def validate_record(record: Column) -> Column:
        has_invalid_date = record["sold_at"].isNull() & (
            F.col("_places")[_DATE_FIELD_INDEX] >= 0
        )
        return record.withField(
            "outcome", outcome(partial(_get_field, record["fields"]), has_invalid_date)
        )

    data_records = F.filter(split_records(F.col("content")), lambda _, index: index > 0)
    sorted_records = F.sort_array(
        F.transform(F.transform(data_records, split_fields), parse_record)
    )
    return F.transform(sorted_records, validate_record)


def read_records(files: DataFrame) -> DataFrame:
    """Parse all files into records. Absent columns, short records and missing markers yield nulls.

    Each field maps to the first header that matches its name exactly. ``extra_fields`` holds the
    names and values of all other columns.
    """
    indexed_files = _with_field_indexes(
        with_header(files), _places(F.col("header"), _REQUIRED)
    )
    row = F.struct(*[_get_field(F.col("fields"), name).alias(name) for name in _FIELDS])
    records = _explode_records(indexed_files).withColumn(
        "_row", with_pushdown_barrier(row)
    )
    return nullify_missing_markers(
        records.select(*_SOURCE_COLUMNS, "_row.*", _extra_fields())
    )


def _select_rejected_files(files: DataFrame) -> DataFrame:
    rejected_files = files.where(F.size("missing_columns") > 0)
    if _has_split_files(files):
        rejected_files = rejected_files.where(F.col("records_before") == 0)
    return rejected_files.select("file_id", "store", "file_name", "missing_columns")


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be cleaned, with their missing required columns."""
    return _select_rejected_files(with_header(files))


def _merge_file_parts(lines: DataFrame) -> DataFrame:
    """Sort and number the lines of split files, distributing each file across multiple tasks."""
    sort_columns = ["sold_at", "record_no"]
    running_totals = {"row_no": sum_before(F.lit(1))}
    numbered_lines = with_running_totals(
        materialize(lines), ["file_id"], sort_columns, running_totals
    )
    return numbered_lines.withColumn("row_no", F.col("row_no") + 1).orderBy(
        "file_id", "row_no"
    )


def clean_records(files: DataFrame) -> DataFrame:
    """Return the cleaned sales lines of the files that have all required columns.

    Each file's lines are sorted oldest first and numbered from 1 in row_no. A shuffle is only
    needed if the input contains split files.
    """
    valid_files = with_header(files).where(F.size("missing_columns") == 0)
    valid_records = F.filter(
        _validate_and_sort_records(files), lambda record: record["outcome"] == KEPT
    )
    text_columns = [
        _get_field(F.col("fields"), name).alias(name)
        for name in _FIELDS
        if name != "date_text"
    ]
    records = (
        _with_field_indexes(valid_files, _places(F.col("header"), _REQUIRED))
        .select("*", F.posexplode(valid_records).alias("_index", "_record"))
        .select("*", "_record.*")
        .withColumn("_row", with_pushdown_barrier(F.struct(*text_columns)))
        .select(*_SOURCE_COLUMNS, "sold_at", "_row.*", _extra_fields(), "_index")
    )
    numeric_columns = {
        "qty": plain_number(F.col("qty")),
        "row_no": (F.col("_index") + 1).cast("long"),
    }
    lines = (
        with_product_code(nullify_missing_markers(records))
        .withColumns(numeric_columns)
        .drop("_index")
    )
    return _merge_file_parts(lines) if _has_split_files(files) else lines


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return the data records whose field count differs from their header's, without a shuffle.

    Cleaning parses such records permissively, so an unquoted comma silently shifts their values.
    line_no is the physical line on which the record starts, and raw_record is its original text.
    missing_columns lists the headers with no field, and surplus_values holds the extra fields.
    """
    expected_count = F.size("header")
    actual_count = F.size("fields")
    exploded_lines = F.posexplode(records_by_line(F.col("content"))).alias(
        "_line", "_record"
    )
    return (
        with_header(files)
        .select("*", exploded_lines)
        .where(F.col("_record.number") > 0)
        .withColumn(
            "fields", with_pushdown_barrier(split_fields(F.col("_record.text")))
        )
        .where(actual_count != expected_count)
        .withColumn("record_no", _to_file_position(files, F.col("_record.number")))
        .select(
            *_SOURCE_COLUMNS,
            _to_file_position(files, F.col("_line") + 1, "lines_before").alias(
                "line_no"
            ),
            expected_count.alias("header_fields"),
            actual_count.alias("record_fields"),
            F.col("_record.text").alias("raw_record"),
            F.slice("header", actual_count + 1, expected_count).alias(
                "missing_columns"
            ),
            F.slice("fields", expected_count + 1, actual_count).alias("surplus_values"),
        )
    )


def find_irregular_files(files: DataFrame) -> DataFrame:
    """Return the files with missing or duplicate header names, matching their columns leniently.

    A column with no exact match falls back to the first header that matches when ASCII case and
    surrounding spaces are ignored. missing_columns lists the columns that remain unmatched, and is
    empty if Date is the only one.
    """
    header = F.col("header")
    is_irregular = (F.size("missing_columns") > 0) | (
        F.array_distinct(header) != header
    )
    normalized_header = F.transform(header, lambda name: ascii_lower(F.trim(name)))
    field_indexes = F.zip_with(
        _places(header, _REQUIRED),
        _places(normalized_header, [name.lower() for name in _REQUIRED]),
        lambda exact, lenient: F.when(exact >= 0, exact).otherwise(lenient),
    )
    unmatched_columns = F.filter(
        F.lit(_REQUIRED), lambda _, index: F.col("_places")[index] < 0
    )
    missing_columns = F.when(
        unmatched_columns == F.lit([_REQUIRED[_DATE_FIELD_INDEX]]), F.array()
    ).otherwise(unmatched_columns)
    indexed_files = _with_field_indexes(
        with_header(files).where(is_irregular), field_indexes
    )
    return indexed_files.withColumn("missing_columns", missing_columns)


def find_unrecoverable_files(files: DataFrame) -> DataFrame:
    """Return the files still rejected after lenient matching, with their missing columns."""
    return _select_rejected_files(find_irregular_files(files))


def recover_records(files: DataFrame) -> DataFrame:
    """Return every record of the irregular files with its outcome and, if kept, its cleaned values.

    ``header`` and ``values`` hold all of the source file's columns plus PNo, ready to be written.
    """
    fields = F.col("fields")
    field_indexes = F.col("_places")
    cleaned_columns = {
        "sold_at": F.col("sold_at"),
        "memo": blank_missing(_get_field(fields, "memo")),
        "qty": plain_number(_get_field(fields, "qty")),
        "pno": product_code(_get_field(fields, "item")),
    }

    def format_value(index: Column) -> Column:
        return (
            F.when(
                index == field_indexes[_DATE_FIELD_INDEX],
                F.col("sold_at").cast("string"),
            )
            .when(
                index == field_indexes[_FIELDS.index("qty")],
                F.col("qty").cast("string"),
            )
            .otherwise(blank_missing(F.get(fields, index)))
        )

    values = F.transform(steps(F.size("header")), format_value)
    final_outcome = F.when(F.size("missing_columns") > 0, "refused").otherwise(
        F.col("outcome")
    )
    return (
        find_irregular_files(files)
        .select("*", F.inline(_validate_and_sort_records(files)))
        .withColumn("outcome", final_outcome)
        .withColumns(
            {
                name: F.when(F.col("outcome") == KEPT, cleaned_columns[name])
                for name in cleaned_columns
            }
        )
        .select(
            *_SOURCE_COLUMNS,
            "outcome",
            *cleaned_columns,
            F.array_append("header", KEY_HEADERS["pno"]).alias("header"),
            F.array_append(values, F.col("pno")).alias("values"),
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the type of every column in every file: empty, integer, decimal or text."""
    value = F.col("value")
    index = F.col("index")
    is_data = F.col("record_no") > 0
    type_rank = (
        F.when(value.isNull(), _COLUMN_TYPES.index("empty"))
        .when(~is_plain_number(value), _COLUMN_TYPES.index("text"))
        .when(value.contains("."), _COLUMN_TYPES.index("decimal"))
        .otherwise(_COLUMN_TYPES.index("integer"))
    )
    return (
        _explode_records(with_header(files), with_headers=True)
        .select("*", F.posexplode("header").alias("index", "column_name"))
        .withColumn("value", F.when(is_data, blank_missing(F.get("fields", index))))
        .groupBy("file_id", (index + 1).alias("column_no"), "column_name")
        .agg(
            F.count_if(is_data).alias("records"),
            F.count_if(is_data & value.isNull()).alias("missing"),
            F.lit(_COLUMN_TYPES)[F.max(type_rank)].alias("inferred_type"),
        )
    )


def classify_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Assign each new file a status: ``repeat`` (a duplicate), ``refused`` or ``loaded``.

    Files are compared by a SHA-256 ``digest`` of store, name and content, so their contents are
    never shuffled. ``known_files`` holds the file_id and digest of previously seen files.
    """
    column_hashes = [F.sha2(name, 256) for name in ("store", "file_name", "content")]
    record_count = F.greatest(
        F.size(split_records(F.col("content"))) - 1, F.lit(0)
    ).cast("long")
    new_files = materialize(
        with_header(files)
        .withColumns(
            {"digest": F.sha2(F.concat(*column_hashes), 256), "records": record_count}
        )
        .select("file_id", "store", "digest", "missing_columns", "records")
    ).join(known_files, "file_id", "left_anti")
    all_digests = new_files.select("file_id", "digest").unionByName(
        known_files.select("file_id", "digest")
    )
    first_file_ids = all_digests.groupBy("digest").agg(
        F.min("file_id").alias("first_id")
    )
    is_duplicate = F.col("first_id") < F.col("file_id")
    status = (
        F.when(is_duplicate, "repeat")
        .when(F.size("missing_columns") > 0, "refused")
        .otherwise(LOADED)
    )
    return (
        join_lookup(new_files, first_file_ids, ["digest"])
        .withColumns(
            {"status": status, "repeat_of": F.when(is_duplicate, F.col("first_id"))}
        )
        .drop("first_id")
    )
