"""Queries for individual cleaning rules, for debugging dropped rows and product code extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import codes
from shelfcast.functions.dates import readable_date
from shelfcast.jobs.cleaning import clean_sales
from shelfcast.operators import cleaning
from shelfcast.operators.history import normalize_history
from shelfcast.plans.shared_sql import EXPORTS_CTE
from shelfcast.sources.csv_files import read_history
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_table, get_table_path


def _read_export_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.nullify_missing_markers(read_table(spark, sf_dir, "export_lines"))


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop export rows that are missing a quantity, price or amount."""
    return cleaning.drop_incomplete(_read_export_fields(spark, sf_dir))


DROP_INCOMPLETE_SQL = f"""
WITH {EXPORTS_CTE} SELECT fields.* FROM fields JOIN checked USING (seq) WHERE NOT is_incomplete
"""


def drop_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop export rows that are credit notes."""
    return cleaning.drop_credits(_read_export_fields(spark, sf_dir))


DROP_CREDITS_SQL = f"""
WITH {EXPORTS_CTE} SELECT fields.* FROM fields JOIN checked USING (seq) WHERE NOT is_credit
"""


def parse_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export row's date string and parsed timestamp (null if unparseable)."""
    sold_at = readable_date(F.col("date_text")).alias("sold_at")
    return _read_export_fields(spark, sf_dir).select("seq", "date_text", sold_at)


PARSE_DATE_SQL = f"WITH {EXPORTS_CTE} SELECT seq, date_text, sold_at FROM checked"


def drop_bad_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop export rows whose date is missing or unparseable."""
    return cleaning.drop_bad_dates(_read_export_fields(spark, sf_dir))


DROP_BAD_DATES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT seq, store, exported_at, line_id, doc_no, sold_at, memo, item, qty, sales_price, amount
FROM checked
WHERE sold_at IS NOT NULL
"""


def exception_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export row's item and the exception code (no digits) it contains, if any."""
    code = codes.exception_code(F.col("item")).alias("exception_code")
    return _read_export_fields(spark, sf_dir).select("seq", "item", code)


EXCEPTION_CODE_SQL = f"WITH {EXPORTS_CTE} SELECT seq, item, exception_code FROM checked"


def pattern_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export row's item and its first match of the product code regex, if any."""
    code = codes.pattern_code(F.col("item")).alias("pattern_code")
    return _read_export_fields(spark, sf_dir).select("seq", "item", code)


PATTERN_CODE_SQL = f"WITH {EXPORTS_CTE} SELECT seq, item, pattern_code FROM checked"


def product_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the product code to every export row, including rows that cleaning would drop."""
    return cleaning.with_product_code(_read_export_fields(spark, sf_dir))


PRODUCT_CODE_SQL = (
    f"WITH {EXPORTS_CTE} SELECT fields.*, pno FROM fields JOIN checked USING (seq)"
)


def frame_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean exports without parsing dates, then cast them to the history schema.

    Rows with invalid dates are retained with a null sold_at.
    """
    lines = cleaning.clean_without_dates(read_table(spark, sf_dir, "export_lines"))
    history = normalize_history(lines.withColumnRenamed("date_text", "sold_at"))
    return history.select("seq", "sold_at", "pno", "memo", "qty")


FRAME_SOURCE_SQL = f"""
WITH {EXPORTS_CTE}
SELECT seq, coalesce(sold_at, try_strptime(date_text, '%Y-%m-%dT%H:%M:%S')) AS sold_at,
       nullif(pno, 'N/A') AS pno, memo,
       CASE WHEN regexp_full_match(qty, ' *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *')
            THEN try_cast(qty AS DOUBLE)
       END AS qty
FROM checked
WHERE NOT is_incomplete AND NOT is_credit
"""


def history_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned history to CSV and read it back as forecast input.

    line_id is the row's position across the CSV files.
    """
    output_dir = create_scratch_folder(spark, "history")
    clean_sales(spark, get_table_path(sf_dir, "export_lines"), output_dir)
    return read_history(spark, output_dir)


HISTORY_CSV_SINK_SQL = f"""
WITH {EXPORTS_CTE}
SELECT row_number() OVER (ORDER BY sold_at, seq) AS line_id, sold_at, nullif(pno, 'N/A') AS pno,
       memo, qty
FROM cleaned
"""
