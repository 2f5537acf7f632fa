"""Queries that clean and audit raw export rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import cleaning as jobs
from shelfcast.operators import export_audit, free_dates
from shelfcast.plans.shared_sql import EXPORTS_CTE
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import read_table, get_table_path


def clean_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned exports to a date-sorted CSV history and return its lines with row_no."""
    output_dir = create_scratch_folder(spark, "history")
    return jobs.clean_sales(
        spark, get_table_path(sf_dir, "export_lines"), output_dir, numbered=True
    )


CLEAN_SALES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT *, row_number() OVER (ORDER BY sold_at, seq) AS row_no FROM cleaned
"""


def clean_without_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned exports to CSV without parsing their dates, and return the lines."""
    output_dir = create_scratch_folder(spark, "history")
    return jobs.clean_without_dates(
        spark, get_table_path(sf_dir, "export_lines"), output_dir
    )


CLEAN_WITHOUT_DATES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT seq, store, exported_at, line_id, doc_no, date_text, memo, item, qty, sales_price, amount,
       pno
FROM checked
WHERE NOT is_incomplete AND NOT is_credit
"""


def rejected_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every export row that cleaning drops, with its rejection reason."""
    exports = read_table(spark, sf_dir, "export_lines")
    rejection_columns = ["reason", "missing_fields", "is_credit", "bad_date"]
    rejected = jobs.quarantine(exports, create_scratch_folder(spark, "quarantine"))
    return rejected.select(
        "seq", "store", "date_text", "memo", "item", *rejection_columns
    )


REJECTED_EXPORT_LINES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT seq, raw.store, raw.date_text, raw.memo, raw.item, outcome AS reason,
       [name FOR name IN [CASE WHEN checked.qty IS NULL THEN 'qty' END,
                          CASE WHEN checked.sales_price IS NULL THEN 'sales_price' END,
                          CASE WHEN checked.amount IS NULL THEN 'amount' END]
        IF name IS NOT NULL] AS missing_fields,
       is_credit, sold_at IS NULL AS bad_date
FROM checked JOIN export_lines AS raw USING (seq)
WHERE outcome <> 'kept'
"""


def cleaning_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per export, the rows each rule drops and the data quality issues in retained rows."""
    return export_audit.summarize_cleaning(read_table(spark, sf_dir, "export_lines"))


CLEANING_SUMMARY_SQL = f"""
WITH {EXPORTS_CTE}
SELECT store, exported_at,
       count(*) AS input_rows,
       count(*) FILTER (outcome = 'incomplete') AS incomplete_rows,
       count(*) FILTER (outcome = 'credit') AS credit_rows,
       count(*) FILTER (outcome = 'bad_date') AS bad_date_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       count(*) FILTER (outcome = 'kept' AND pno = 'N/A') AS uncoded_rows,
       count(*) FILTER (outcome = 'kept' AND units IS NULL) AS unreadable_qty_rows,
       count(*) FILTER (outcome = 'kept' AND sold_at < exported_at - INTERVAL 8 DAY) AS late_rows,
       coalesce(sum(units) FILTER (outcome = 'kept'), 0) AS kept_qty,
       max(sold_at) FILTER (outcome = 'kept') AS last_sold_at
FROM checked
GROUP BY store, exported_at
"""


def date_form_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows each export would lose if parsed with the format of its first valid date."""
    return export_audit.audit_date_formats(read_table(spark, sf_dir, "export_lines"))


DATE_FORM_AUDIT_SQL = f"""
WITH {EXPORTS_CTE},
forms AS (
    SELECT *, CASE WHEN sold_at IS NOT NULL
                   THEN if(date_text LIKE '%/%', 'us', 'iso')
                        || if(date_text LIKE '%:%', '_time', '')
              END AS form,
           min_by(form, seq) OVER (PARTITION BY store, exported_at) AS date_form
    FROM checked
)
SELECT store, exported_at, date_form,
       count(*) FILTER (form = date_form) AS same_form_rows,
       count(*) FILTER (form <> date_form) AS other_form_rows,
       count(*) FILTER (date_text IS NULL) AS missing_rows,
       count(*) FILTER (date_text IS NOT NULL AND form IS NULL) AS unreadable_rows
FROM forms
GROUP BY store, exported_at, date_form
"""


def parse_free_form_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each export row's date by inferring its format; unparseable dates become null."""
    parsed = free_dates.parse_free_form_dates(read_table(spark, sf_dir, "export_lines"))
    return parsed.select("seq", "store", "date_text", "sold_at", "date_order")


def repeated_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines exported more than once, distinguishing exact duplicates from corrections."""
    return export_audit.find_duplicate_lines(read_table(spark, sf_dir, "export_lines"))


REPEATED_EXPORT_LINES_SQL = f"""
WITH {EXPORTS_CTE}
SELECT line_id,
       count(*) AS deliveries,
       count(DISTINCT [store, date_text, memo, item, qty, sales_price, amount]) AS versions,
       min(seq) AS first_seq,
       max(seq) AS last_seq,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       coalesce(sum(units) FILTER (outcome = 'kept' AND seq < newest_kept), 0) AS surplus_qty
FROM (
    SELECT *, max(seq) FILTER (outcome = 'kept') OVER (PARTITION BY line_id) AS newest_kept
    FROM checked
    WHERE line_id IS NOT NULL
)
GROUP BY line_id
HAVING count(*) > 1
"""


def product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each item to its product code and extraction rule, flagging partial-word matches."""
    return export_audit.summarize_item_codes(read_table(spark, sf_dir, "export_lines"))


PRODUCT_CODES_SQL = rf"""
WITH {EXPORTS_CTE}
SELECT item, pno,
       CASE WHEN exception_code IS NOT NULL THEN 'exception'
            WHEN pattern_code IS NOT NULL THEN 'pattern'
            ELSE 'none'
       END AS code_rule,
       code_rule = 'pattern' AND (
           regexp_matches(left(item, instr(item, pno) - 1), '[A-Za-z]$')
           OR regexp_matches(substr(item, instr(item, pno) + length(pno)), '^\p{{Nd}}')
       ) AS is_cut,
       count(*) AS lines
FROM checked
GROUP BY item, pno, exception_code, pattern_code
"""


def amount_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cleaned rows whose quantity is unparseable or inconsistent with price and amount."""
    return export_audit.find_amount_mismatches(
        read_table(spark, sf_dir, "export_lines")
    )


_MONEY_PATTERN = r"' *([+-]?(\d+\.?\d*|\.\d+)|-?\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?) *'"

AMOUNT_MISMATCHES_SQL = f"""
WITH {EXPORTS_CTE},
priced AS (
    SELECT seq, store, sold_at, pno, qty,
           TRY_CAST(translate(sales_price, '$,', '') AS DOUBLE) AS sales_price,
           TRY_CAST(translate(amount, '$,', '') AS DOUBLE) AS amount
    FROM cleaned
    WHERE regexp_full_match(sales_price, {_MONEY_PATTERN}) AND regexp_full_match(amount, {_MONEY_PATTERN})
)
SELECT *, if(qty IS NULL, 'unreadable_qty', 'mismatch') AS finding,
       amount / nullif(sales_price, 0) AS implied_qty
FROM priced
WHERE qty IS NULL OR abs(qty * sales_price - amount) > 0.005 * (abs(qty) + 1)
"""


def booking_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each store's distribution of delays from sale to export, in weeks."""
    return export_audit.compute_export_delays(read_table(spark, sf_dir, "export_lines"))


BOOKING_DELAYS_SQL = f"""
WITH {EXPORTS_CTE},
delays AS (
    SELECT store,
           CAST(greatest(date_diff('day', sold_at, exported_at), 0) // 7 AS INT) AS weeks_late,
           count(*) AS lines, coalesce(sum(qty), 0) AS qty
    FROM cleaned
    GROUP BY ALL
)
SELECT *, sum(lines) OVER (PARTITION BY store ORDER BY weeks_late)
          / sum(lines) OVER (PARTITION BY store) AS share_exported
FROM delays
"""
