"""Parsing dates of unknown format is expensive, so sorting the history must not reparse them."""

from shelfcast.jobs.cleaning import clean_sales
from shelfcast.operators.free_dates import AUTO_DATE_FORMATS
from tests.support import at, plan_of, table

SCHEMA = (
    "seq long, date_text string, memo string, item string, qty string, sales_price string, "
    "amount string"
)


def test_sort_uses_materialized_timestamps_without_reparsing_dates(spark, tmp_path):
    dates = ["12 March 2024", "never", "2024-01-05", "Jan 5, 2024"]
    rows = [(seq, text, "tea", "AAA1", "1", "2", "2") for seq, text in enumerate(dates)]
    input_path = str(tmp_path / "exports")
    output_path = str(tmp_path / "history")
    table(spark, rows, SCHEMA).write.parquet(input_path)
    cleaned_df = clean_sales(spark, input_path, output_path, AUTO_DATE_FORMATS).select(
        "seq", "sold_at"
    )
    assert "date_text" not in plan_of(cleaned_df)
    assert cleaned_df.collect() == [
        (2, at("2024-01-05")),
        (3, at("2024-01-05")),
        (0, at("2024-03-12")),
    ]
