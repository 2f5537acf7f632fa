"""Tests for file readers and date format inference, using synthetic inputs."""

import gzip
import logging
from datetime import date, timedelta
from random import Random

import pytest

from shelfcast.errors import MissingColumnsError, MixedLayoutsError
from shelfcast.jobs import forecasting, ranking
from shelfcast.jobs.cleaning import clean_sales, clean_without_dates
from shelfcast.jobs.onboarding import onboard_exports
from shelfcast.operators.free_dates import AUTO_DATE_FORMATS, parse_free_form_dates
from shelfcast.operators.history import normalize_history
from shelfcast.sources.csv_files import read_exports, read_history, write_sales_lines
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.tables import read_table, get_table_path
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    at,
    list_data_files,
    get_data_folder,
    to_pandas,
    read_csv_parts,
    collect_rows,
    session_settings,
    table,
    write_tables,
)

HEADER = "Date,Memo,Item,Qty,Sales Price,Amount"
MONDAY = date(2024, 10, 28)


@pytest.fixture
def file_of(tmp_path):
    def write_file(text, name="input.csv"):
        path = tmp_path / "inbox" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_file


@pytest.mark.parametrize("ends", [["\n"] * 4, ["\r\n"] * 4, ["\r\n", "\n", "\r\n", ""]])
def test_preserves_line_breaks_in_quoted_fields(spark, file_of, ends):
    records = ["Date,PNo,Qty,Memo", ',A,1,"a\r\nb"', ',B,1,"c\nd\re"', ",C,1,plain"]
    path = file_of(
        "".join(record + line_ending for record, line_ending in zip(records, ends))
    )
    df = read_history(spark, path).select("line_id", "memo")
    assert_same_rows(df, [(1, "a\r\nb"), (2, "c\nd\re"), (3, "plain")])


@pytest.mark.parametrize(
    "text",
    [
        "Date,PNo,Memo,Qty\r\n\r\n,A,short\r\n,B,,\r\n",
        "\r\nDate,PNo,Memo,Qty\r\n,A,short\r\n,B,,",
        "Date,PNo,Memo,Qty\r,A,short\r,B,,\r",
    ],
)
def test_handles_empty_lines_short_records_and_cr_line_endings(spark, file_of, text):
    df = read_history(spark, file_of(text)).select("line_id", "pno", "memo")
    assert_same_rows(df, [(1, "A", "short"), (2, "B", None)])


@pytest.mark.parametrize("split_bytes", ["5", "1m"])
def test_reads_partitioned_files_with_mixed_line_endings_and_compression(
    spark, tmp_path, split_bytes
):
    files = [("a.csv", "\n", bytes), ("b.csv.gz", "\r\n", gzip.compress)]
    for shop_id, (name, line_ending, compress) in enumerate(files):
        (folder := tmp_path / f"shop={shop_id}").mkdir()
        (folder / name).write_bytes(
            compress(f'{HEADER}{line_ending},"a\r\nb",ABC1,3,2,6{line_ending}'.encode())
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_exports(spark, str(tmp_path)).select("shop", "memo", "amount")
        assert_same_rows(df, [(0, "a\r\nb", "6"), (1, "a\r\nb", "6")])


def test_multiline_records_preserve_text_and_order_across_input_splits(
    spark, file_of, as_if_large
):
    rng = Random(0)
    memos = ["x" + "".join(rng.choices('ab ,"\r\n\\', k=n % 40)) for n in range(400)]
    memos[200] = "long\n" * 500
    records = [
        "Date,PNo,Qty,Memo",
        *(',A,1,"' + memo.replace('"', '""') + '"' for memo in memos),
    ]
    line_endings = rng.choices(["\n", "\r\n", "\r\n\r\n"], k=len(records))
    path = file_of(
        "\ufeff"
        + "".join(
            record + line_ending for record, line_ending in zip(records, line_endings)
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_history(spark, path).select("line_id", "memo")
    assert_same_rows(df, list(enumerate(memos, 1)))


def test_uses_first_exact_header_match_and_passes_other_columns_through(
    spark, file_of, tmp_path
):
    path = file_of(f"qty,{HEADER},Amount,sold_at,\n9,1/2/2024,Tea,ABC1,3,2,6,7,x,y\n")
    clean_sales(spark, path, str(tmp_path / "history"))
    header, [record] = read_csv_parts(tmp_path / "history")
    assert ",".join(header) == f"qty.1,{HEADER},Amount.1,sold_at.1,Unnamed: 9,PNo"
    assert ",".join(record) == "9,2024-01-02 00:00:00,Tea,ABC1,3.0,2,6,7,x,y,ABC1"


def test_files_with_duplicate_column_names_require_same_layout(
    spark, file_of, tmp_path
):
    for name in ("a.csv", "b.csv"):
        file_of(f"{HEADER},Amount\n1/2/2024,Tea,ABC1,3,2,6,7\n", name)
    assert read_exports(spark, str(tmp_path / "inbox")).count() == 2
    file_of(f"Amount,{HEADER}\n7,1/2/2024,Tea,ABC1,3,2,6\n", "c.csv")
    with pytest.raises(MixedLayoutsError):
        read_exports(spark, str(tmp_path / "inbox"))


def test_quantity_parsing_accepts_only_decimal_strings(spark):
    expected = {" 2.5 ": 2.5, "-.5": -0.5, "1.0E10": 1e10, "2e-1": 0.2}
    expected |= dict.fromkeys(
        ["2d", "5f", "0x1p3", "inf", "Infinity", "NaN", "2 cs", "1,200", ""]
    )
    rows = [(None, "A", text, text) for text in expected]
    history = normalize_history(
        table(spark, rows, "Date string, PNo string, Memo string, Qty string")
    )
    assert dict(collect_rows(history.select("memo", "qty"))) == expected


def test_detects_file_format_from_content(spark, file_of, odd_folder, tmp_path):
    history = read_table(spark, odd_folder, "sales_history")
    history.write.parquet(str(tmp_path / "hist"))
    assert_same_rows(
        read_history(spark, str(tmp_path / "hist")), normalize_history(history)
    )
    assert (
        read_history(
            spark, file_of("Date,PNo,Memo,Qty\n,A,,1\n", "text.parquet")
        ).count()
        == 1
    )


def test_only_clean_without_dates_accepts_missing_date_column(spark, file_of, tmp_path):
    path = file_of(
        "Memo,Item,Qty,Sales Price,Amount\nTea,ABC1,3,2,6\nCredit,ABC1,1,1,1\n"
    )
    clean_without_dates(spark, path, str(tmp_path / "history"))
    assert read_csv_parts(tmp_path / "history")[1] == [
        ["Tea", "ABC1", "3", "2", "6", "ABC1"]
    ]
    with pytest.raises(MissingColumnsError, match="Date"):
        clean_sales(spark, path, str(tmp_path / "history"))


@pytest.fixture(scope="module")
def sales():
    rng = Random(0)
    timestamps = sorted(
        at("2024-10-27 14:30") - timedelta(hours=7 * step) for step in range(600)
    )
    products = rng.choices(range(12), k=len(timestamps))
    return [
        (
            line_id,
            "shop",
            sold_at,
            f"PRD{product}",
            f"Tea {product}",
            2.0 + product + line_id % 2,
        )
        for line_id, (sold_at, product) in enumerate(zip(timestamps, products), 1)
    ]


@pytest.fixture(scope="module")
def typed_forecast(spark, sales, tmp_path_factory):
    files = ForecastFiles.under(str(tmp_path_factory.mktemp("typed")))
    history = table(spark, sales, "sales_history")
    return forecasting.forecast_table(
        history, MONDAY, MONDAY, files, SMALL_MODEL_SETTINGS
    ).rows


@pytest.mark.parametrize("form", ["%m/%d/%Y %H:%M", "%d/%m/%y %I:%M %p"])
def test_free_form_dates_produce_same_ranking_and_forecast_as_typed_dates(
    spark, sales, typed_forecast, tmp_path, form
):
    rows = [(sold_at.strftime(form), *rest) for _, _, sold_at, *rest in sales] + [
        ("soon", "A", "", 1.0)
    ]
    raw_df = table(spark, rows, "Date string, PNo string, Memo string, Qty double")
    expected = ranking.top_products(table(spark, sales, "sales_history"))
    assert_same_rows(
        ranking.top_products(raw_df, date_formats=AUTO_DATE_FORMATS), expected
    )

    write_sales_lines(raw_df, str(tmp_path / "history"))
    job_args = (
        spark,
        str(tmp_path / "history"),
        MONDAY,
        MONDAY,
        str(tmp_path / "out"),
        SMALL_MODEL_SETTINGS,
    )
    auto_result = forecasting.forecast_demand(*job_args, AUTO_DATE_FORMATS)
    assert (auto_result.active_lines, auto_result.undated_lines) == (600, 1)
    assert_same_rows(auto_result.rows, typed_forecast)

    files_before = list_data_files(tmp_path / "out")
    strict_result = forecasting.forecast_demand(*job_args)
    assert strict_result.rows.isEmpty() and strict_result.undated_lines == 601
    assert list_data_files(tmp_path / "out") == files_before


def test_saved_models_accept_free_form_dates(spark, sales, tmp_path):
    rows = [
        (sold_at.strftime("%d/%m/%Y %H:%M"), *rest) for _, _, sold_at, *rest in sales
    ]
    raw_df = table(spark, rows, "Date string, PNo string, Memo string, Qty double")
    models_path = str(tmp_path / "models")
    forecasting.train_models(
        raw_df,
        models_path,
        settings=SMALL_MODEL_SETTINGS,
        date_formats=AUTO_DATE_FORMATS,
    )
    forecast = forecasting.forecast_from_saved_models(
        raw_df, models_path, MONDAY, MONDAY, AUTO_DATE_FORMATS
    )
    typed_df = table(spark, sales, "sales_history")
    expected = collect_rows(
        forecasting.forecast_from_saved_models(typed_df, models_path, MONDAY, MONDAY)
    )
    assert len(expected) == 12 and all(None not in row for row in expected)
    assert_same_rows(forecast, expected)


def test_onboarding_infers_date_format_per_export(
    spark, sales, typed_forecast, tmp_path, caplog
):
    date_formats = [
        "%d/%m/%Y %H:%M",
        "%m/%d/%Y %H:%M",
        "%b %d, %Y %I:%M %p",
        "%Y-%m-%dT%H:%M:%S+02:00",
    ]

    def write_exports(format_date):
        rows = []
        for seq, store, sold_at, pno, memo, qty in sales:
            exported_at = at(f"2024-{sold_at.month + 1:02d}-01")
            fields = format_date(sold_at), memo, pno, str(qty), "1", "1"
            rows.append((seq, store, exported_at, None, None, *fields))
        rows.append((0, *rows[0][1:5], "30 Feb 2024", *rows[0][6:]))
        folder = write_tables(tmp_path, regional_export_lines=rows)
        return get_table_path(folder, "regional_export_lines")

    path = write_exports(
        lambda sold_at: sold_at.strftime(date_formats[sold_at.month % 4])
    )
    out = tmp_path / "out"
    with caplog.at_level(logging.WARNING, "shelfcast"):
        overview = onboard_exports(spark, path, MONDAY, str(out), SMALL_MODEL_SETTINGS)
    assert "1 of 601" in caplog.text
    header, records = read_csv_parts(out / "history")
    assert [at(record[header.index("Date")]) for record in records] == [
        row[2] for row in sales
    ]
    forecast_columns = ["pno", "product_name", "predicted_quantity"]
    assert_same_rows(
        overview.select(*forecast_columns), typed_forecast.select(*forecast_columns)
    )
    best_sellers = ranking.top_products(table(spark, sales, "sales_history"))
    assert_same_rows(spark.read.parquet(str(out / "best_sellers")), best_sellers)
    ranked = overview.where("sales_rank IS NOT NULL").select(
        "pno", "six_month_qty", "sales_rank"
    )
    assert_same_rows(ranked, best_sellers.drop("memo"))

    files_before = list_data_files(out)
    path = write_exports(lambda sold_at: "soon")
    assert (
        onboard_exports(spark, path, MONDAY, str(out), SMALL_MODEL_SETTINGS).dtypes
        == overview.dtypes
    )
    undated_result = forecasting.clean_and_forecast(
        spark, path, MONDAY, MONDAY, str(out / "forecast")
    )
    assert undated_result.rows.isEmpty() and "No date can be read" in caplog.text
    assert list_data_files(out) == files_before


def test_most_regional_sample_dates_parse_to_shortly_before_export_time(spark):
    exports = read_table(spark, get_data_folder("sf0.1"), "regional_export_lines")
    parsed = to_pandas(parse_free_form_dates(exports))
    age_days = (parsed.exported_at - parsed.sold_at).dt.days
    # About 3% of the rows are headings or have no valid date.
    assert (
        age_days.notna().mean() >= 0.97
        and age_days.dropna().between(0, 125).mean() >= 0.99
    )
    assert parsed.sold_at.max() < at("2024-10-28")
