"""End-to-end tests of the cleaning jobs, using synthetic exports that include malformed rows."""

import csv

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import LocationError, MissingColumnsError
from shelfcast.functions.dates import readable_date
from shelfcast.jobs.cleaning import clean_sales, clean_without_dates, quarantine
from shelfcast.operators.free_dates import parse_free_form_dates
from shelfcast.plans import cleaning as plans
from shelfcast.sources.csv_files import read_exports, read_history
from shelfcast.sources.tables import read_table
from tests.support import (
    at,
    list_data_files,
    get_data_folder,
    read_csv_parts,
    collect_rows,
    session_settings,
    table,
)

HEADER = ["Date", "Memo", "Item", "Qty", "Sales Price", "Amount"]
EXPORT = """Date,Memo,Item,Qty,Sales Price,Amount
10/07/2024,Rice 10 lb,Grain:RIC10LB (rice),4,12.50,50.00
9/30/2024,Ginger tea,ABC12 TIGIN,2,3.00,6.00
10/01/2024,Tea mix,TICHA TICAR,1,3.00,3.00
10/02/2024,Basmati,BASMATI10LB,80,15.00,"1,200.00"
10/03/2024,,tigin,1,3.00,3.00
10/04/2024,Loose item,,1,1.00,1.00
10/05/2024,"Pan, 5"" steel",pan5x2,-1,8.00,-8.00
10/06/2024,Short code,AB12,0,1.00,0.00
10/08/2024,Store CREDIT,RIC10LB,1,12.50,12.50
10/08/2024,Accredited organic,RIC10LB,1,12.50,12.50
10/08/2024,No qty,RIC10LB,,12.50,12.50
10/08/2024,No price,RIC10LB,1,N/A,12.50
10/08/2024,No amount,RIC10LB,1,12.50,
2/30/2024,Bad date,RIC10LB,1,12.50,12.50
2024-10-07,Same day,OIL1L,2 cs,12.50,12.50
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT)
    return str(path)


def test_history_keeps_all_columns_adds_product_code_and_sorts_by_date(
    spark, export, tmp_path
):
    clean_sales(spark, export, str(tmp_path / "history"))
    header, records = read_csv_parts(tmp_path / "history")
    assert header == [*HEADER, "PNo"]
    expected = [
        "TIGIN",
        "TICAR",
        "SMATI10LB",
        "N/A",
        "N/A",
        "pan5x",
        "N/A",
        "RIC10LB",
        "OIL1L",
    ]
    assert [record[-1] for record in records] == expected
    assert records[2][:3] == ["2024-10-02 00:00:00", "Basmati", "BASMATI10LB"]
    assert records[2][3:6] == ["80.0", "15.00", "1,200.00"]
    assert records[-1][3] == ""


def test_row_numbers_match_written_history_order(spark, odd_folder, tmp_path):
    exports_path = f"{odd_folder}/export_lines.parquet"
    history_dir = tmp_path / "history"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleaned_df = clean_sales(spark, exports_path, str(history_dir), numbered=True)
    header, records = read_csv_parts(history_dir)
    assert header == [
        "seq",
        "store",
        "exported_at",
        "line_id",
        "doc_no",
        *HEADER,
        "PNo",
    ]
    assert len(list_data_files(history_dir)) > 1
    expected = [
        (row_number, int(record[0])) for row_number, record in enumerate(records, 1)
    ]
    assert sorted(collect_rows(cleaned_df.select("row_no", "seq"))) == expected


def test_preserves_text_and_extra_columns_and_replaces_existing_product_code(
    spark, tmp_path
):
    memos = [
        " outer ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "back\\",
        '\\"',
        "#1",
        'nul\0"\0,',
        "ताज़ा",
    ]
    with open(
        tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig"
    ) as csv_file:
        writer = csv.writer(csv_file, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow(["Doc. `No`", "PNo", *HEADER])
        writer.writerows(
            ["007", "OLD1", "1/2/2024", memo, "ABC1", "1", "1", "1"] for memo in memos
        )
    for _ in range(2):
        clean_sales(spark, str(tmp_path / "export.csv"), str(tmp_path / "history"))

    header, records = read_csv_parts(tmp_path / "history")
    assert header == ["Doc. `No`", "PNo", *HEADER]
    assert [record[:4] for record in records] == [
        ["007", "ABC1", "2024-01-02 00:00:00", m] for m in memos
    ]
    history_df = read_history(spark, str(tmp_path / "history"))
    assert [row.memo for row in history_df.orderBy("line_id").collect()] == memos


def test_supports_unnamed_columns_and_custom_date_formats(spark, tmp_path):
    rows = [",".join(["", *HEADER, "Note", "Note"]), "x, 7.10.24,Tea,ABC1,1,1,1,a,b"]
    rows += ["y,10 Mar 2024 02:30,Tea,ABC1,1,1,1,c,d", "z,10/7/2024,Tea,ABC1,1,1,1,e,f"]
    export_path = tmp_path / "export.csv"
    history_dir = tmp_path / "history"
    export_path.write_text("\r\n".join(rows), encoding="utf-8-sig")
    clean_sales(
        spark,
        str(export_path),
        str(history_dir),
        date_formats=["d.M.yy", "d MMM yyyy HH:mm"],
    )
    assert [record[:2] + record[-3:] for record in read_csv_parts(history_dir)[1]] == [
        ["y", "2024-03-10 02:30:00", "c", "d", "ABC1"],
        ["x", "2024-10-07 00:00:00", "a", "b", "ABC1"],
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(EXPORT)
    (input_dir / "second.csv").write_text(EXPORT.replace("Memo,Item", "Item,Memo"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        clean_sales(spark, str(input_dir), str(tmp_path / "history"))


def test_preserves_row_order_across_input_splits(spark, tmp_path):
    lines = [f"2024-01-01,ABC1,{number},1" for number in range(1, 3001)]
    (tmp_path / "history.csv").write_text("\n".join(["Date,PNo,Memo,Qty", *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        history_df = read_history(spark, str(tmp_path / "history.csv"))
    assert sorted(collect_rows(history_df.select("line_id", "memo"))) == [
        (n, str(n)) for n in range(1, 3001)
    ]


@pytest.mark.parametrize(
    "memo", ['"5"" pan"', '"two\nlines"', '5" pan', '"two\nlines" 5" pan']
)
def test_large_file_is_split_regardless_of_quoting(spark, tmp_path, memo):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([",".join(HEADER), *[f"1/2/2024,{memo},ABC1,1,1,1"] * 1000])
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_split_settings):
        df = read_exports(spark, str(export_path))
        partition_sizes = [
            count
            for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 700


def test_clean_without_dates_preserves_raw_text_and_row_order(spark, export, tmp_path):
    clean_without_dates(spark, export, str(tmp_path / "history"))
    header, records = read_csv_parts(tmp_path / "history")
    assert header == [*HEADER, "PNo"]
    assert [record[0] for record in (records[0], records[-2])] == [
        "10/07/2024",
        "2/30/2024",
    ]
    assert (len(records), records[-1][3]) == (10, "2 cs")


def test_error_lists_missing_and_misspelled_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Date,Memo,Item,qty,Amount\n")
    with pytest.raises(MissingColumnsError, match="Qty, Sales Price"):
        clean_sales(spark, str(tmp_path / "export.csv"), str(tmp_path / "history"))
    assert not (tmp_path / "history").exists()


def test_rejects_output_path_containing_input(spark, export, tmp_path):
    with pytest.raises(LocationError):
        clean_sales(spark, export, str(tmp_path))
    assert (tmp_path / "export.csv").exists()


@pytest.mark.parametrize("output", ["documents", "documents/notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, export, tmp_path, output):
    notes_path = tmp_path / "documents/notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(LocationError, match="other files"):
        clean_sales(spark, export, str(tmp_path / output))
    assert notes_path.read_text() == "keep me"


def test_quarantine_preserves_all_raw_fields(spark, odd_folder, tmp_path):
    exports_df = read_table(spark, odd_folder, "export_lines")
    quarantine(exports_df, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {row.reason for row in quarantined_df.collect()} == {
        "incomplete",
        "credit",
        "bad_date",
    }
    assert quarantined_df.select(*exports_df.columns).exceptAll(exports_df).isEmpty()


def parse_dates_by_store(spark, texts_by_store):
    rows = [
        (store, at("2024-04-08"), text)
        for store, texts in texts_by_store.items()
        for text in texts
    ]
    exports_df = table(
        spark, rows, "store string, exported_at timestamp_ntz, date_text string"
    )
    return {
        (row.store, row.date_text): row.sold_at
        for row in parse_free_form_dates(exports_df).collect()
    }


def test_parses_free_form_dates(spark):
    expected = {
        "3/5/2024": "2024-03-05",
        "25/10/2023": "2023-10-25",
        "25.10.23": "2023-10-25",
        "7/5/24": "2024-07-05",
        "1/2/68": "1968-01-02",
        "7/4/99": "1999-07-04",
        "2023/11/08": "2023-11-08",
        "20231108": "2023-11-08",
        " 12 Mar 2024 ": "2024-03-12",
        "12-SEPT-23": "2023-09-12",
        "Tuesday, March 12th, 2024": "2024-03-12",
        "1st of August 2023": "2023-08-01",
        "Mar. 12, 2024 12:05 am": "2024-03-12 00:05",
        "3/12/2024 3:07:09 PM": "2024-03-12 15:07:09",
        "2024-03-10T02:30:00.25": "2024-03-10 02:30:00.250",
        "2023-10-27T14:30:00Z": "2023-10-27 14:30",
        "2023-10-27 14:30:00.123456789-05:00": "2023-10-27 14:30:00.123456",
        "3.2.23 9:05:00": "2023-02-03 09:05",
    }
    invalid_dates = [
        None,
        "",
        "pending",
        "45321",
        "3/5/2024 approx",
        "2/30/2024",
        "13/13/2024",
        "0/0/0000",
    ]
    invalid_dates += [
        "2024-13-02",
        "12 Marsh 2024",
        "1/2/3",
        "1/2/2024 25:00",
        "1/2/2024 13:00 pm",
    ]
    expected |= dict.fromkeys(invalid_dates)
    parsed = parse_dates_by_store(spark, {"shop": expected})
    assert parsed == {
        ("shop", text): at(timestamp) for text, timestamp in expected.items()
    }


def test_infers_day_month_order_per_export(spark):
    parsed = parse_dates_by_store(
        spark,
        {
            "london": ["3/4/2024", "5/4/2024", "6/4/24"],
            "lone": ["7/4/24", "7/5/2024"],
            "boston": ["3/4/2024", "4/5/2024", "28/3/2024"],
        },
    )
    assert parsed["london", "3/4/2024"] == at("2024-04-03")
    assert parsed["boston", "3/4/2024"] == at("2024-03-04")
    assert parsed["lone", "7/4/24"] == at("2024-04-07")
    assert parsed["lone", "7/5/2024"] == at("2024-07-05")


def test_free_form_parser_matches_strict_parser_and_parses_more_dates(spark):
    parsed_df = plans.parse_free_form_dates(spark, get_data_folder("sf0.01"))
    strict_date = readable_date(F.col("date_text"))
    free_form_date = F.col("sold_at")
    assert parsed_df.where(
        strict_date.isNotNull() & ~strict_date.eqNullSafe(free_form_date)
    ).isEmpty()
    assert not parsed_df.where(
        strict_date.isNull() & free_form_date.isNotNull()
    ).isEmpty()
