"""Compare all CSV readers with a character-by-character reference parser at several split sizes.

The files are synthetic and deliberately contain stray quotes, bare CRs and malformed records.
"""

import csv
import gzip
import io
import re
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingColumnsError, MixedLayoutsError, UnclosedQuoteError
from shelfcast.functions.csv_text import records_by_line, split_fields, split_records
from shelfcast.jobs import export_files as jobs
from shelfcast.jobs.cleaning import clean_sales, clean_without_dates
from shelfcast.plans import files as plans
from shelfcast.sources import csv_files, csv_records
from shelfcast.sources.csv_files import read_exports, read_history
from tests.support import (
    assert_same_rows,
    assert_scalable_plans,
    get_data_folder,
    read_csv_parts,
    collect_rows,
    run_sql,
    session_settings,
    shuffled_columns,
    table,
)

HEADER = "Date,Memo,Item,Qty,Sales Price,Amount"
FIELDS = ["date_text", "memo", "item", "qty", "sales_price", "amount"]
SPLITS = [1, 4, 20]


class Record(NamedTuple):
    line: int
    text: str
    fields: list[str]


def parse_reference_csv(content):
    content = re.sub(r"\r?\n?\Z", "", content.removeprefix("\ufeff"), count=1)
    records = []
    fields = [""]
    start = 0
    pos = 0
    is_quoted = False
    while pos <= len(content):
        lookahead = content[pos : pos + 2]
        if not lookahead or not is_quoted and lookahead.startswith(("\n", "\r\n")):
            if pos > start:
                records.append(
                    Record(
                        content.count("\n", 0, start) + 1, content[start:pos], fields
                    )
                )
            pos += lookahead == "\r\n"
            fields, start = [""], pos + 1
        elif is_quoted and lookahead == '""':
            fields[-1] += '"'
            pos += 1
        elif lookahead[0] == '"' and (
            is_quoted or pos == start or content[pos - 1] == ","
        ):
            is_quoted = not is_quoted
        elif lookahead[0] == "," and not is_quoted:
            fields.append("")
        else:
            fields[-1] += lookahead[0]
        pos += 1
    return records


def noise(rng, length):
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\r",
        "\n",
        "\r\n",
        "\\",
        "\ufeff",
        "\0",
    ]
    return "".join(rng.choices(tokens, k=length))


def pad_record(record, width):
    return tuple(field or None for field in [*record.fields, *[""] * width][:width])


def malformed(content):
    header, *records = parse_reference_csv(content) or [Record(0, "", [])]
    columns = header.fields
    return [
        (
            record_no,
            line,
            len(columns),
            len(fields),
            text,
            columns[len(fields) :],
            fields[len(columns) :],
        )
        for record_no, (line, text, fields) in enumerate(records, 1)
        if len(fields) != len(columns)
    ]


def use_input_splits(spark, path, splits):
    split_bytes = path.stat().st_size // splits + 1 if splits > 1 else 2**27
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def test_reference_parser_matches_python_csv_without_bare_cr():
    rng = Random(0)
    for _ in range(3000):
        content = "x" + re.sub(r"\r(?!\n)", "", noise(rng, 30)) + "x"
        expected = list(filter(None, csv.reader(io.StringIO(content, newline=""))))
        assert [record.fields for record in parse_reference_csv(content)] == expected


def test_csv_column_functions_match_reference_parser(spark):
    rng = Random(1)
    contents = [noise(rng, length % 25) for length in range(5000)]
    content = F.col("content")
    parsed_df = table(spark, zip(contents), "content string").select(
        content,
        F.transform(split_records(content), split_fields),
        records_by_line(content),
    )
    for text, fields, lines in parsed_df.collect():
        starts = [
            (line, record["text"]) for line, record in enumerate(lines, 1) if record
        ]
        assert [
            (*start, row) for start, row in zip(starts, fields, strict=True)
        ] == parse_reference_csv(text)


@pytest.mark.parametrize("splits", SPLITS)
def test_export_rows_are_independent_of_split_size(spark, tmp_path, splits, must_scale):
    rng, expected = Random(2), []
    for file_no, prefix in enumerate(["", "\ufeff", "\r\n\n"] * 2):
        content = prefix + HEADER + rng.choice(["\n", "\r\n"]) + noise(rng, 1500)
        path = write_file(tmp_path / f"{file_no}.csv", content)
        expected += [
            pad_record(record, len(FIELDS))
            for record in parse_reference_csv(content)[1:]
        ]
    with use_input_splits(spark, path, splits):
        exports_df = read_exports(spark, str(tmp_path))
        assert (
            collect_rows(exports_df.orderBy(*csv_records.POSITION).select(*FIELDS))
            == expected
        )
    assert_scalable_plans(exports_df)


@pytest.mark.parametrize("splits", SPLITS)
@pytest.mark.parametrize("spanning", ["", ',X,1,"two\r\n\r\nlines\r"\r\n'])
def test_history_lines_and_ids_are_independent_of_split_size(
    spark, tmp_path, splits, spanning
):
    records = f',A,1,a\rb\n,B,1,"ends\r"\n   \n\r\n,C,1,12" pan\r\n,D,1,"ends\r"\r\n{spanning}'
    content = "Date,PNo,Qty,Memo\n" + records * 30
    path = write_file(tmp_path / "history.csv", content)
    with use_input_splits(spark, path, splits):
        history_df = read_history(spark, str(path)).select("line_id", "pno", "memo")
    expected = [
        (n, *pad_record(record, 4)[1::2])
        for n, record in enumerate(parse_reference_csv(content)[1:], 1)
    ]
    assert [memo for *_, memo in expected[:5]] == [
        "a\rb",
        "ends\r",
        None,
        '12" pan',
        "ends\r",
    ]
    assert_same_rows(history_df, expected)


@pytest.mark.parametrize("splits", SPLITS)
def test_cleaning_keeps_sales_with_bare_cr_at_any_split_size(spark, tmp_path, splits):
    path = write_file(
        tmp_path / "in.csv", f"{HEADER}\n" + '1/2/2024,Tea,ABC1 a\rb,3,2,"6\r"\n' * 50
    )
    with use_input_splits(spark, path, splits):
        clean_sales(spark, str(path), str(tmp_path / "out"))
    expected_row = [
        "2024-01-02 00:00:00",
        "Tea",
        "ABC1 a\rb",
        "3.0",
        "2",
        "6\r",
        "ABC1",
    ]
    assert read_csv_parts(tmp_path / "out")[1] == [expected_row] * 50


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("old_file", ["a.csv", "b.csv"])
def test_reads_cr_delimited_file_with_other_files_in_any_order(
    spark, tmp_path, end, old_file
):
    lines = [HEADER, '"1/2/2024",Tea,ABC1,3,2,6', "1/3/2024,Tea,ABC1,3,2,7", ""]
    for name in ("a.csv", "b.csv"):
        write_file(tmp_path / name, ("\r" if name == old_file else end).join(lines))
    sales_df = read_exports(spark, str(tmp_path)).select("date_text", "amount")
    assert_same_rows(sales_df, [("1/2/2024", "6"), ("1/3/2024", "7")] * 2)


def test_rejects_cr_delimited_file_with_different_layout(spark, tmp_path):
    write_file(tmp_path / "a.csv", f"{HEADER}\n,Tea\n")
    write_file(tmp_path / "b.csv", f"Note,{HEADER}\r,,Rice\r")
    with pytest.raises(MixedLayoutsError, match="b.csv"):
        read_exports(spark, str(tmp_path))


@pytest.mark.parametrize("splits", SPLITS)
def test_history_combines_files_with_different_line_endings_at_any_split_size(
    spark, tmp_path, splits, must_scale
):
    memos = ["plain", "a\rb", "c\nd", "e,\r\nf", 'ends"\r'] * 10
    escaped_memos = (memo.replace('"', '""') for memo in memos)
    lines = [
        'Date,"two,\r\nlines",PNo,Qty,Memo',
        *(f',,A,1,"{memo}"' for memo in escaped_memos),
    ]
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress("\r".join(lines).encode()))
    for name, line_sep in [("a.csv", "\n"), ("b 1%é.csv", "\r"), ("c.csv", "\r\n")]:
        path = write_file(tmp_path / name, line_sep.join(lines))
    with use_input_splits(spark, path, splits):
        history_df = read_history(spark, str(tmp_path))
    assert_same_rows(
        history_df.select("line_id", "memo"), list(enumerate(memos * 4, 1))
    )


def test_cr_delimited_file_split_on_lf_is_not_collected(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", f"{HEADER}\r" + ",Tea\r" * 100)
    text_df = spark.read.text(str(path), lineSep="\n")
    assert csv_files._parse_lf_records(text_df, in_order=False)[0] == ["\r"]


def test_compressed_cr_delimited_file_is_not_parsed_as_single_header(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER},Note\r,Tea\r,Rice\r".encode())
    )
    assert_same_rows(
        read_exports(spark, str(tmp_path)).select("memo"), [("Tea",), ("Rice",)]
    )


@pytest.mark.parametrize("splits", [1, 20])
def test_quarantine_folder_loses_no_records_from_cr_delimited_file(
    spark, tmp_path, splits, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 7)
    body = "x" + noise(Random(5), 900)
    inbox = tmp_path / "inbox"
    write_file(inbox / "north/new.csv", f"{HEADER},Note\n{body}")
    path = write_file(inbox / "north/old 1%.csv", f"\ufeff{HEADER},Note\r{body}")
    with use_input_splits(spark, path, splits):
        quarantined_df = jobs.quarantine_folder(
            spark, str(inbox), str(tmp_path / "out")
        )
    bodies = {"new.csv": body, path.name: re.sub(r"\r\n?", "\n", body)}
    assert_same_rows(
        quarantined_df.select("file_name", "record_no", "line_no", "raw_record"),
        [
            (name, record_no, line, text)
            for name in bodies
            for record_no, line, _, _, text, *_ in malformed(
                f"{HEADER},Note\n{bodies[name]}"
            )
        ],
    )


def test_single_line_records_are_not_shuffled_or_materialized(
    spark, tmp_path, stored_frames
):
    path = write_file(
        tmp_path / "in.csv", f"{HEADER}\r\n" + '1/2/2024,12" pan,"A,B",3,2,6\r\n' * 50
    )
    with use_input_splits(spark, path, 4):
        exports_df = read_exports(spark, str(path))
        assert not stored_frames and not shuffled_columns(exports_df)
        assert (
            collect_rows(exports_df.select("memo", "item")) == [('12" pan', "A,B")] * 50
        )


def test_repeated_header_is_read_as_data_and_header_quoting_is_ignored(spark, tmp_path):
    write_file(tmp_path / "a.csv", f"{HEADER}\n{HEADER}\n,Tea\n")
    write_file(tmp_path / "b.csv", HEADER.replace("Memo", '"Memo"') + "\n,Rice\n")
    for path, memos in [
        (tmp_path / "a.csv", ["Memo", "Tea"]),
        (tmp_path, ["Memo", "Rice", "Tea"]),
    ]:
        assert_same_rows(
            read_exports(spark, str(path)).select("memo"), list(zip(memos))
        )


def test_clean_without_dates_preserves_multiline_record_order(spark, tmp_path):
    memos = [f"{number}\n" if number % 3 else str(number) for number in range(200)]
    content = "".join(f',"{memo}",ABC1,1,1,1\n' for memo in memos)
    path = write_file(tmp_path / "in.csv", f"{HEADER}\n{content}")
    with use_input_splits(spark, path, 20):
        clean_without_dates(spark, str(path), str(tmp_path / "out"))
    assert [record[1] for record in read_csv_parts(tmp_path / "out")[1]] == memos


def test_rejects_empty_file_and_unclosed_quote(spark, tmp_path, monkeypatch):
    with pytest.raises(MissingColumnsError):
        read_exports(spark, str(write_file(tmp_path / "empty.csv", "\n")))
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 20)
    path = write_file(tmp_path / "in.csv", f'{HEADER}\n,Tea\n,"Rice\n' + ",Oil\n" * 30)
    with pytest.raises(UnclosedQuoteError, match="line 3 of .*in.csv"):
        read_exports(spark, str(path))


@pytest.mark.parametrize("splits", [1, 20])
def test_folder_records_and_quarantine_are_independent_of_split_size(
    spark, tmp_path, splits, monkeypatch, must_scale
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 7)
    rng, inbox = Random(3), tmp_path / "inbox"
    contents = {
        "empty.csv": "",
        "blank.csv": "\r\n" * 100,
        "noise.csv": noise(rng, 900),
    }
    contents |= {
        f"a {n}%.csv": f'\n"two\nlines",Memo,x\n{noise(rng, 900)}' for n in range(3)
    }
    for name, content in contents.items():
        path = write_file(inbox / "north" / name, content)
    file_ids = dict(
        collect_rows(
            csv_files.read_export_folder(spark, str(inbox))["file_name", "file_id"]
        )
    )
    with use_input_splits(spark, path, splits):
        quarantined_df = jobs.quarantine_folder(
            spark, str(inbox), str(tmp_path / "out")
        )
        records = collect_rows(
            jobs.read_folder(spark, str(inbox))["file_name", "record_no", "memo"]
        )
    assert_same_rows(
        quarantined_df,
        [
            (file_ids[name], record_no, "north", name, *rest)
            for name, content in contents.items()
            for record_no, *rest in malformed(content)
        ],
    )
    assert sorted(records) == sorted(
        (name, record_no, pad_record(record, 2)[1] if name.startswith("a") else None)
        for name, content in contents.items()
        for record_no, record in enumerate(parse_reference_csv(content)[1:], 1)
    )


def test_cleaning_split_file_matches_unsplit_file(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 16)
    rng, results = Random(4), []
    sales = "".join(
        f'1/{rng.randint(1, 35)}/2024,"{n}\n",ABC1,1,1,1\n' for n in range(200)
    )
    write_file(tmp_path / "inbox/north/refused.csv", f"Day,Memo\n{sales}")
    path = write_file(tmp_path / "inbox/north/sales.csv", f"{HEADER}\n{sales}")
    for splits in (1, 4):
        with use_input_splits(spark, path, splits):
            cleaned = jobs.clean_folder(
                spark, str(tmp_path / "inbox"), str(tmp_path / "out")
            )
        lines = sorted(collect_rows(cleaned.lines))
        rejected = collect_rows(cleaned.refused)
        results.append((lines, rejected, read_csv_parts(tmp_path / "out/history")))
    assert results[0] == results[1] and len(lines) > 150 and len(rejected) == 1


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_quarantines_malformed_records_from_export_files(
    spark, odd_folder, tables, stored_frames
):
    folder = odd_folder if tables == "odd" else get_data_folder(tables)
    files = collect_rows(
        run_sql("SELECT file_id, store, content FROM export_files", folder)
    )
    expected = [
        (file_id, record_no, store, *rest)
        for file_id, store, content in files
        for record_no, *rest in malformed(content)
    ]
    assert expected
    assert_same_rows(plans.quarantine_malformed_records(spark, folder), expected)
    assert_scalable_plans(*stored_frames)


def test_input_split_is_sorted_in_bounded_chunks(
    spark, tmp_path, monkeypatch, stored_frames
):
    memos = ["tea" + "\nmore" * (number % 7) for number in range(30)]
    records = [f'1/9/2024,"{memo}",ABC1,1,1,1' for memo in memos]
    (tmp_path / "sales.csv").write_text("\n".join([HEADER, *records]))
    monkeypatch.setattr(csv_records, "_STRETCH_BITS", 2)
    exports_df = read_exports(spark, str(tmp_path)).orderBy(*csv_records.POSITION)
    assert collect_rows(exports_df.select("memo")) == [(memo,) for memo in memos]
    assert stored_frames[0].agg(F.max("_line")).first()[0] == 4
