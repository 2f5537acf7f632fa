"""Test processing of whole export files, using Python's CSV reader as the reference."""

import csv
import io
import json
import re
from pathlib import Path

import pytest

from shelfcast.functions.text import MISSING_MARKERS
from shelfcast.jobs import export_files as jobs
from shelfcast.plans import files as plans
from shelfcast.plans.shared_sql import EXPORTS_CTE
from shelfcast.schemas import EXPORT_HEADERS
from shelfcast.sources.csv_files import read_export_folder
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    get_data_folder,
    read_csv_parts,
    read_json_parts,
    collect_rows,
    run_sql,
    shuffled_columns,
    write_tables,
)

REQUIRED_HEADERS = list(EXPORT_HEADERS.values())


class ExportFile:
    def __init__(self, file_id, store, file_name, content):
        self.file_id = file_id
        self.store = store
        self.identity = (store, file_name, content)
        records = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
        self.header = next(records, [])
        self.records = list(records)
        self.missing = [name for name in REQUIRED_HEADERS if name not in self.header]

    def column(self, index):
        values = [
            record[index] if index < len(record) else None for record in self.records
        ]
        return [None if value in MISSING_MARKERS else value for value in values]

    def rows(self):
        nulls = [None] * len(self.records)
        columns = [
            nulls if name in self.missing else self.column(self.header.index(name))
            for name in REQUIRED_HEADERS
        ]
        return [
            (self.file_id, record_no, self.store, *row)
            for record_no, row in enumerate(zip(*columns), 1)
        ]


def deliveries(folder):
    sql = "SELECT file_id, store, file_name, content FROM export_files ORDER BY file_id"
    return [ExportFile(*row) for row in collect_rows(run_sql(sql, folder))]


def clean_with_sql(folder, tmp_dir):
    """Clean the accepted files' records as export lines, using record_no as seq."""
    rows = [
        row for file in deliveries(folder) if not file.missing for row in file.rows()
    ]
    lines = [
        (record_no, store, None, file_id, None, *fields)
        for file_id, record_no, store, *fields in rows
    ]
    sql = f"""
        WITH {EXPORTS_CTE}
        SELECT line_id, seq, store, sold_at, memo, item, qty, sales_price, amount, pno,
               row_number() OVER (PARTITION BY line_id ORDER BY sold_at, seq)
        FROM cleaned
    """
    return collect_rows(run_sql(sql, write_tables(tmp_dir, export_lines=lines)))


def build_expected_ledger(folder, tmp_dir):
    line_file_ids = [line[0] for line in clean_with_sql(folder, tmp_dir)]
    first_ids, ledger = {}, []
    for file in deliveries(folder):
        first_id = first_ids.setdefault(file.identity, file.file_id)
        if first_id < file.file_id:
            status = "repeat"
            duplicate_of = first_id
            loaded_count = 0
        else:
            status = "refused" if file.missing else "loaded"
            duplicate_of = None
            loaded_count = line_file_ids.count(file.file_id)
        ledger.append(
            (
                file.file_id,
                file.store,
                status,
                duplicate_of,
                file.missing,
                len(file.records),
                loaded_count,
            )
        )
    return ledger


def infer_expected_type(values):
    patterns = {
        "integer": r" *[+-]?[0-9]+ *",
        "decimal": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *",
    }
    matching_types = [
        name
        for name, pattern in patterns.items()
        if all(re.fullmatch(pattern, v) for v in values)
    ]
    return [*matching_types, "text"][0] if values else "empty"


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder):
    if request.param == "sample":
        return get_data_folder("sf0.01")
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("must_scale")
    return odd_folder


def test_read_export_files_matches_python_csv(spark, folder):
    expected = [row for file in deliveries(folder) for row in file.rows()]
    assert_same_rows(plans.read_export_files(spark, folder), expected)


def test_clean_export_files_matches_reference_sql(spark, folder, tmp_path):
    assert_same_rows(
        plans.clean_export_files(spark, folder), clean_with_sql(folder, tmp_path)
    )


def test_infers_schema_of_each_file(spark, folder):
    expected = []
    for file in deliveries(folder):
        for index, name in enumerate(file.header):
            values = [value for value in file.column(index) if value is not None]
            counts = len(file.records), len(file.records) - len(values)
            expected.append(
                (file.file_id, index + 1, name, *counts, infer_expected_type(values))
            )
    assert_same_rows(plans.infer_export_schemas(spark, folder), expected)


def test_ledger_records_load_status_of_each_file(spark, folder, tmp_path):
    assert_same_rows(
        plans.load_new_export_files(spark, folder),
        build_expected_ledger(folder, tmp_path),
    )


def test_recovers_exports_with_irregular_headers(spark, folder, tmp_path):
    lines = []
    for file in deliveries(folder):
        if file.missing or len(set(file.header)) < len(file.header):
            canonical_names = {name.lower(): name for name in file.missing}
            file.header = [
                canonical_names.get(name.strip(" ").lower(), name)
                for name in file.header
            ]
            file.missing = [
                name for name in REQUIRED_HEADERS if name not in file.header
            ]
            missing = "+".join(file.missing)
            lines += [
                (seq, store, None, file_id, missing, *fields)
                for file_id, seq, store, *fields in file.rows()
            ]
    sql = f"""
        WITH {EXPORTS_CTE}
        SELECT line_id, seq, store,
               CASE WHEN doc_no <> 'Date' THEN 'refused'
                    WHEN doc_no = 'Date' AND outcome = 'bad_date' THEN 'kept'
                    ELSE outcome
               END AS result,
               if(result = 'kept', sold_at, NULL), if(result = 'kept', memo, NULL),
               if(result = 'kept', units, NULL), if(result = 'kept', pno, NULL)
        FROM checked
    """
    expected = run_sql(sql, write_tables(tmp_path, export_lines=lines))
    assert expected.num_rows
    assert_same_rows(plans.recover_irregular_exports(spark, folder), expected)


def test_cleaning_avoids_shuffles_and_loading_does_not_shuffle_content(
    spark, odd_folder, inbox, tmp_path, as_if_large, stored_frames
):
    files_df = read_table(spark, odd_folder, "export_files")
    lines_df = jobs.clean_files(files_df, str(tmp_path / "cleaned")).lines
    assert not any(map(shuffled_columns, [*stored_frames, lines_df]))
    jobs.clean_folder(spark, inbox, str(tmp_path / "cleaned"))
    for file_id_limit in (60, 200):
        jobs.load_new_files(
            files_df.where(f"file_id < {file_id_limit}"), str(tmp_path / "loaded")
        )
    shuffled = set().union(*map(shuffled_columns, stored_frames))
    assert "file_id" in shuffled and "content" not in shuffled


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    memo = 'a,"\r\n' * 200_000
    content = 'Memo,Qty\n"' + memo.replace('"', '""') + '",2'
    folder = write_tables(
        tmp_path, export_files=[(1, "shop", "long.csv", None, content)]
    )
    assert collect_rows(
        plans.read_export_files(spark, folder).select("memo", "qty")
    ) == [(memo, "2")]


def test_incremental_load_recovers_from_crash_without_loss_or_duplicates(
    spark, odd_folder, tmp_path, monkeypatch
):
    files_df = read_table(spark, odd_folder, "export_files")
    target = str(tmp_path / "loaded")
    jobs.load_new_files(files_df.where("file_id < 60"), target)

    original_append = StoredTable.append

    def crash_on_ledger_append(table, df):
        if table.path.endswith("ledger"):
            raise SimulatedCrash
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "append", crash_on_ledger_append)
        jobs.load_new_files(files_df.where("file_id < 130"), target)

    ledger = build_expected_ledger(odd_folder, tmp_path)
    assert_same_rows(jobs.load_new_files(files_df, target), ledger)
    loaded_ids = {file_id for file_id, _, status, *_ in ledger if status == "loaded"}
    lines = [
        line[:-1]
        for line in clean_with_sql(odd_folder, tmp_path)
        if line[0] in loaded_ids
    ]
    assert_same_rows(
        jobs.loaded_lines(spark, target).read().drop("extra_fields"), lines
    )

    files_before_rerun = list_data_files(target)
    jobs.load_new_files(files_df, target)
    assert list_data_files(target) == files_before_rerun


@pytest.fixture
def inbox(tmp_path):
    contents = {
        "north/a+ 1%.csv": 'Item,"Route, van",Date,Memo,Qty,Sales Price,Amount\r\n'
        'ABC1,east,1/9/2024,"two\r\nlines",1,2,2\r\nABC2,"w""est",1/2/2024, tea ,3,2,6\r\n',
        "north/b.CSV": "\ufeffDate,Memo,Item,Qty,Sales Price,Amount\n1/5/2024,Rice,TICHA,2,1,2",
        "south/empty.csv": "",
        "south/misspelt.csv": "Date ,Memo,Item,qty,Sales Price,Amount\n1/5/2024,Oil,ABC3,2,1,2\n",
        "south/notes.txt": "not an export",
    }
    for name, content in contents.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "inbox")


def get_file_ids(spark, folder):
    return dict(
        collect_rows(read_export_folder(spark, folder).select("file_name", "file_id"))
    )


def test_read_folder_returns_records_with_file_metadata(spark, inbox):
    file_ids = get_file_ids(spark, inbox)
    assert_same_rows(
        jobs.read_folder(spark, inbox).select(
            "file_id", "store", "file_name", "memo", "qty"
        ),
        [
            (file_ids["a+ 1%.csv"], "north", "a+ 1%.csv", "two\r\nlines", "1"),
            (file_ids["a+ 1%.csv"], "north", "a+ 1%.csv", " tea ", "3"),
            (file_ids["b.CSV"], "north", "b.CSV", "Rice", "2"),
            (file_ids["misspelt.csv"], "south", "misspelt.csv", "Oil", None),
        ],
    )


def test_file_ids_are_unique_and_stable_when_files_are_added(spark, inbox):
    before = get_file_ids(spark, inbox)
    Path(inbox, "north/0.csv").touch()
    after = get_file_ids(spark, inbox)
    assert before.items() < after.items() and len(set(after.values())) == 5


def test_clean_folder_reports_rejected_files_and_keeps_extra_columns(
    spark, inbox, tmp_path
):
    jobs.clean_folder(spark, inbox, str(tmp_path / "out"))
    rejected = {
        r["file_name"]: r["missing_columns"]
        for r in read_json_parts(tmp_path / "out/refused")
    }
    assert rejected == {"empty.csv": REQUIRED_HEADERS, "misspelt.csv": ["Date", "Qty"]}
    header, records = read_csv_parts(tmp_path / "out/history")
    assert [record[header.index("PNo")] for record in records] == [
        "ABC2",
        "ABC1",
        "TICHA",
    ]
    assert json.loads(records[0][-1]) == [{"name": "Route, van", "value": 'w"est'}]


def test_clean_folder_writes_separate_output_per_file(spark, inbox, tmp_path):
    jobs.clean_folder(spark, inbox, str(tmp_path / "out"), separately=True)
    outputs = {
        name: read_csv_parts(tmp_path / f"out/history/file_id={file_id}")
        for name, file_id in get_file_ids(spark, inbox).items()
    }
    assert outputs["a+ 1%.csv"] == (
        [*REQUIRED_HEADERS, "PNo", "Route, van"],
        [
            ["2024-01-02 00:00:00", " tea ", "ABC2", "3.0", "2", "6", "ABC2", 'w"est'],
            [
                "2024-01-09 00:00:00",
                "two\r\nlines",
                "ABC1",
                "1.0",
                "2",
                "2",
                "ABC1",
                "east",
            ],
        ],
    )
    assert outputs["b.CSV"][0] == [*REQUIRED_HEADERS, "PNo"]


def test_recover_folder_writes_all_columns_and_reports_rejected_files(
    spark, inbox, tmp_path
):
    duplicate_qty_csv = f"{','.join(REQUIRED_HEADERS)},Qty\n1/9/2024,Tea,ABC1,1,2,2,8\n1/2/2024,N/A,ABC2,3,2,6,9\n"
    Path(inbox, "south/twice.csv").write_text(duplicate_qty_csv)
    undated_csv = (
        "Memo,Item,Qty,Sales Price,Amount\nB,,1,1,1\nCredit,,1,1,1\nA,,2,1,1\n"
    )
    Path(inbox, "south/undated.csv").write_text(undated_csv)
    jobs.recover_folder(spark, inbox, str(tmp_path / "out"))
    outputs = {
        name: "".join(part.read_text() for part in parts)
        for name, file_id in get_file_ids(spark, inbox).items()
        if (parts := list_data_files(tmp_path / f"out/history/file_id={file_id}"))
    }
    assert outputs == {
        "misspelt.csv": "Date ,Memo,Item,qty,Sales Price,Amount,PNo\n"
        "2024-01-05 00:00:00,Oil,ABC3,2.0,1,2,ABC3\n",
        "twice.csv": "Date,Memo,Item,Qty,Sales Price,Amount,Qty,PNo\n"
        "2024-01-02 00:00:00,,ABC2,3.0,2,6,9,ABC2\n2024-01-09 00:00:00,Tea,ABC1,1.0,2,2,8,ABC1\n",
        "undated.csv": "Memo,Item,Qty,Sales Price,Amount,PNo\nB,,1.0,1,1,N/A\nA,,2.0,1,1,N/A\n",
    }
    [rejected] = read_json_parts(tmp_path / "out/refused")
    assert (rejected["file_name"], rejected["missing_columns"]) == (
        "empty.csv",
        REQUIRED_HEADERS,
    )


def test_read_folder_without_exports_returns_no_rows(spark, tmp_path):
    assert jobs.read_folder(spark, str(tmp_path)).isEmpty()
