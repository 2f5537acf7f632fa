"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic.

Sales are skewed: one product has about a third of the rows, and a third of those share a timestamp.
Quantities are multiples of 0.25, so their floating-point sums are exact in any order.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from random import Random

from shelfcast.functions.text import MISSING_MARKERS

ANCHOR = datetime(2024, 8, 31, 21, 0, 0, 500)

STORES = ["north", "North ", "NA", "", "007", "a/b=c%20", "Épicerie"]
CODES = [
    "ABC1",
    "abc1",
    "Abc1",
    "ÄBC1",
    "äBC1",
    "",
    " ",
    "n/a",
    "TIGIN",
    "￮1",
    "\U0001f600",
]
CODES += [f"PRD{i}" for i in range(14)]
MEMOS = [
    None,
    "",
    " ",
    "N/A",
    "Rice",
    " rice ",
    "RICE",
    "Ärger",
    "ärger",
    'Pan, 5" steel',
    "\trice",
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    "#hash",
    "ताज़ा 🙂",
    "x" * 3000,
]
QUANTITIES = [
    None,
    math.nan,
    0.0,
    -3.0,
    0.25,
    1.0,
    1.0,
    2.0,
    3.5,
    4.0,
    6.0,
    9.0,
    12.0,
    2.0**30,
]

_EDGE_TIMES = [
    None,
    ANCHOR - timedelta(days=28),
    ANCHOR - timedelta(days=28, microseconds=1),
    ANCHOR - timedelta(days=56),
    datetime(2024, 2, 29, 21, 0, 0, 500),
    datetime(2024, 2, 29, 21, 0, 0, 499),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
]
_DATE_TEXTS = [
    "8/30/2024",
    "08/01/2024",
    " 2024-08-20 ",
    "2024-03-10 02:30:00",
    "2/29/2024 23:59:59",
]
_BAD_DATES = [
    "2/30/2024",
    "2024-1-5",
    "13/1/2024",
    "7/4/24",
    "1/2/2024 24:00:00",
    "1/2/2024 1:00:00",
    "1/2/2024\n",
    "\t1/2/2024",
    "2024-01-02T10:00:00",
    "１/2/2024",
    "pending",
    "0/0/0000",
]
_ITEMS = [
    "Grain:PRD1 (rice)",
    "PRD2",
    "PRD3",
    "ABC12 TIGIN",
    "TICHA+TICAR",
    "tigin",
    "KX40",
    "abc1",
    "SEMOLINA20LB",
    "tin4x6",
    "PEP３０cs",
    "éABC7",
    "NEW1",
    "new1",
    "note\nPRD4",
]
_QTY_TEXTS = [
    "2",
    "3",
    " 4 ",
    "+5",
    "-1",
    "0",
    "1.5",
    ".5",
    "6.",
    "2 cs",
    "1,000",
    "1e3",
    " ",
    ".",
]


def _generate_sale(rng: Random) -> tuple:
    is_hot_key = rng.random() < 1 / 3
    sold_at = ANCHOR - timedelta(minutes=1 + int(rng.random() ** 2 * 700_000))
    if rng.random() < 0.15:
        sold_at = rng.choice(_EDGE_TIMES)
    if is_hot_key and rng.random() < 1 / 3:
        sold_at = datetime(2024, 8, 5)
    code = "HOT1" if is_hot_key else rng.choice([*CODES, None, "N/A"])
    memo = rng.choice(MEMOS) if rng.random() < 0.9 else f"name {rng.randrange(150)}"
    return sold_at, code, memo, rng.choice(QUANTITIES)


def sales_history() -> list[tuple]:
    rng = Random(1)
    ids = rng.sample(range(-300, 900), 900)
    stores = rng.choices(STORES, weights=[9, 3, 1, 1, 1, 1, 1], k=len(ids))
    return [
        (line_id, store, *_generate_sale(rng)) for line_id, store in zip(ids, stores)
    ] + [
        (2**62, "north", ANCHOR, "N/A", "Rice", 1.0),
        (1001, "undated", None, "PRD1", "Rice", 2.0),
        (1002, "north", ANCHOR - timedelta(days=23), "NOQTY1", None, None),
        (1003, "north", ANCHOR - timedelta(days=28), "EDGE1", "Just active", 5.0),
        (
            1004,
            "north",
            ANCHOR - timedelta(days=28, microseconds=1),
            "EDGE2",
            "Just lapsed",
            5.0,
        ),
    ]


def sku_lines() -> list[tuple]:
    rng = Random(2)
    skus = [None, 2, 10, 10, 10, 64, 2_000_000_000_001]
    lines = []
    for line_id in range(200):
        sold_at, _, memo, qty = _generate_sale(rng)
        lines.append((line_id, sold_at, rng.choice(skus), memo, qty))
    lines += (
        rng.choices(lines, k=30)
        + [(500, ANCHOR - timedelta(days=3), 10, "Tea", 3.0)] * 110
    )
    rng.shuffle(lines)
    return lines


def _generate_export_fields(rng: Random) -> list[str | None]:
    fields = [
        rng.choice(_DATE_TEXTS if rng.random() < 0.85 else _BAD_DATES),
        rng.choice([*MEMOS, "Store CREDIT", "Accredited", "credıt"]),
        rng.choice(_ITEMS),
        rng.choice(_QTY_TEXTS),
        rng.choice(["4.99", "0", "007"]),
        rng.choice(["1,250.00", "12", " "]),
    ]
    return [
        rng.choice([None, *MISSING_MARKERS]) if rng.random() < 0.04 else f
        for f in fields
    ]


def export_lines() -> list[tuple]:
    rng = Random(3)
    rows = []
    for seq in rng.sample(range(-50, 1000), 500):
        exported_at = datetime(2024, 8, 28) + timedelta(days=7 * rng.randrange(2))
        line_id = rng.choice([None, 7, 7, 7, *rng.sample(range(700, 1100), 5)])
        doc_no = rng.choice(["0007", "NULL", None])
        rows.append(
            (
                seq,
                rng.choice(STORES),
                exported_at,
                line_id,
                doc_no,
                *_generate_export_fields(rng),
            )
        )
    return rows + [(2000 + i, *row[1:]) for i, row in enumerate(rows[:40])]


def _generate_export_file(rng: Random, record_count: int) -> str:
    columns = ["Date", "Memo", "Item", "Qty", "Sales Price", "Amount"]
    header = columns + rng.sample(
        ["Route, van", "Memo", "qty", "", 'Say "hi"'], rng.randrange(3)
    )
    rng.shuffle(header)
    if record_count < 100 and rng.random() < 0.2:
        header[header.index("Date")] = "Date "
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(record_count):
        values = dict(zip(columns, _generate_export_fields(rng)))
        record = [values.pop(column, "extra") for column in header]
        row_variants = [record, record[:3], record + ["x"], [], [""]]
        writer.writerow(rng.choices(row_variants, [20, 1, 1, 1, 1])[0])
    prefix = rng.choice(["", "\ufeff", "\ufeff" + line_ending])
    return prefix + buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def export_files() -> list[tuple]:
    rng = Random(4)
    contents = [
        _generate_export_file(rng, count)
        for count in [150, 0, *rng.choices(range(20), k=25)]
    ]
    contents += ["", "\ufeff", "\n\r\n", "Date"]
    files = [
        (rng.choice(STORES), f"week {n % 9}.csv", text)
        for n, text in enumerate(contents)
    ]
    files += files[3:8] + [files[4]] * 12 + [("elsewhere", *files[5][1:]), files[-4]]
    ids = rng.sample(range(-5, 200), len(files))
    return [
        (file_id, store, name, ANCHOR, text)
        for file_id, (store, name, text) in zip(ids, files)
    ]


def forecast_requests() -> list[tuple]:
    rng = Random(5)
    dates = [
        "2024-09-02",
        "2024-09-03",
        "2024-09-08",
        "2024-09-09",
        "2024-08-26",
        "2024-12-30",
    ] * 4
    dates += [
        None,
        "",
        "2025-02-29",
        "2024-9-2",
        " 2024-09-02",
        "2024-09-02\n",
        "09/02/2024",
    ]
    store_keys = ["north", "North ", "NA", "no sales", "NORTH", None, ""]
    rows = [
        (
            request_id,
            ANCHOR + timedelta(minutes=request_id % 3),
            rng.choice(store_keys),
            *rng.choices(dates, k=2),
        )
        for request_id in range(120)
    ]
    return rows + rng.choices(rows, k=15) + [rows[0]] * 60


def stores() -> list[tuple]:
    return [
        ("north", "North Grocers"),
        ("North ", "Other North"),
        ("NA", "N/A"),
        ("no sales", "New"),
    ]


def generate_all_tables() -> dict[str, list[tuple]]:
    builders = [
        sales_history,
        sku_lines,
        export_lines,
        export_files,
        forecast_requests,
        stores,
    ]
    tables = {build.__name__: build() for build in builders}
    return {**tables, "regional_export_lines": export_lines()}
