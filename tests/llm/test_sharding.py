"""Tests for Hilbert curve indexing and sharding."""

import math
from datetime import date
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import DOCUMENTS_SCHEMA, add_conflicting_columns
from tests.support import assert_same_rows, get_data_folder, to_pandas, table


def assert_balanced_contiguous_shards(sharded, num_shards, num_rows):
    rows = to_pandas(sharded).sort_values(["shard", "slot"])
    sizes = np.bincount(rows.shard, minlength=num_shards)
    assert len(rows) == num_rows and len(sizes) == num_shards and np.ptp(sizes) <= 1
    assert list(rows.slot) == [slot for size in sizes for slot in range(size)]
    assert rows.curve_index.is_monotonic_increasing


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, index.argsort()])).sum(axis=0) == 1).all()


def build_reference_hilbert_curve(bits):
    """Return 2D grid cells in Hilbert order by joining four subcurves, two of them reflected."""
    if not bits:
        return [(0, 0)]
    half = 2 ** (bits - 1)
    subcurve = build_reference_hilbert_curve(bits - 1)
    return [
        *[(y, x) for x, y in subcurve],
        *[(x, y + half) for x, y in subcurve],
        *[(x + half, y + half) for x, y in subcurve],
        *[(2 * half - 1 - y, half - 1 - x) for x, y in subcurve],
    ]


def test_shards_match_reference_hilbert_order(spark):
    rng = Random(0)
    rows = [
        (doc_id, rng.choice("aabcdefg"), rng.randrange(90)) for doc_id in range(256)
    ]

    def quantize(row, column):
        doubled_rank = sum(
            (x[column] < row[column]) + (x[column] <= row[column]) for x in rows
        )
        return doubled_rank * 8 // (2 * len(rows))

    ordered = sorted(
        (
            build_reference_hilbert_curve(3).index(
                (quantize(row, 1), quantize(row, 2))
            ),
            row[0],
        )
        for row in rows
    )
    shards = [rank * 5 // len(rows) for rank in range(len(rows))]
    expected = [
        (*ordered[n], shard, n - shards.index(shard)) for n, shard in enumerate(shards)
    ]
    docs = table(spark, rows, "doc_id long, name string, size int")
    sharded = assign_shards(docs, ["name", "size"], 5, bits=3)
    assert_same_rows(sharded.select("curve_index", "doc_id", "shard", "slot"), expected)


def test_null_empty_and_duplicate_texts_each_get_a_slot(spark, tmp_path):
    rows = [
        (n, text, None, None, None) for n, text in enumerate([None, "", "é", "é"])
    ] * 2
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sharded = queries.document_shards(spark, str(tmp_path))
    assert len(set(to_pandas(sharded).shard)) == len(rows)
    expected = [(1, 0), (3, crc32("é".encode()))] * 4
    assert_same_rows(sharded.select("size", "text_crc32"), expected)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(id DIV 64, 3) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    )
    assert bounds.where("20 BETWEEN x.min AND x.max").count() == 4
    assert bounds.where("8000 BETWEEN y.min AND y.max").count() == 4


def test_shards_are_balanced_under_skew_and_independent_of_partitioning(
    spark, as_if_large
):
    skewed_df = spark.range(3001).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 7, id) AS size"
    )
    sharded = assign_shards(skewed_df, ["size"], 16)
    assert_balanced_contiguous_shards(sharded, 16, 3001)
    assert_same_rows(assign_shards(skewed_df.repartition(3), ["size"], 16), sharded)


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_handles_edge_case_rows(spark, shards):
    rows = [
        (1, None, None, None),
        (2, "", math.nan, date(2024, 1, 1)),
        (None, "é", -1.0, None),
    ]
    rows += [(3, "z" * 10_000, math.inf, date(1, 1, 1))] * 4
    docs = add_conflicting_columns(
        table(spark, rows, "doc_id long, name string, x double, day date")
    )
    assert_balanced_contiguous_shards(
        assign_shards(docs, ["name", "x", "day", "a.b"], shards), shards, 7
    )


def test_query_shards_sample_documents(spark):
    docs = queries.read(spark, get_data_folder("sf0.01"), "documents")
    sharded = queries.document_shards(spark, get_data_folder("sf0.01"))
    assert_balanced_contiguous_shards(sharded, 16, docs.count())
    expected = docs.select("doc_id", F.octet_length("text") + 1, F.crc32("text"))
    assert_same_rows(sharded.select("doc_id", "size", "text_crc32"), expected)
