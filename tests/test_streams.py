"""Streaming tests covering out-of-order data, multiple micro-batches, restarts and batch replay."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.history import open_history
from shelfcast.operators.baselines import compute_baseline_quantities
from shelfcast.operators.history import normalize_history
from shelfcast.operators.product_state import product_states
from shelfcast.plans import streams as plans
from shelfcast.plans.cleaning import CLEAN_SALES_SQL, REJECTED_EXPORT_LINES_SQL
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming import exports, products, ranking, requests
from shelfcast.streaming.running import await_all, start_foreach_batch
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    run_sql,
    shared_folder_at,
    stop,
    table,
)

pytestmark = pytest.mark.usefixtures("must_scale")


class FileStreamSource:
    """A source table fed one file at a time, plus the consuming stream's output directory."""

    def __init__(self, spark, root: Path, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.folder = str(root / "stream")
        self.inbox = root / f"{name}.parquet"
        self.inbox.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.name), self.inbox / f"{file_index}.parquet"
        )

    def work_off(self, start_stream):
        queries = start_stream(
            stream_table(self.spark, str(self.root), self.name, 1), self.folder
        )
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()

    def forget_last_batch(self):
        """Delete each checkpoint's last commit to simulate a crash right after the batch write."""
        for commits_dir in Path(self.folder).rglob("commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_with_mishaps(self, start_stream):
        rows = getattr(odd_tables, self.name)()
        Random(0).shuffle(rows)
        self.deliver(rows[0::3])
        self.deliver(rows[1::3])
        self.work_off(start_stream)
        self.forget_last_batch()
        self.deliver(rows[2::3])
        self.work_off(start_stream)


def test_cleaning(spark, tmp_path, odd_folder):
    source = FileStreamSource(spark, tmp_path, "export_lines")
    source.run_with_mishaps(exports.clean_continuously)
    history = spark.read.parquet(f"{source.folder}/history")
    assert_matches_sql(
        history, f"SELECT * EXCLUDE (row_no) FROM ({CLEAN_SALES_SQL})", odd_folder
    )
    quarantine = spark.read.parquet(f"{source.folder}/quarantine").select(
        "seq", "outcome"
    )
    assert_same_rows(
        quarantine,
        run_sql(REJECTED_EXPORT_LINES_SQL, odd_folder).select(["seq", "reason"]),
    )


def test_history_upsert(spark, tmp_path, odd_folder):
    initial = read_table(spark, odd_folder, "sales_history")
    history = open_history(spark, str(tmp_path / "history"), initial)
    source = FileStreamSource(spark, tmp_path, "export_lines")
    source.run_with_mishaps(
        lambda df, path: exports.start_history_upsert(df, history, path)
    )
    assert_matches_sql(history.read(), plans.STREAM_HISTORY_UPSERT_SQL, odd_folder)


def test_weekly_demand(spark, tmp_path, odd_folder):
    source = FileStreamSource(spark, tmp_path, "sku_lines")
    source.run_with_mishaps(products.keep_weekly_demand)
    actual = products.open_weekly_demand_table(spark, source.folder).read()
    assert_matches_sql(actual, plans.STREAM_WEEKLY_SKU_DEMAND_SQL, odd_folder)


def test_product_states(spark, tmp_path, odd_folder):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    source.run_with_mishaps(products.keep_product_states)
    expected = run_sql(plans.STREAM_PRODUCT_STATE_SQL, odd_folder)
    actual = products.open_product_state_table(spark, source.folder).read()
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_selling_spells(spark, tmp_path, odd_folder):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    source.run_with_mishaps(products.keep_selling_spells)
    actual = products.open_spell_table(spark, source.folder).read()
    assert_matches_sql(actual, plans.STREAM_SELLING_SPELLS_SQL, odd_folder)


def test_top_products(spark, tmp_path, odd_folder):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    source.run_with_mishaps(ranking.keep_top_products)
    actual = ranking.open_ranking_table(spark, source.folder).read()
    assert_matches_sql(actual, plans.STREAM_TOP_PRODUCTS_SQL, odd_folder)


def test_forecast_requests(spark, tmp_path, odd_folder):
    stores = read_table(spark, odd_folder, "stores")
    quantities = compute_baseline_quantities(
        normalize_history(read_table(spark, odd_folder, "sales_history"))
    )
    source = FileStreamSource(spark, tmp_path, "forecast_requests")
    source.run_with_mishaps(
        lambda df, path: requests.start_answering_requests(df, stores, quantities, path)
    )
    responses = requests.read_answers(spark, source.folder)
    assert_matches_sql(responses, plans.STREAM_FORECAST_REQUESTS_SQL, odd_folder)


def make_sale_row(line_id, timestamp, pno="AAA1"):
    return line_id, "shop", at(timestamp), pno, None, 2.0


def test_small_batch_writes_state_only_for_affected_products(spark, tmp_path):
    states = replace(
        products.open_product_state_table(spark, str(tmp_path)), merge_every=2
    )
    sales = [
        make_sale_row(line_id, "2024-01-01", f"AAA{line_id % 100}")
        for line_id in range(102)
    ]

    def compute_states(rows):
        return product_states(normalize_history(table(spark, rows, "sales_history")))

    states.add(compute_states(sales[:100]), "first")
    states.add(compute_states(sales[100:101]), "second")
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_data_files(tmp_path))
        == 101
    )
    for _ in range(2):
        states.add(compute_states(sales[101:]), "third")
    assert states.table.read().count() == 100
    assert_same_rows(states.read(), compute_states(sales))


def test_late_sale_exactly_28_days_from_two_spells_merges_them(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    spell_table = products.open_spell_table(spark, source.folder)
    source.deliver(
        [make_sale_row(1, "2024-01-01 10:00"), make_sale_row(2, "2024-02-26 10:00")]
    )
    source.work_off(products.keep_selling_spells)
    assert spell_table.read().count() == 2
    source.deliver([make_sale_row(3, "2024-01-29 10:00")])
    source.work_off(products.keep_selling_spells)
    merged_spell = (
        "shop",
        "AAA1",
        at("2024-01-01 10:00"),
        at("2024-02-26 10:00"),
        3,
        6.0,
    )
    assert_same_rows(spell_table.read(), [merged_spell])


def test_sale_reenters_window_when_month_end_moves_cutoff_back(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    ranking_table = ranking.open_ranking_table(spark, source.folder)
    source.deliver(
        [
            make_sale_row(1, "2024-02-29 12:00"),
            make_sale_row(2, "2024-08-30 21:00", "N/A"),
        ]
    )
    source.work_off(ranking.keep_top_products)
    assert ranking_table.read().isEmpty()
    source.deliver([make_sale_row(3, "2024-08-31 09:00", None)])
    source.work_off(ranking.keep_top_products)
    assert_same_rows(
        ranking_table.read(), [("shop", "AAA1", 1, 2.0, at("2024-08-31 09:00"))]
    )


def test_crash_between_table_writes_does_not_double_count(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    source.deliver([make_sale_row(1, "2024-02-20"), make_sale_row(2, "2024-08-10")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "update", stop)
        source.work_off(ranking.keep_top_products)
    source.work_off(ranking.keep_top_products)
    actual = ranking.open_ranking_table(spark, source.folder).read()
    assert_same_rows(actual, [("shop", "AAA1", 1, 4.0, at("2024-08-10"))])


def test_months_before_store_cutoff_are_evicted(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    for line_id, timestamp in enumerate(["2023-01-20", "2024-08-10"]):
        source.deliver([make_sale_row(line_id, timestamp)])
        source.work_off(ranking.keep_top_products)
    months = StoredTable(spark, f"{source.folder}/months", "month_start date")
    assert_same_rows(months.read(), [(at("2024-08-01").date(),)])


def test_batch_cleans_up_scratch_tables_and_checkpoints(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "sales_history")
    source.deliver(odd_tables.sales_history())
    with shared_folder_at(spark, tmp_path / "scratch"):
        source.work_off(ranking.keep_top_products)
    assert (tmp_path / "scratch").exists() and not list_data_files(tmp_path / "scratch")
    assert not ranking.open_ranking_table(spark, source.folder).read().isEmpty()


def test_one_failing_query_stops_the_others(spark, tmp_path, odd_folder):
    stream_df = stream_table(spark, odd_folder, "sales_history")
    healthy = start_foreach_batch(
        stream_df, lambda *_: None, str(tmp_path / "healthy"), "1 second"
    )
    failing = start_foreach_batch(
        stream_df, stop, str(tmp_path / "failing"), "1 second"
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy, failing])
    assert not healthy.isActive
