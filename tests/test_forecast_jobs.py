"""Test the forecast jobs' outputs, input validation and resumption after failures."""

import json
import logging
from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import (
    LocationError,
    MissingColumnsError,
    MissingOutputError,
    UnknownStoreError,
)
from shelfcast.jobs import forecasting, requests, weekly
from shelfcast.jobs.history import open_history, upsert_exports
from shelfcast.models import two_stage
from shelfcast.models.saving import load_model, save_model
from shelfcast.operators.forecast import find_forecast_products
from shelfcast.operators.history import normalize_history
from shelfcast.plans.baselines import BASELINE_FORECAST_SQL
from shelfcast.plans.model_steps import to_records
from shelfcast.sources.csv_files import write_sales_lines
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.tables import read_table, get_table_path
from tests.support import (
    SMALL_MODEL_SETTINGS,
    SimulatedCrash,
    assert_same_rows,
    at,
    list_data_files,
    make_history_df,
    plan_of,
    read_csv_parts,
    read_json_parts,
    collect_rows,
    run_sql,
    stop,
    table,
)

HEADER = ["Date", "PNo", "Product Name", "Predicted Quantity"]
MONDAY = date(2024, 9, 2)
TWO_WEEKS = MONDAY, date(2024, 9, 15)
STORES = [("north", "North"), ("a/b", "Slash"), ("kiosk", "Kiosk"), ("new", "New")]


@pytest.fixture(scope="module")
def sales(spark):
    """Generate sales of eight products in three stores. The kiosk sells only single units."""
    rng, rows = Random(0), []
    for line_id in range(900):
        store = STORES[line_id % 3][0]
        product = rng.randrange(8)
        sold_at = at("2024-08-31") - timedelta(hours=rng.randrange(3000))
        qty = 1.0 if store == "kiosk" else float(2 + 3 * product + rng.randrange(2))
        rows.append(
            (line_id, store, sold_at, f"PRD{product}", f' "Tea",\n{product} ', qty)
        )
    return table(spark, rows, "sales_history")


def test_forecast_from_csv_history_writes_sorted_csv_and_json(
    spark, sales, tmp_path, caplog
):
    history_path = str(tmp_path / "history")
    output_dir = tmp_path / "out"
    write_sales_lines(sales.orderBy("sold_at"), history_path)
    with caplog.at_level(logging.INFO, "shelfcast"):
        published = forecasting.forecast_demand(
            spark, history_path, *TWO_WEEKS, str(output_dir), SMALL_MODEL_SETTINGS
        )
    assert (
        published.active_lines == 900 and "lines of active products: 900" in caplog.text
    )
    assert published.latest_sale == sales.agg(F.max("sold_at")).first()[0]

    header, records = read_csv_parts(output_dir / "csv")
    assert header == HEADER
    assert [record[0] for record in records] == ["2024-09-02"] * 8 + ["2024-09-09"] * 8
    typed_rows = [(day, pno, name, float(qty)) for day, pno, name, qty in records]
    assert read_json_parts(output_dir / "json") == [
        dict(zip(HEADER, record)) for record in typed_rows
    ]
    assert_same_rows(
        published.rows, [(date.fromisoformat(day), *rest) for day, *rest in typed_rows]
    )


def test_output_is_sorted_by_date_then_descending_probability_and_keeps_nulls(
    spark, tmp_path
):
    schema = (
        "forecast_date date, pno string, product_name string, predicted_quantity double, "
        "sell_probability double"
    )
    next_monday = MONDAY + timedelta(weeks=1)
    rows = [
        (next_monday, "A", None, 1.0, 0.99),
        (MONDAY, "B", None, 2.0, 0.8),
        (MONDAY, "C", None, 3.0, 0.9),
    ]
    files = ForecastFiles.under(str(tmp_path))
    files.write(table(spark, rows, schema))
    records = read_json_parts(files.json)
    assert [record["PNo"] for record in records] == ["C", "B", "A"]
    assert records[0] == dict(zip(HEADER, ["2024-09-02", "C", None, 3.0]))


def test_json_records_match_baseline_forecast(spark, odd_folder):
    records = [
        (store, json.loads(text))
        for store, text in collect_rows(to_records(spark, odd_folder))
    ]
    expected = [
        (store, dict(zip(HEADER, [day.isoformat(), *rest])))
        for store, day, *rest in collect_rows(
            run_sql(BASELINE_FORECAST_SQL, odd_folder)
        )
    ]
    assert sorted(records, key=repr) == sorted(expected, key=repr)


def test_rejects_history_missing_required_column(spark, tmp_path):
    (tmp_path / "history.csv").write_text("Date,Memo,Qty\n")
    with pytest.raises(MissingColumnsError, match="PNo"):
        forecasting.forecast_demand(
            spark, str(tmp_path / "history.csv"), *TWO_WEEKS, str(tmp_path)
        )


def test_forecast_by_sku_accepts_string_dates_and_no_line_ids(spark, tmp_path):
    lines = [
        (f"8/{day}/2024", sku, f"Item {sku}", 3)
        for day in range(1, 29)
        for sku in (2, 10)
    ]
    input_df = table(spark, lines, "Date string, SKU bigint, Memo string, Qty int")
    outputs = str(tmp_path / "a"), str(tmp_path / "b")
    published = forecasting.forecast_by_sku(
        input_df, MONDAY, MONDAY, *outputs, SMALL_MODEL_SETTINGS
    )
    assert_same_rows(
        published.rows, [(MONDAY, 2, "Item 2", 3.0), (MONDAY, 10, "Item 10", 3.0)]
    )
    assert read_csv_parts(outputs[0])[0] == [
        "Date",
        "SKU",
        "Product Name",
        "Predicted Quantity",
    ]
    assert {record["SKU"] for record in read_json_parts(outputs[1])} == {2, 10}
    with pytest.raises(LocationError):
        forecasting.forecast_by_sku(
            input_df, MONDAY, MONDAY, outputs[0], f"file:{outputs[0]}/"
        )


def test_forecast_is_independent_of_history_partitioning(
    spark, odd_folder, request, must_scale
):
    history_df = normalize_history(read_table(spark, odd_folder, "sales_history"))
    expected = collect_rows(
        two_stage.fit(history_df, settings=SMALL_MODEL_SETTINGS).forecast(*TWO_WEEKS)
    )
    request.getfixturevalue("as_if_large")
    forecaster = two_stage.fit(
        history_df.repartition(5, "memo"), settings=SMALL_MODEL_SETTINGS
    )
    assert expected
    assert_same_rows(forecaster.forecast(*TWO_WEEKS), expected)
    assert forecaster.forecast(date(2024, 9, 3), date(2024, 9, 8)).isEmpty()


@pytest.mark.parametrize(
    "lines",
    [
        [(None, "AAA1", "Undated", 5.0)],
        [
            ("2024-01-01", "AAA1", "Lapsed", 5.0),
            ("2024-08-01", "N/A", "Sets the anchor", 5.0),
        ],
        [("2024-08-01", "AAA1", "Only line", 5.0)],
        [("2024-08-01", "AAA1", "No quantity", None)] * 9,
    ],
)
def test_forecast_is_empty_without_usable_training_data(spark, tmp_path, lines):
    files = ForecastFiles.under(str(tmp_path))
    published = forecasting.forecast_table(
        make_history_df(spark, lines), *TWO_WEEKS, files, SMALL_MODEL_SETTINGS
    )
    assert published.rows.isEmpty() and read_csv_parts(files.csv) == (HEADER, [])


def test_store_forecast_ignores_other_stores_and_previous_runs(spark, sales, tmp_path):
    def run_forecast(history_df, store):
        stores_df = table(spark, STORES, "stores")
        return requests.forecast_store(
            history_df,
            stores_df,
            store,
            *TWO_WEEKS,
            str(tmp_path),
            SMALL_MODEL_SETTINGS,
        )

    full_history_forecast = collect_rows(run_forecast(sales, "a/b"))
    assert len(full_history_forecast) == 16
    assert_same_rows(
        run_forecast(sales.where("store = 'a/b'"), "a/b"), full_history_forecast
    )
    assert run_forecast(sales.withColumn("qty", F.lit(1.0)), "a/b").isEmpty()
    with pytest.raises(UnknownStoreError, match="North"):
        run_forecast(sales, "North")
    with pytest.raises(MissingOutputError, match="saved forecast"):
        ForecastFiles.under(str(tmp_path)).of_store("north").read(spark)


def test_store_requests_resume_and_overwrite_only_their_own_partition(
    spark, sales, tmp_path, monkeypatch
):
    noon = at("2024-09-01 12:00")
    request_log = [
        (n, noon, store, "2024-09-02", "2024-09-15")
        for n, (store, _) in enumerate(STORES)
    ]
    request_log += [
        (7, noon, "north", "2024-09-09", "2024-09-09"),
        (8, noon, "north", "soon", None),
    ]
    request_log += [(9, at("2024-09-01 11:00"), "north", "2024-09-02", "2024-09-30")]

    def process_requests(request_rows):
        tables = table(spark, request_rows, "forecast_requests"), table(
            spark, STORES, "stores"
        )
        forecasts_df = requests.forecast_requested_stores(
            sales, *tables, str(tmp_path), SMALL_MODEL_SETTINGS
        )
        return forecasts_df.groupBy("store", "request_id").count()

    def crash_on_north_store(history_df, start, end, files, settings):
        job = stop if files.csv.endswith("north") else forecasting.forecast_table
        job(history_df, start, end, files, settings)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(requests, "forecast_table", crash_on_north_store)
        process_requests(request_log)
    completed_files = list_data_files(tmp_path / "csv/store=a%2Fb")
    assert completed_files

    assert_same_rows(process_requests(request_log), [("a/b", 1, 16), ("north", 7, 8)])
    request_log.append((10, noon, "north", "2024-09-02", "2024-09-16"))
    assert_same_rows(process_requests(request_log), [("a/b", 1, 16), ("north", 10, 24)])
    assert list_data_files(tmp_path / "csv/store=a%2Fb") == completed_files
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_rows(rejected_df.select("request_id", "status")) == [(8, "bad_date")]


def test_history_scan_count_does_not_grow_with_store_count(
    spark, sales, tmp_path, stored_frames
):
    sales.write.parquet(path := str(tmp_path / "history"))
    day = MONDAY.isoformat()
    request_log = [(n, at(day), store, day, day) for n, (store, _) in enumerate(STORES)]
    tables = table(spark, request_log, "forecast_requests"), table(
        spark, STORES, "stores"
    )
    output_dir = str(tmp_path / "out")
    requests.forecast_requested_stores(
        spark.read.parquet(path), *tables, output_dir, SMALL_MODEL_SETTINGS
    )
    scans = [df for df in stored_frames if path in str(df.inputFiles())]
    assert [df.columns[-1] for df in scans] == ["history_digest", "request_no"]


def test_request_batch_size_and_plan_do_not_grow_with_store_count(
    spark, tmp_path, monkeypatch
):
    day = MONDAY.isoformat()
    stores = [f"shop{number}" for number in range(7)]
    lines = [
        (n, store, at(day), f"ABC{n}", store, 2.0) for n, store in enumerate(stores)
    ]
    request_log = [(n, at(day), store, day, day) for n, store in enumerate(stores)]
    batch_sizes = []
    original_run_together = requests.run_together

    def fake_forecast_table(history_df, start, end, files, settings):
        forecast_df = history_df.select(F.lit(start), "pno", "memo", "qty")
        files.write(
            forecast_df.toDF(
                "forecast_date", "pno", "product_name", "predicted_quantity"
            )
        )

    def record_batch_size(session, tasks):
        batch_sizes.append(len(tasks))
        return original_run_together(session, tasks)

    monkeypatch.setattr(requests, "_STORES_PER_BATCH", 3)
    monkeypatch.setattr(requests, "forecast_table", fake_forecast_table)
    monkeypatch.setattr(requests, "run_together", record_batch_size)
    forecasts_df = requests.forecast_requested_stores(
        table(spark, lines, "sales_history"),
        table(spark, request_log, "forecast_requests"),
        table(spark, zip(stores, stores), "stores"),
        str(tmp_path),
    )
    expected = [
        (store, n, MONDAY, f"ABC{n}", store, 2.0) for n, store in enumerate(stores)
    ]
    assert_same_rows(forecasts_df, expected)
    assert batch_sizes == [3, 3, 1] and "Union" not in plan_of(forecasts_df)


def test_store_outlook_after_upsert_reads_only_its_own_partition(
    spark, sales, tmp_path
):
    path = str(tmp_path / "history")
    stores_df = table(spark, STORES, "stores")
    request_args = (
        stores_df,
        "north",
        MONDAY,
        MONDAY,
        str(tmp_path / "out"),
        SMALL_MODEL_SETTINGS,
    )
    with pytest.raises(MissingOutputError, match="no stored history"):
        requests.build_store_outlook(path, *request_args)

    reassigned_row = (
        1,
        "north",
        None,
        1,
        None,
        "1/2/2024",
        "Old tea",
        "PRD0",
        "2",
        "1",
        "2",
    )
    inserted_row = (
        2,
        "north",
        None,
        900,
        None,
        "4/2/2024",
        "Rice",
        "RIC1",
        "9000",
        "1",
        "9000",
    )
    history = open_history(spark, path, sales)
    upsert_exports(
        history, table(spark, [reassigned_row, inserted_row], "export_lines")
    )
    expected = requests.forecast_store(history.read(), *request_args).select(
        "pno", "predicted_quantity"
    )
    expected = [*collect_rows(expected), ("RIC1", None)]
    for file in list_data_files(path):
        if "store=north" not in str(file):
            file.write_text("deliberately corrupted for this test")

    outlook_df = requests.build_store_outlook(path, *request_args)
    assert_same_rows(outlook_df.select("pno", "predicted_quantity"), expected)
    rows = {row.pno: tuple(row) for row in outlook_df.collect()}
    assert rows["RIC1"] == ("north", MONDAY, "RIC1", "Rice", False, 1, 9000.0, 1, None)
    assert rows["PRD0"][3:5] == ("Old tea", True)


def test_first_pass_uses_hash_aggregate_without_memo_column(
    spark, odd_folder, stored_frames
):
    find_forecast_products(
        normalize_history(read_table(spark, odd_folder, "sales_history"))
    )
    plan = plan_of(stored_frames[0])
    assert "HashAggregate" in plan and "Sort" not in plan and "memo" not in plan


def test_reuses_history_only_if_complete_and_exports_are_unchanged(
    spark, odd_folder, tmp_path, monkeypatch
):
    def clean_then_crash(input_path):
        with pytest.raises(SimulatedCrash):
            forecasting.clean_and_forecast(
                spark, input_path, *TWO_WEEKS, str(tmp_path / "out")
            )
        return list_data_files(tmp_path / "out/history")

    monkeypatch.setattr(forecasting, "forecast_demand", stop)
    exports_path = get_table_path(odd_folder, "export_lines")
    subset_path = str(tmp_path / "fewer.parquet")
    initial_files = clean_then_crash(exports_path)
    assert initial_files and clean_then_crash(exports_path) == initial_files
    (tmp_path / "out/history/_SUCCESS").unlink()
    rebuilt_files = clean_then_crash(exports_path)
    assert rebuilt_files != initial_files
    spark.read.parquet(exports_path).where("seq > 0").write.parquet(subset_path)
    assert clean_then_crash(subset_path) != rebuilt_files


def test_weekly_refresh_resumes_at_first_incomplete_stage(
    spark, odd_folder, tmp_path, monkeypatch, stored_frames
):
    initial_df = read_table(spark, odd_folder, "sales_history")
    exports_df = read_table(spark, odd_folder, "export_lines")

    def run_refresh(input_df):
        history = open_history(spark, str(tmp_path / "history"), initial_df)
        return weekly.run_weekly_refresh(
            history, input_df, MONDAY, str(tmp_path / "out"), SMALL_MODEL_SETTINGS
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(weekly, "forecast_table", stop)
        run_refresh(exports_df.where("seq < 900"))
    files_at_crash = list_data_files(tmp_path)
    overview = collect_rows(run_refresh(exports_df.where("seq < 900")))
    completed_files = list_data_files(tmp_path)
    assert (
        set(completed_files) - set(files_at_crash)
        == set(list_data_files(tmp_path / "out/forecast"))
        != set()
    )

    stored_frames.clear()
    assert_same_rows(run_refresh(exports_df.where("seq < 900")), overview)
    assert list_data_files(tmp_path) == completed_files and not stored_frames
    run_refresh(exports_df)
    assert not set(list_data_files(tmp_path / "out")) & set(completed_files)


def test_reloaded_models_produce_same_forecast(spark, sales, tmp_path):
    settings = replace(SMALL_MODEL_SETTINGS, cap_factor=0.5)
    path = str(tmp_path / "models")
    with pytest.raises(MissingOutputError, match="no saved models"):
        load_model(spark, path)
    forecaster = two_stage.fit(normalize_history(sales), settings=settings)
    save_model(forecaster.model, path)
    (tmp_path / "models/version-000002/classifier").mkdir(parents=True)

    new_product_df = table(
        spark, [(-1, "north", at("2024-08-20"), "AAA1", "New", 5.0)], "sales_history"
    )
    forecast_df = forecasting.forecast_from_saved_models(
        sales.union(new_product_df), path, MONDAY, MONDAY
    )
    expected_df = forecaster.forecast(MONDAY, MONDAY).select(
        "pno", "pno_encoded", "predicted_quantity"
    )
    actual_df = forecast_df.select("pno", "saved_code", "predicted_quantity")
    assert_same_rows(actual_df, [*collect_rows(expected_df), ("AAA1", None, None)])

    for artifact in ("regressor/data", "manifest"):
        (tmp_path / "models/version-000001" / artifact / "_SUCCESS").unlink()
        with pytest.raises(MissingOutputError, match="partly saved"):
            load_model(spark, path)


def test_forecast_tolerates_quantity_overflow(spark):
    lines = [(f"2024-10-{day:02d}", "AAA1", "Rice", 4.0) for day in range(1, 28)]
    history_df = make_history_df(
        spark, [("2024-09-01", "AAA1", "Rice", float("9" * 400)), *lines]
    )
    forecast_df = two_stage.fit(history_df, settings=SMALL_MODEL_SETTINGS).forecast(
        MONDAY, MONDAY
    )
    assert collect_rows(forecast_df.select("pno", "predicted_quantity")) == [
        ("AAA1", 4.0)
    ]
