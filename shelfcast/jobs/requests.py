"""Processing of store forecast requests. Each store is forecast from its own lines only."""

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.errors import UnknownStoreError
from shelfcast.jobs.forecasting import forecast_table
from shelfcast.jobs.history import read_stored_history
from shelfcast.jobs.resume import content_digest, is_done, run_once
from shelfcast.operators.forecast import explode_mondays
from shelfcast.operators.history import normalize_history, of_store
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.numbering import with_row_numbers
from shelfcast.operators.overview import get_current_products
from shelfcast.operators.ranking import top_products
from shelfcast.operators.requests import (
    OK,
    get_latest_request_per_store,
    validate_requests,
)
from shelfcast.parallel import run_together
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources import storage
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.scratch import materialize, materialize_all
from shelfcast.sources.tables import create_literal_df

_ANSWER_SCHEMA = (
    "store string, request_id bigint, forecast_date date, pno string, product_name string, "
    "predicted_quantity double"
)
_NUMBER_SCHEMA = "store string, request_no int"
_STORES_PER_BATCH = 60


def forecast_store(
    history: DataFrame,
    stores: DataFrame,
    store: str,
    start: date,
    end: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast one store from ``stores`` into its own subfolders and return the saved records."""
    if of_store(stores, store).isEmpty():
        raise UnknownStoreError(f"unknown store: {store!r}")
    files = ForecastFiles.under(output_folder).of_store(store)
    forecast_table(of_store(history, store), start, end, files, settings)
    return files.read(history.sparkSession).select(F.lit(store).alias("store"), "*")


def build_store_outlook(
    history_path: str,
    stores: DataFrame,
    store: str,
    start: date,
    end: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank and forecast one store from the stored history, reading only that store's files.

    Returns one row per Monday and product that is active or a best seller in the store.
    """
    spark = stores.sparkSession
    storage.require_disjoint_paths(
        spark, ForecastFiles.under(output_folder).folders, [history_path]
    )
    lines = normalize_history(of_store(read_stored_history(spark, history_path), store))
    forecast = forecast_store(lines, stores, store, start, end, output_folder, settings)
    detail_columns = [
        "product_name",
        "is_active",
        "lines",
        "six_month_qty",
        "sales_rank",
    ]
    products = get_current_products(lines, top_products(lines)).select(
        "pno", *detail_columns
    )
    return (
        explode_mondays(products, start, end)
        .join(forecast.drop("store", "product_name"), ["forecast_date", "pno"], "left")
        .select(F.lit(store).alias("store"), "*")
    )


def _iter_request_batches(requests: DataFrame) -> Iterator[list[Row]]:
    """Yield bounded batches from a materialized table of 0-based ``request_no`` and ``request``."""
    for offset in range(0, requests.count(), _STORES_PER_BATCH):
        in_batch = F.col("request_no").between(offset, offset + _STORES_PER_BATCH - 1)
        yield requests.where(in_batch).collect()


def forecast_requested_stores(
    history: DataFrame,
    requests: DataFrame,
    stores: DataFrame,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast every store over the range of its latest valid request, and return all records.

    Rejected requests go to the Parquet table ``refused``, with their status as the reason. A store
    whose forecast was already written for the same request, lines and settings is not refitted.
    The history is scanned twice regardless of the number of stores: once to compute their digests,
    and once to partition the lines of pending stores by request. Stores are processed in batches
    to bound memory use and query plan size. A failure is raised once its batch has finished.
    """
    spark = history.sparkSession
    validated = materialize(validate_requests(requests, stores))
    rejected = validated.where(F.col("status") != OK)
    storage.create_overwrite_writer(rejected, f"{output_folder}/refused").save(
        format="parquet"
    )
    digests = history.groupBy("store").agg(
        content_digest(history.columns).alias("history_digest")
    )
    latest = materialize(
        get_latest_request_per_store(validated).join(digests, "store", "left")
    )
    numbered = with_row_numbers(latest, "request_no", ["store"], start=0)
    accepted = materialize(
        numbered.select("request_no", F.struct(*latest.columns).alias("request"))
    )

    def get_output_files(request: Row) -> ForecastFiles:
        return ForecastFiles.under(output_folder).of_store(request.store)

    def find_pending_requests(batch: list[Row]) -> DataFrame:
        rows = [
            (request.store, request_no)
            for request_no, request in batch
            if not is_done(
                spark, get_output_files(request).folders, (request, settings)
            )
        ]
        return create_literal_df(spark, rows, _NUMBER_SCHEMA)

    pending = materialize_all(
        spark,
        map(find_pending_requests, _iter_request_batches(accepted)),
        _NUMBER_SCHEMA,
    )
    partitioned_history = materialize(
        join_lookup(history, pending, ["store"]), partition_by="request_no"
    )

    def process_request(request_no: int, request: Row) -> DataFrame:
        files = get_output_files(request)
        lines = partitioned_history.where(F.col("request_no") == request_no)
        write_forecast = partial(
            forecast_table, lines, request.first_day, request.last_day, files, settings
        )
        run_once(spark, files.folders, (request, settings), write_forecast)
        request_id = F.lit(request.request_id).cast("long").alias("request_id")
        return files.read(spark).select(
            F.lit(request.store).alias("store"), request_id, "*"
        )

    def process_batch(batch: list[Row]) -> DataFrame:
        forecasts = run_together(
            spark, [partial(process_request, *row) for row in batch]
        )
        return reduce(DataFrame.unionByName, forecasts)

    return materialize_all(
        spark, map(process_batch, _iter_request_batches(accepted)), _ANSWER_SCHEMA
    )
