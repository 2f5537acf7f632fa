"""Entry points of the two-stage forecast. Each publishes its forecast as CSV and JSON."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.jobs.cleaning import clean_sales
from shelfcast.jobs.history import history_at
from shelfcast.jobs.resume import fingerprint, run_once
from shelfcast.models import two_stage
from shelfcast.models.saving import load_model, save_model
from shelfcast.operators import cleaning
from shelfcast.operators.history import normalize_history
from shelfcast.schemas import get_forecast_headers
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources import storage
from shelfcast.sources.csv_files import read_exports
from shelfcast.sources.forecast_files import FORMATS, ForecastFiles
from shelfcast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedForecast:
    """Forecast rows, with the input's latest sale time and its active and undated line counts."""

    rows: DataFrame
    latest_sale: datetime | None
    active_lines: int
    undated_lines: int


def _to_ordered_history(
    table: DataFrame, key: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Normalize a table to the history schema. Without line_id, row order breaks timestamp ties."""
    if "line_id" in table.columns and not date_formats:
        return normalize_history(table, key)
    if "line_id" not in table.columns:
        table = table.withColumn("line_id", F.monotonically_increasing_id())
    history = normalize_history(table, key, date_formats)
    return materialize(history.select("line_id", "sold_at", key, "memo", "qty"))


def forecast_table(
    table: DataFrame,
    start: date,
    end: date,
    files: ForecastFiles,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    has_copies: bool = False,
    keep_if_undated: bool = False,
) -> PublishedForecast:
    """Forecast every Monday from start through end from a table with typed or string dates.

    If the table has lines but none has a date, date parsing probably failed. With
    ``keep_if_undated``, the resulting empty forecast does not overwrite an existing one.
    """
    spark = table.sparkSession
    files.require_writable(spark)
    with scratch_scope():
        history = _to_ordered_history(table, files.key)
        forecaster = two_stage.fit(history, files.key, settings, has_copies)
        active = forecaster.active
        forecast = forecaster.forecast(start, end)
        all_undated = active.undated_lines and not active.dated_lines
        if all_undated and keep_if_undated and storage.is_complete(spark, files.json):
            log.error("No date can be read, so the earlier forecast stays in place")
            rows = forecast.select(*get_forecast_headers(files.key)).limit(0)
        else:
            rows = files.write(forecast)
    return PublishedForecast(
        rows, active.anchor, active.active_lines, active.undated_lines
    )


def forecast_demand(
    spark: SparkSession,
    history_path: str,
    start: date,
    end: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    date_formats: Sequence[str] = (),
) -> PublishedForecast:
    """Forecast from a stored, CSV or Parquet history into the subfolders ``csv`` and ``json``."""
    files = ForecastFiles.under(output_folder)
    storage.require_disjoint_paths(spark, files.folders, [history_path])
    with scratch_scope():
        history = history_at(spark, history_path, date_formats=date_formats)
        return forecast_table(
            history, start, end, files, settings, keep_if_undated=True
        )


def forecast_by_sku(
    table: DataFrame,
    start: date,
    end: date,
    csv_path: str,
    json_path: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    date_formats: Sequence[str] = (),
) -> PublishedForecast:
    """Forecast from a point-of-sale feed keyed by SKU, without deduplicating its rows."""
    files = ForecastFiles(csv_path, json_path, key="sku")
    with scratch_scope():
        history = _to_ordered_history(table, files.key, date_formats)
        return forecast_table(
            history, start, end, files, settings, has_copies=True, keep_if_undated=True
        )


def clean_and_forecast(
    spark: SparkSession,
    export_path: str,
    start: date,
    end: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    date_formats: Sequence[str] = (),
) -> PublishedForecast:
    """Clean exports into the CSV ``history`` folder, then forecast from the saved history.

    A complete history written by a previous run from the same exports is reused. If the history
    would be empty only because of unparseable dates, an existing forecast is preserved and the
    history is not written.
    """
    history_path = f"{output_folder}/history"
    files = ForecastFiles.under(output_folder)
    storage.require_disjoint_paths(spark, files.folders, [export_path])
    exports = read_exports(spark, export_path)
    if (
        storage.is_complete(spark, files.json)
        and cleaning.clean(exports, date_formats).isEmpty()
    ):
        undated = cleaning.clean_without_dates(exports).withColumn(
            "sold_at", timestamp_ntz_literal(None)
        )
        if not undated.isEmpty():
            return forecast_table(
                undated, start, end, files, settings, keep_if_undated=True
            )
    write_history = partial(clean_sales, spark, export_path, history_path, date_formats)
    run_once(
        spark, [history_path], (fingerprint(exports), *date_formats), write_history
    )
    return forecast_demand(spark, history_path, start, end, output_folder, settings)


def train_models(
    table: DataFrame,
    model_path: str,
    key: str = "pno",
    settings: ForecastSettings = DEFAULT_SETTINGS,
    date_formats: Sequence[str] = (),
) -> None:
    """Fit both models and save them together with the product index."""
    with scratch_scope():
        history = _to_ordered_history(table, key, date_formats)
        save_model(two_stage.fit(history, key, settings).model, model_path)


def forecast_from_saved_models(
    table: DataFrame,
    model_path: str,
    start: date,
    end: date,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Forecast every active product with saved models; see ``two_stage.forecast_with``."""
    model = load_model(table.sparkSession, model_path)
    history = _to_ordered_history(table, model.key, date_formats)
    return two_stage.forecast_with(model, history, start, end)


def publish_by_store(forecast: DataFrame, csv_path: str, json_path: str) -> DataFrame:
    """Publish a multi-store forecast and return the rows read back, tagged with file_format.

    CSV cannot distinguish an empty product name from null, so both formats store either as null.
    """
    spark = forecast.sparkSession
    files = ForecastFiles(csv_path, json_path)
    files.write(forecast.replace("", None, ["product_name"]), by_store=True)
    csv_df, json_df = (
        files.read(spark, file_format, by_store=True).select(
            F.lit(file_format).alias("file_format"),
            "store",
            *get_forecast_headers(files.key),
        )
        for file_format in FORMATS
    )
    return csv_df.unionByName(json_df)
