"""The weekly job: merge new exports, then refresh the best-seller ranking and the forecast."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.jobs.cleaning import quarantine
from shelfcast.jobs.forecasting import forecast_table
from shelfcast.jobs.history import upsert_exports
from shelfcast.jobs.resume import fingerprint, run_once
from shelfcast.operators.history import normalize_history
from shelfcast.operators.overview import get_current_products
from shelfcast.operators.ranking import top_products
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources import storage
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.stored_table import StoredTable


def run_weekly_refresh(
    history: StoredTable,
    exports: DataFrame,
    monday: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge exports into a stored history, publish the week's results, and return an overview.

    Writes ``quarantine``, ``best_sellers`` and ``forecast`` under the output folder. Stages already
    completed for the same input are skipped, so an interrupted run resumes where it left off.
    """
    if monday.weekday() != 0:
        raise ValueError(f"{monday} is not a Monday")
    spark = history.spark
    quarantine_path = f"{output_folder}/quarantine"
    ranking_path = f"{output_folder}/best_sellers"
    files = ForecastFiles.under(f"{output_folder}/forecast")
    storage.require_disjoint_paths(
        spark, [quarantine_path, ranking_path, *files.folders], [history.path]
    )

    exports_digest = fingerprint(exports)
    run_once(
        spark,
        [quarantine_path],
        exports_digest,
        partial(quarantine, exports, quarantine_path),
    )
    if not history.has(exports_digest):
        upsert_exports(history, exports, label=exports_digest)

    merged = normalize_history(history.read())
    version = history.version()
    write_ranking = partial(
        storage.create_overwrite_writer(top_products(merged), ranking_path).save,
        format="parquet",
    )
    run_once(spark, [ranking_path], version, write_ranking)
    write_forecast = partial(forecast_table, merged, monday, monday, files, settings)
    run_once(spark, files.folders, (version, monday, settings), write_forecast)
    return (
        get_current_products(merged, spark.read.parquet(ranking_path))
        .select("pno", "product_name", "is_active", "six_month_qty", "sales_rank")
        .join(files.read(spark).select("pno", "predicted_quantity"), "pno", "left")
    )
