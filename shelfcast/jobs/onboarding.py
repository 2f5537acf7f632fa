"""Onboarding of exports with undeclared date formats."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.cleaning import clean_sales
from shelfcast.jobs.forecasting import forecast_table
from shelfcast.operators.free_dates import AUTO_DATE_FORMATS, parse_date_column
from shelfcast.operators.history import normalize_history
from shelfcast.operators.overview import build_product_overview
from shelfcast.operators.ranking import top_products
from shelfcast.settings import DEFAULT_SETTINGS, ForecastSettings
from shelfcast.sources import storage
from shelfcast.sources.csv_files import read_exports
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_OVERVIEW_SCHEMA = (
    "pno string, product_name string, lines bigint, first_sold_at timestamp_ntz, "
    "last_sold_at timestamp_ntz, six_month_qty double, sales_rank int, is_active boolean, "
    "predicted_quantity double"
)


def onboard_exports(
    spark: SparkSession,
    export_path: str,
    monday: date,
    output_folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish ``history``, ``best_sellers`` and ``forecast``, and return a product overview.

    The number of unparseable dates is logged. If no date can be parsed, the result is empty and
    existing output is left unchanged.
    """
    if monday.weekday() != 0:
        raise ValueError(f"{monday} is not a Monday")
    history_path = f"{output_folder}/history"
    ranking_path = f"{output_folder}/best_sellers"
    files = ForecastFiles.under(f"{output_folder}/forecast")
    storage.require_disjoint_paths(
        spark, [history_path, ranking_path, *files.folders], [export_path]
    )

    parsed = parse_date_column(
        read_exports(spark, export_path), "date_text", AUTO_DATE_FORMATS
    )
    row_count, dated_count = parsed.agg(F.count("*"), F.count("date_text")).first()
    if dated_count < row_count:
        log.warning(
            "The dates of %d of %d export rows cannot be read",
            row_count - dated_count,
            row_count,
        )
    if row_count and not dated_count:
        log.error("No date can be read, so any earlier forecast stays in place")
        return create_literal_df(spark, [], _OVERVIEW_SCHEMA)

    lines = clean_sales(
        spark, export_path, history_path, AUTO_DATE_FORMATS, numbered=True
    )
    line_id = F.col("row_no").alias("line_id")
    history = materialize(
        normalize_history(lines.select(line_id, "sold_at", "pno", "memo", "qty"))
    )
    storage.create_overwrite_writer(top_products(history), ranking_path).save(
        format="parquet"
    )
    forecast = forecast_table(history, monday, monday, files, settings).rows
    overview = build_product_overview(history, spark.read.parquet(ranking_path))
    return overview.join(forecast.select("pno", "predicted_quantity"), "pno", "left")
