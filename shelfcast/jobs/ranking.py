"""Best-seller ranking from a history or directly from raw exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.cleaning import clean_sales
from shelfcast.operators import ranking
from shelfcast.operators.history import normalize_history
from shelfcast.settings import RANKING_MONTHS, RANKING_SIZE
from shelfcast.sources.csv_files import read_history
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def top_products(
    table: DataFrame,
    size: int = RANKING_SIZE,
    months: int = RANKING_MONTHS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rank products in a history with typed or string dates; warn about missing or invalid ones."""
    history = normalize_history(table, date_formats=date_formats)
    if date_formats:
        # Ranking reads the dates several times, and parsing them is its main cost.
        history = materialize(history.select("sold_at", "pno", "memo", "qty"))
    if undated_count := history.where(F.col("sold_at").isNull()).count():
        log.warning("Excluded %d lines with a missing or invalid date", undated_count)
    return ranking.top_products(history, size, months)


def clean_and_rank_products(
    spark: SparkSession,
    export_path: str,
    history_path: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean exports into a CSV history, then rank products from the saved history."""
    clean_sales(spark, export_path, history_path, date_formats)
    return ranking.top_products(read_history(spark, history_path, ordered=False))
