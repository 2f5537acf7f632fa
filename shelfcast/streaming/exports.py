"""Streaming queries that clean and upsert raw export rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.history import open_history, upsert_exports
from shelfcast.operators.cleaning import clean, get_rejected_rows
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.running import start_append_stream, start_foreach_batch


def clean_continuously(
    exports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid rows to ``history``, and rejected rows with their outcome to ``quarantine``."""
    output_streams = {
        "history": clean(exports),
        "quarantine": get_rejected_rows(exports).withColumnRenamed("reason", "outcome"),
    }
    return [
        start_append_stream(
            df, f"{folder}/{name}", f"{folder}/checkpoint/{name}", every
        )
        for name, df in output_streams.items()
    ]


def open_history_table(
    spark: SparkSession, folder: str, initial_df: DataFrame | None = None
) -> StoredTable:
    """Open the target table of ``start_history_upsert``, seeding it from ``initial_df``."""
    return open_history(spark, f"{folder}/history", initial_df)


def start_history_upsert(
    exports: DataFrame,
    history_table: StoredTable,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert exports into the history, keeping each line's latest version in any arrival order."""
    return start_foreach_batch(
        exports, partial(upsert_exports, history_table), checkpoint_path, every
    )
