"""Streaming query that answers forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.requests import build_responses, summarize_store_forecasts
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.running import start_deduplicated_batches

_ANSWER_SCHEMA = "request_id bigint, status string, mondays int, products bigint, total_quantity double"


def _open_answer_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/answers", _ANSWER_SCHEMA)


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the answers written so far by ``start_answering_requests``."""
    return _open_answer_table(spark, folder).read()


def start_answering_requests(
    requests_df: DataFrame,
    stores_df: DataFrame,
    quantities_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one answer per request_id to the ``answers`` table, without fitting a model.

    ``quantities_df`` holds a weekly predicted_quantity per store and product. It is aggregated per
    store once, when the stream starts.
    """
    table = _open_answer_table(requests_df.sparkSession, folder)
    store_forecasts_df = materialize(
        summarize_store_forecasts(stores_df, quantities_df)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not table.has(label):
            table.append(build_responses(batch_df, store_forecasts_df), label)

    return start_deduplicated_batches(
        requests_df, process_batch, f"{folder}/checkpoint", trigger_interval
    )
