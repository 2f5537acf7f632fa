"""Shared helpers for starting streaming queries and applying each micro-batch exactly once.

No query uses a watermark, because a sale may arrive months late and must still be counted.
Each stores its checkpoint and tables in one folder, and resumes from there after a restart.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.stored_table import StoredTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 5


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any config keys the session has not set."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def start_append_stream(
    stream_df: DataFrame, path: str, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics.

    ``trigger_interval`` is a duration such as ``"1 minute"``. If it is None, the query processes
    all available data and stops.
    """
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(
        stream_df.sparkSession, writer, checkpoint_path, trigger_interval
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch of new or updated rows and a batch label.

    The label is stable across replays, so it can be used as an idempotency key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A query may run for months, so clean up scratch tables after every batch.
        with scratch_scope():
            batch_fn(batch_df, f"batch{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(
        stream_df.sparkSession, writer, checkpoint_path, trigger_interval
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def merge_partial_aggregates(
    table: StoredTable,
    partials_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge a batch's partial aggregates into the table by key, unless already committed.

    Batches are pre-aggregated before the merge, so a hot key costs no more than any other.
    """
    if table.has(label):
        return
    partials_df = materialize(partials_df)
    keys_df = partials_df.select(*table.key)

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        matched_df = existing_df.join(keys_df, table.key, "left_semi")
        merged_df = merge_fn(matched_df.unionByName(partials_df)).select(
            *existing_df.columns
        )
        return merged_df.unionByName(existing_df.join(keys_df, table.key, "left_anti"))

    table.update(keys_df, merge_with_existing, label)


@dataclass(frozen=True)
class PartialAggregateTable:
    """A merge-on-read table of partial aggregates, for keys with no partition locality.

    A batch touches products across the whole catalogue, so it appends its partial aggregates
    without reading existing data. Every ``merge_every`` batches, ``merge`` compacts the table.
    """

    table: StoredTable
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = 64

    def read(self) -> DataFrame:
        """Return the merged aggregates of all committed batches."""
        return self.merge(self.table.read())

    def add(self, partials_df: DataFrame, label: str) -> None:
        """Write a batch's partial aggregates, unless the batch is already committed."""
        if self.table.has(label):
            return
        if len(self.table.version()) < self.merge_every:
            self.table.append(partials_df, label)
        else:
            self.table.replace(
                self.merge(self.table.read().unionByName(partials_df)), label
            )


def start_deduplicated_batches(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but deduplicate rows across all batches.

    Built-in streaming deduplication shuffles every duplicate, so a line redelivered millions of
    times would overload one task. An aggregation combines duplicates map-side instead. It tracks
    the first and last batch time of each row, and a row is new if the two are equal.
    """
    batch_time = F.col("_batch_time")
    flagged_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
    )

    def process_new_rows(batch_df: DataFrame, label: str) -> None:
        # Materialize so the state store is updated exactly once, whatever ``batch_fn`` reads.
        batch_fn(materialize(batch_df.where("_is_new").drop("_is_new")), label)

    return start_foreach_batch(
        flagged_df, process_new_rows, checkpoint_path, trigger_interval
    )
