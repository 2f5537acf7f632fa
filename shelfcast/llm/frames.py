"""Shared helpers for running Arrow batch functions, joining by id and sampling DataFrames."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.columns import named
from shelfcast.llm.arrays import sizes_to_offsets

ColumnArrays = Sequence[np.ndarray | pa.Array]
"""The return type of a batch function: one array per field of its output schema."""

# A batch function uses a few dozen times its input size in memory, so slice batches to this size.
_SLICE_BYTES = 2**20
# The JVM and the Python worker each hold a few copies of a batch outside the executor heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
# Broadcasting a million rows with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000
# Number of 64-bit Bloom filter blocks. Gives a 5% false positive rate at ten million ids.
_FILTER_CELLS = 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and let workers import this package.

    The package must be installed on a cluster, but a local session can run it from a checkout.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            [project_root, *filter(None, paths)]
        )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS at the end of a task.

    An executor keeps idle workers for each type of Python function, and each would otherwise stay
    at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def make_batch_builder(schema: str) -> Callable[[ColumnArrays], pa.RecordBatch]:
    """Return a function that builds a record batch with the given Spark schema from arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: ColumnArrays) -> pa.RecordBatch:
        arrays = [
            pa.array(column).cast(dtype)
            for column, dtype in zip(columns, arrow_schema.types)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def _iter_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each. An oversized row gets its own slice."""
    if pa.types.is_list(column.type):
        sizes = column.value_lengths().fill_null(0).to_numpy().astype(np.int64) * 8
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least ``rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to the Arrow batches of each partition, producing any number of rows."""
    prepare_workers(rows.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, compute(batches))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice batches by the byte size of their last column, and yield each slice's columns."""
    for batch in batches:
        for row_slice in _iter_slices(batch.columns[-1], slice_bytes):
            yield batch[row_slice].columns


def map_slices(
    rows: DataFrame,
    compute: Callable[..., ColumnArrays],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of rows, producing any number of rows.

    The last column's byte size bounds each slice. ``compute`` takes one Arrow array per column.
    """
    return map_partitions(
        rows,
        lambda batches: starmap(compute, slice_batches(batches, slice_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
    size: int,
) -> DataFrame:
    """Group by a numeric ``key`` and apply ``compute`` to about ``size`` rows at a time.

    Groups are never split across calls. Batching avoids the overhead of one call per small group.
    The caller must ensure that no group is large.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        remainder = []
        for batch in batches:
            batch = pa.concat_batches([*remainder, batch])
            keys, start = batch[key].to_numpy(), 0
            while start + size < len(keys) and keys[start + size] != keys[-1]:
                end = np.searchsorted(keys, keys[start + size], "right")
                yield compute(batch[start:end])
                start = end
            remainder = [batch[start:]]
        yield from map(compute, remainder)

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], ColumnArrays],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from one string or array column, without a shuffle.

    Existing columns with the same names are replaced. All other columns stay in the JVM.
    """
    prepare_workers(rows.sparkSession)
    build_batch = make_batch_builder(schema)
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def compute_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for row_slice in _iter_slices(column, slice_bytes):
                yield build_batch(compute(column[row_slice])).to_struct_array()
        release_memory()

    passthrough_cols = [
        named(name) for name in rows.columns if name.lower() not in output_schema.names
    ]
    # Wrapping the UDF in a generator stops Spark from re-evaluating it for each filter on its output.
    return rows.select(*passthrough_cols, F.inline(F.array(compute_udf(input_col))))


def _extract_six_bits(number: Column, start: int) -> Column:
    return F.shiftright(number, start).bitwiseAND(63).cast("int")


def join_by_id(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table by id. Supports inner and left_anti.

    If the lookup table's row count is small, it is broadcast to avoid a shuffle. Otherwise a Bloom
    filter of its ids is broadcast, and only the rows that pass it are shuffled. The filter has a
    fixed size, so more ids raise the false positive rate but never change the result.
    """
    if lookup_df.count() <= MAX_BROADCAST_IDS:
        return rows.join(F.broadcast(lookup_df), on, how)
    id_hash = F.xxhash64(F.col(on).cast("long"))
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, _extract_six_bits(id_hash, start))
        for start in (46, 52, 58)
    ]
    cell = F.pmod(id_hash, F.lit(_FILTER_CELLS))
    bits = reduce(lambda a, b: a.bitwiseOR(b), masks)
    bloom_df = F.broadcast(
        lookup_df.groupBy(cell.alias("_cell")).agg(F.bit_or(bits).alias("_bits"))
    )
    might_contain = (cell == F.col("_cell")) & (F.col("_bits").bitwiseAND(bits) == bits)
    joined_df = rows.join(bloom_df, might_contain, "left_semi").join(lookup_df, on, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(rows.join(bloom_df, might_contain, "left_anti"))
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` ids labelled 0 or 1.

    Ids are sampled by hash, so the result does not depend on partitioning or row order. An id with
    both labels is labelled 1.
    """
    if max_rows > MAX_BROADCAST_IDS:
        raise ValueError(f"a training sample has at most {MAX_BROADCAST_IDS} rows")
    label_value = named(label).try_cast("int")
    valid_labels_df = labels.where(label_value.isin(0, 1))
    # Downsample first to bound the input of the single task that merges the per-partition top-k.
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels_df = (
        valid_labels_df.where(
            uniform_hash <= 4 * max_rows / max(valid_labels_df.count(), 1)
        )
        .groupBy("doc_id")
        .agg(F.max(label_value).alias("label"))
        .orderBy(uniform_hash, "doc_id")
        .limit(max_rows)
    )
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return sample_df.select("doc_id", "label", sanitized_text())
