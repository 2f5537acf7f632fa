"""Sharding by contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are adjacent on the curve are close in every dimension. Each shard therefore covers a
narrow range of each column, so a filter on any of them can prune most shards, and most row groups
within a file.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import named
from shelfcast.llm.frames import prepare_workers
from shelfcast.operators.blocks import sum_before, with_running_totals
from shelfcast.operators.numbering import with_row_numbers

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``points``, on a grid with 2**bits cells per side.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(points.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_quantile_bins(
    df: DataFrame, dimension: str, row_count: int, bits: int
) -> pa.Table:
    """Bin values by mid-rank and return the ``lowest`` value of each non-empty bin (``cell``)."""
    counts = df.groupBy(named(dimension).alias("value")).agg(F.count("*").alias("rows"))
    ranked = with_running_totals(
        counts, [], ["value"], {"before": sum_before(F.col("rows"))}
    )
    bin_id = F.floor((F.col("before") + F.col("rows") / 2) / row_count * 2**bits)
    bins = ranked.where(F.col("value").isNotNull()).groupBy(bin_id.alias("cell"))
    return bins.agg(F.min("value").alias("lowest")).toArrow().sort_by("cell")


def _bucketize(values: pa.Array, scale: pa.Table) -> np.ndarray:
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    indices = np.searchsorted(scale["lowest"].to_numpy(), non_null, "right") - 1
    bin_ids = np.zeros(len(values), np.int64)
    bin_ids[values.is_valid().to_numpy(zero_copy_only=False)] = scale[
        "cell"
    ].to_numpy()[indices]
    return bin_ids


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    bits: int = 10,
) -> DataFrame:
    """Add or replace the ``curve_index``, ``shard`` and ``slot`` columns.

    Shards are consecutive ranges of the curve whose sizes differ by at most one row. ``slot`` is
    the zero-based row number within a shard. Rows with the same curve index are ordered by ``key``
    and may span shards, so a dominant value skews neither shards nor tasks. Nulls sort first, and
    duplicate rows each get their own slot. The table is shuffled once, but the dimension columns
    are scanned several times.

    Args:
        df: The table to shard.
        dimensions: Numeric, string, date or time columns to cluster by.
        num_shards: Number of shards to create.
        key: Tie-breaker column.
        bits: Each dimension is split into 2**bits quantile bins of roughly equal row count.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "sharding needs a shard, 1 to 16 bits a dimension and 63 bits at most"
        )
    prepare_workers(df.sparkSession)
    row_count = max(df.count(), 1)
    bin_tables = [
        _compute_quantile_bins(df, dimension, row_count, bits)
        for dimension in dimensions
    ]

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array(list(map(_bucketize, columns, bin_tables))), bits)
        )

    passthrough_columns = [
        name for name in df.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    indexed = df.select(
        F.struct(*map(named, passthrough_columns)).alias("row"),
        named(key).alias("key"),
        curve_index(*map(named, dimensions)).alias("curve_index"),
    )
    ranked = with_row_numbers(indexed, "rank", ["curve_index", "key"], 0, row_count)
    shard = F.call_function("div", F.col("rank") * num_shards, F.lit(row_count))
    first_rank = F.call_function(
        "div", shard * row_count + num_shards - 1, F.lit(num_shards)
    )
    slot = F.col("rank") - first_rank
    return ranked.select(
        "row.*", "curve_index", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and the ``min`` and ``max`` of each dimension, for pruning."""
    bounds = [
        F.struct(
            F.min(named(name)).alias("min"), F.max(named(name)).alias("max")
        ).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard and sorted by slot.

    Large shards are written by several tasks. Fails if ``path`` already exists.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
