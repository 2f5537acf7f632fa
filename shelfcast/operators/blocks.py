"""Skew-resistant window functions that split large groups across tasks.

A window partitioned by product puts all lines of the best seller in a single task, and an
unpartitioned window does the same with the whole table. Random salting does not work because row
order must be preserved. Instead, large groups are range-partitioned into *blocks* at sampled cut
points, and the block index is used as the salt. Every other group is a single block. Windows run
per group and block, and each block needs little data from the others: an aggregate or a few
neighbouring rows. Sampling affects only the partitioning, never the results.

Group columns must not be null. Sort order is ascending; negate a number to sort it descending.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.columns import with_pushdown_barrier, named
from shelfcast.operators.lookup import fits_broadcast
from shelfcast.sources.scratch import checkpoint

MIN_BLOCK_ROWS_SETTING = "spark.shelfcast.minBlockRows"

_MIN_BLOCK_ROWS = 20_000
_TARGET_BLOCK_ROWS = 4_000_000
# Blocks are hash-partitioned, so many blocks per task are needed to balance the load.
_BLOCKS_PER_TASK = 32
_SAMPLES_PER_BLOCK = 16
# Limits the size of the sample and of the broadcast cut points and totals.
_MAX_BLOCKS = 65_536
# Approximate number of rows that can be sorted within the CPU cache.
_SORTED_ROWS = 250_000
_FAN_OUT_BITS = 4
_FAN_OUT = 2**_FAN_OUT_BITS


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _choose_block_size(spark: SparkSession, row_count: int) -> int:
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS)))
    target_rows = min(
        row_count // (_BLOCKS_PER_TASK * _get_shuffle_partitions(spark)),
        _TARGET_BLOCK_ROWS,
    )
    return max(target_rows, min_rows, row_count // _MAX_BLOCKS)


def _compute_sample_stride(block_rows: int, overlap: int) -> int:
    """Return the number of sampled rows between consecutive cut points."""
    return max(min(_SAMPLES_PER_BLOCK, block_rows), overlap + 1)


class _BlockPartitioner:
    """Range-partitions a table's groups into blocks. A group's block n + 1 starts at cut point n.

    A cut point's ``at`` field is the sort key of an actual row. Its ``overlap_at`` field is the
    sort key ``overlap`` sampled rows earlier, so at least that many rows lie between the two.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[Column | str],
        row_count: int | None,
        overlap: int = 0,
        estimate_count: bool = False,
    ):
        self._group = list(group)
        self._position = F.struct(*order)
        self._most_cuts = 0
        self._sampled_share = 1.0
        if estimate_count:
            # Sample at the rate the smallest block size needs, then downsample for larger blocks.
            min_block_rows = _choose_block_size(df.sparkSession, 0)
            self._sampled_share = min(
                1.0, _compute_sample_stride(min_block_rows, overlap) / min_block_rows
            )
            df = checkpoint(
                df.select(*group, *order).sample(self._sampled_share, seed=0)
            )
            row_count = round(df.count() / self._sampled_share)
        self._row_count = df.count() if row_count is None else row_count
        block_rows = _choose_block_size(df.sparkSession, self._row_count)
        if self._row_count >= 2 * block_rows:
            self._cuts = checkpoint(self._sample_cuts(df, block_rows, overlap))
            self._most_cuts = self._cuts.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def _sample_cuts(self, df: DataFrame, block_rows: int, overlap: int) -> DataFrame:
        stride = _compute_sample_stride(block_rows, overlap)
        sample = F.col("sample")

        def build_cut_point(index: Column) -> Column:
            return F.struct(
                sample[index].alias("at"), sample[index - overlap].alias("overlap_at")
            )

        indexes = F.sequence(F.lit(stride), F.size(sample) - 1, F.lit(stride))
        return (
            df.sample(min(1.0, stride / block_rows / self._sampled_share), seed=0)
            .groupBy(*self._group)
            .agg(F.sort_array(F.collect_set(self._position)).alias("sample"))
            .where(F.size(sample) >= 2 * stride)
            .select(*self._group, F.transform(indexes, build_cut_point).alias("_cuts"))
        )

    @property
    def are_needed(self) -> bool:
        """Whether any group is large enough to be split into blocks."""
        return self._most_cuts > 0

    def _nodes(self, step: int) -> DataFrame:
        """Build one search tree level: cut points ``step`` blocks apart, from each ``_block``."""

        def build_node(first: Column) -> Column:
            indexes = F.sequence(first - 1, first - 1 + _FAN_OUT * step, F.lit(step))
            cut_points = F.transform(indexes, lambda index: F.get("_cuts", index))
            return F.struct(first.alias("_block"), cut_points.alias("_cuts"))

        first_blocks = F.sequence(F.lit(0), F.size("_cuts"), F.lit(_FAN_OUT * step))
        return self._cuts.select(
            *self._group, F.inline(F.transform(first_blocks, build_node))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_block`` and, for large groups, the nearby ``_cuts`` and the index ``_place``.

        Blocks are looked up in a broadcast search tree, so a row never holds more than one node's
        cut points.
        """
        cut_index = F.col("_place")
        df = df.withColumn(
            "_block", with_pushdown_barrier(F.lit(0)) if self.are_needed else F.lit(0)
        )
        columns = [named(name) for name in df.columns]
        for bits in reversed(range(0, self._most_cuts.bit_length(), _FAN_OUT_BITS)):
            nodes = F.broadcast(self._nodes(2**bits))
            df = df.select(*columns).join(nodes, [*self._group, "_block"], "left")
            df = df.select(*columns, "_cuts", F.lit(0).alias("_place"))
            for power in reversed(
                range(min(_FAN_OUT_BITS, self._most_cuts.bit_length() - bits))
            ):
                probe_index = cut_index + 2**power
                is_at_or_after_cut = F.get("_cuts", probe_index)["at"] <= self._position
                df = df.withColumn(
                    "_place",
                    F.when(is_at_or_after_cut, probe_index).otherwise(cut_index),
                )
            df = df.withColumn(
                "_block", with_pushdown_barrier(F.col("_block") + cut_index * 2**bits)
            )
        return df

    def assign_with_neighbours(self, df: DataFrame) -> DataFrame:
        """Assign each row its ``_home`` block and replicate boundary rows to the adjacent block."""
        assigned = self.assign(df).withColumn("_home", F.col("_block"))
        if not self.are_needed:
            return assigned
        home_block = F.col("_home")
        lower_cut = F.get("_cuts", "_place")
        upper_cut = F.get("_cuts", F.col("_place") + 1)
        previous_block = F.when(self._position == lower_cut["at"], home_block - 1)
        next_block = F.when(self._position >= upper_cut["overlap_at"], home_block + 1)
        replicated = assigned.withColumn(
            "_block", F.explode(F.array(previous_block, home_block, next_block))
        )
        return replicated.where(F.col("_block").isNotNull()).drop("_cuts", "_place")

    def _spread(self, assigned: DataFrame) -> DataFrame:
        """Repartition a large table so the partition count grows instead of the partition size."""
        spark = assigned.sparkSession
        num_partitions = min(self._row_count // _SORTED_ROWS, _MAX_BLOCKS)
        if num_partitions <= spark.sparkContext.defaultParallelism:
            return assigned
        keys = [*self._group, "_block"] if self.are_needed else self._group
        return assigned.repartition(
            max(num_partitions, _get_shuffle_partitions(spark)), *keys
        )

    def join(self, assigned: DataFrame, per_group: DataFrame) -> DataFrame:
        """Inner-join a table with one row per group, by broadcast or replicated to each block.

        Sort-merge joins are avoided because the subsequent window needs a different sort order.
        """
        if fits_broadcast(per_group):
            return self._spread(assigned.join(F.broadcast(per_group), self._group))
        if not self.are_needed:
            return self._spread(assigned).join(
                per_group.hint("shuffle_hash"), self._group
            )
        cut_counts = F.broadcast(self._cuts.withColumn("_cuts", F.size("_cuts")))
        block_ids = F.sequence(F.lit(0), F.coalesce("_cuts", F.lit(0)))
        salted = per_group.join(cut_counts, self._group, "left")
        salted = salted.withColumn("_block", F.explode(block_ids)).drop("_cuts")
        return self._spread(assigned).join(
            salted.hint("shuffle_hash"), [*self._group, "_block"]
        )


def with_sliding_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    preceding: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    per_group: DataFrame | None = None,
    row_count: int | None = None,
    estimate_count: bool = False,
) -> DataFrame:
    """Add window columns over a few preceding rows and at most one following row, in one shuffle.

    Args:
        df: The input table. It is read more than once, so it must be deterministic.
        group: The window's partition columns.
        order: The window's sort columns.
        preceding: The maximum number of preceding rows that the new columns read.
        build_columns: Builds the new columns from the ordered window.
        per_group: A materialized table with one row per group to inner-join first. If it is too
            large to broadcast, the join is salted by block and shares the window's shuffle.
        row_count: The approximate number of rows, if known, to avoid counting them.
        estimate_count: Estimate the row count from the cut point sample, which also saves a scan.
    """
    partitioner = _BlockPartitioner(
        df, group, order, row_count, preceding, estimate_count
    )
    assigned = partitioner.assign_with_neighbours(df)
    window_keys = [*group, "_block"]
    if per_group is not None:
        # Sorting is fast when the first eight bytes differ. Keys often share a prefix; hashes don't.
        assigned = partitioner.join(
            assigned, per_group.withColumn("_hash", F.xxhash64(*group))
        )
        assigned = assigned.withColumn("_hash", F.xxhash64("_hash", "_block"))
        window_keys = ["_hash", *window_keys]
    return (
        assigned.withColumns(
            build_columns(Window.partitionBy(*window_keys).orderBy(*order))
        )
        .where(F.col("_block") == F.col("_home"))
        .drop("_hash", "_block", "_home")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows in a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, group: Sequence[str], order: Sequence[Column | str]
    ) -> Column:
        """Aggregate ``value`` over the preceding or following rows, using an expanding frame."""
        order = [F.desc(column) for column in order] if self.looks_ahead else order
        window = Window.partitionBy(*group).orderBy(*order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the group's preceding rows, 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum over the group's following rows, 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the group's preceding rows, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def _compute_block_offsets(
    assigned: DataFrame,
    group: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each block of a large group, compute the aggregates carried over from other blocks."""
    block_totals = checkpoint(
        assigned.where(F.col("_cuts").isNotNull())
        .groupBy(*group, "_block")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    offsets = F.struct(
        *[
            agg.over(F.col(name), group, ["_block"]).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    return block_totals.select(*group, "_block", offsets.alias("_carried"))


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates per group, or over the whole table if ``group`` is empty.

    The input is shuffled once but read several times, so materialize it first if it is expensive.
    """
    if not group:
        # Spark would constant-fold a plain literal, leaving the joins without a join key.
        df, group = df.withColumn("_whole", with_pushdown_barrier(F.lit(0))), ["_whole"]
    partitioner = _BlockPartitioner(df, group, order, row_count)
    assigned = partitioner.assign(df)
    offsets = dict.fromkeys(aggregates, F.lit(None))
    if partitioner.are_needed:
        block_offsets = F.broadcast(_compute_block_offsets(assigned, group, aggregates))
        assigned = assigned.join(block_offsets, [*group, "_block"], "left")
        offsets = {name: F.col("_carried")[name] for name in aggregates}
    columns = {
        name: agg.combine(offsets[name], agg.over(agg.value, [*group, "_block"], order))
        for name, agg in aggregates.items()
    }
    return assigned.withColumns(columns).drop(
        "_whole", "_cuts", "_place", "_block", "_carried"
    )
