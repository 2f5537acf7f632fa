"""Find links between sorted neighbours or within groups, and compute their connected components."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import sizes_to_offsets
from shelfcast.llm.frames import (
    ColumnArrays,
    make_batch_builder,
    prepare_workers,
    release_memory,
    coalesce_batches,
)
from shelfcast.operators.components import smallest_connected
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

LINKS = "id long, other long"
LINKS_PER_TASK_SETTING = "spark.shelfcast.linksPerTask"

_LINKS_PER_TASK = 500_000
# Smaller groups are numerous and use too little memory to justify releasing it after each one.
_LARGE_GROUP_BYTES = 2**18
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def contract_to_stars(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links with one link from each endpoint to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([first, second]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parent]


def connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each linked ``id`` to its ``component`` (smallest id).

    Each task first contracts its own links to stars in batches of bounded size, which leaves far
    fewer and shorter paths for the distributed passes that merge the batches.
    """
    spark = links.sparkSession
    prepare_workers(spark)
    build_batch = make_batch_builder(LINKS)
    links_per_task = int(spark.conf.get(LINKS_PER_TASK_SETTING, str(_LINKS_PER_TASK)))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, links_per_task):
            yield build_batch(
                contract_to_stars(*(column.to_numpy() for column in batch.columns))
            )
        release_memory()

    leaves = smallest_connected(links.mapInArrow(contract_partition, LINKS))
    stars = leaves.union(leaves.select("parent").distinct().select("parent", "parent"))
    return materialize(stars.toDF("id", "component"))


def apply_to_groups(
    rows: DataFrame,
    group: Sequence[str],
    compute: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Apply a batch function to each group. The caller must ensure that groups are small."""
    prepare_workers(rows.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_group(table: pa.Table) -> pa.Table:
        result = pa.table(build_batch(compute(pa.concat_batches(table.to_batches()))))
        if table.nbytes >= _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return rows.groupBy(*group).applyInArrow(process_group, schema)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when each query ends, so successive sorts don't accumulate on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _build_boundary_blocks(boundary_rows: DataFrame, window: int) -> DataFrame:
    """Assign the rows at partition boundaries to overlapping blocks of ``2 * window`` positions.

    Blocks are based on a row's global sort position, so they can span partitions of any size.
    """
    # There is one row per sort partition, which bounds the data collected and broadcast.
    sizes = (
        boundary_rows.groupBy("table", "range")
        .agg((F.max("place") + 1).alias("size"))
        .toArrow()
    )
    sizes = sizes.sort_by([("table", "ascending"), ("range", "ascending")])
    offsets = pa.array(sizes_to_offsets(sizes["size"].to_numpy())[:-1])
    offsets_df = F.broadcast(
        boundary_rows.sparkSession.createDataFrame(
            sizes.append_column("start", offsets)
        )
    )
    block = F.call_function("div", F.col("start") + F.col("place"), F.lit(window))
    block_ids = F.explode(F.array(block - 1, block)).alias("seam")
    return boundary_rows.join(offsets_df, ["table", "range"]).select(
        "table", block_ids, "row.*"
    )


def find_sorted_neighbour_links(
    tables: Sequence[DataFrame],
    sort_cols: Sequence[str],
    window: int,
    find_links: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str = LINKS,
) -> DataFrame:
    """Sort each table in turn and apply ``find_links`` to overlapping batches of its sorted rows.

    Rows at most ``window`` positions apart share a batch. Tables are range-partitioned evenly, so
    a skewed key is spread over many tasks provided the last of ``sort_cols`` breaks ties. Rows near
    partition boundaries are compared in a small second pass, so links may be duplicated.
    """
    prepare_workers(tables[0].sparkSession)
    scan_schema = (
        f"{schema}, range int, place long, row {tables[0].schema.simpleString()}"
    )
    build_batch = make_batch_builder(scan_schema)
    n_link_cols = len(StructType.fromDDL(schema))

    def build_boundary_batch(rows: pa.RecordBatch, offset: int) -> pa.RecordBatch:
        partition_ids = np.full(len(rows), TaskContext.get().partitionId())
        positions = offset + np.arange(len(rows))
        return build_batch(
            [
                *[pa.nulls(len(rows))] * n_link_cols,
                partition_ids,
                positions,
                rows.to_struct_array(),
            ]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_seen, tail = 0, []
        for batch in batches:
            if n_seen < window:
                yield build_boundary_batch(batch[: window - n_seen], n_seen)
            extended_batch = pa.concat_batches([*tail, batch])
            links = find_links(extended_batch)
            nulls = pa.nulls(len(links[0]))
            yield build_batch([*links, nulls, nulls, nulls])
            n_seen = n_seen + len(batch)
            tail = [extended_batch[-window:]]
        if (n_trailing := min(window, n_seen - window)) > 0:
            yield build_boundary_batch(tail[0][-n_trailing:], n_seen - n_trailing)
        release_memory()

    def scan_table(index: int) -> DataFrame:
        sorted_df = (
            tables[index]
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        with freeing_shuffles(sorted_df.sparkSession):
            scanned = materialize(sorted_df.mapInArrow(scan_partition, scan_schema))
        return scanned.withColumn("table", F.lit(index))

    scanned = reduce(DataFrame.union, map(scan_table, range(len(tables))))
    is_boundary = F.col("range").isNotNull()
    sort_keys = [(name, "ascending") for name in sort_cols]
    boundary_blocks = _build_boundary_blocks(scanned.where(is_boundary), window)
    boundary_links = apply_to_groups(
        boundary_blocks,
        ["table", "seam"],
        lambda rows: find_links(rows.sort_by(sort_keys)),
        schema,
    )
    return (
        scanned.where(~is_boundary)
        .select(*boundary_links.columns)
        .union(materialize(boundary_links))
    )


def compare_in_tiles(
    members: DataFrame,
    share: Column,
    compare: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Compare each probe with every member of its group exactly once, in tiles of bounded size.

    ``members`` has the columns ``group``, ``id`` and ``is_probe``, and ``share`` is the fraction of
    a tile's side that one row occupies. ``compare`` receives a block of probes, flagged
    ``as_probe``, and a block of members. The cost is O(probes * members), so callers should resolve
    most members beforehand.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(F.ceil(F.sum(F.when(condition, share))), F.count_if(condition))

    def make_tile(row: Column, column: Column, as_probe: bool) -> Column:
        tile_id = row * F.col("columns") + column
        return F.struct(tile_id.alias("tile"), F.lit(as_probe).alias("as_probe"))

    grid_sizes = members.groupBy("group").agg(
        count_blocks(F.col("is_probe")).alias("rows"),
        count_blocks(F.lit(True)).alias("columns"),
    )
    probe_row, member_column = (
        F.pmod(F.xxhash64("id"), axis) for axis in ("rows", "columns")
    )
    row_ids, column_ids = (
        F.sequence(F.lit(0), F.col(axis) - 1) for axis in ("rows", "columns")
    )
    member_tiles = F.transform(
        row_ids, lambda row: make_tile(row, member_column, False)
    )
    probe_tiles = F.transform(
        column_ids, lambda column: make_tile(probe_row, column, True)
    )
    tiles = F.when(F.col("is_probe"), F.concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    with_grid = join_lookup(members, grid_sizes.where(F.col("rows") > 0), ["group"])
    replicated = with_grid.select(*members.columns, F.inline(tiles))
    return apply_to_groups(replicated, ["group", "tile"], compare, schema)
