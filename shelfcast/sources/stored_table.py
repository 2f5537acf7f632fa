"""A partitioned Parquet table with atomic commits.

::

    <path>/data/_write=<random>/_part=<number>/    immutable data files
    <path>/commit.json                             manifest of the current data folders

Spark cannot overwrite several partitions atomically, so each write goes to a new folder and becomes
visible once the commit file references it. Updates are copy-on-write: they rewrite the partitions
containing their keys, and reads are plain scans. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.sieve import split_by_key_bitmap, split_by_shared_key_bitmap
from shelfcast.sources import storage
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_literal_df

# Partition IDs wrap around at this limit, bounding the commit file and what an update collects.
_MAX_PARTS = 4096
_REMEMBERED_LABELS = 100
# Updates touching at most this many partitions use a single join and skip rebalancing.
_FEW_PARTS = 2
# ``load`` skips the shuffle if it would write at most this many files per task and per partition.
_FILES_EACH = 4


class _Commit(NamedTuple):
    part_width: int
    folders: Sequence[str] = ()
    labels: Sequence[str] = ()


def _get_commit_path(path: str) -> str:
    return f"{path}/commit.json"


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a stored table with at least one commit."""
    return not storage.is_file(spark, path) and storage.exists(
        spark, _get_commit_path(path)
    )


class StoredTable:
    """A Parquet table stored at a path. It reads as empty until the first commit.

    Args:
        spark: The Spark session.
        path: The table's root folder.
        schema: The table schema as a DDL string.
        key: The key columns that ``upsert`` matches on. For tables without a key, use ``append``.
        partition_by: An optional non-null column to subpartition each partition by.
        position: An integer expression derived from the key, used for range partitioning. Rows
            that are updated together should have nearby values.
        part_width: The number of positions per partition. Immutable after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        position: Column | None = None,
        part_width: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = [partition_by] if partition_by else []
        self._position = F.lit(0) if position is None else position
        self._part_width = part_width

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return is_stored_table(self.spark, self.path)

    def has(self, label: str) -> bool:
        """Return whether a recent commit has this label, so that a retry can skip the write."""
        return label in self._committed().labels

    def version(self) -> list[str]:
        """Return the current snapshot's data folders, which change whenever the data does."""
        return list(self._committed().folders)

    def superseded(self) -> list[str]:
        """Return unreferenced data folders, for a retention job to delete between writes."""
        unreferenced_folders = set(self._listed("*")) - set(self.version())
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced_folders)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.version())

    def split(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the partitions that ``keys`` map to, and the remaining rows."""
        affected_folders, unaffected_folders = self._split(keys)[1:]
        return self._scan(affected_folders), self._scan(unaffected_folders)

    def untouched_since(self, version: Sequence[str]) -> DataFrame:
        """Read the data folders that are unchanged since an earlier ``version``."""
        return self._scan(sorted(set(version) & set(self.version())))

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        df = df.select(*self._columns)
        self._commit(self._write(self._gathered(df) if self.key else df), label)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table, shuffling only if needed to avoid many small files.

        Unlike ``replace``, this reads ``df`` twice, so it should be cheap to recompute.
        """
        files_df = df.select(
            F.spark_partition_id().alias("task"), self._part().alias("part")
        )
        max_files = _FILES_EACH * (F.count_distinct("task") + F.count_distinct("part"))
        if files_df.distinct().agg(F.count("*") > max_files).first()[0]:
            self.replace(df)
        else:
            self._commit(self._write(df.select(*self._columns)), None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to a table without a key."""
        self._commit([*self.version(), *self._write(df.select(*self._columns))], label)

    def update(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        found: DataFrame | None = None,
    ) -> DataFrame:
        """Rewrite the partitions that ``keys`` map to by applying ``merge_fn`` to their rows.

        ``merge_fn`` may insert, update or delete only rows with those keys. Other rows may bypass
        it, in which case they are never shuffled. Returns the written rows, including any extra
        columns added by ``merge_fn``, which are null for the rows that bypassed it.

        If the caller knows which keys already exist in the table, it can pass all of them as
        ``found`` to avoid a second lookup.
        """
        num_partitions, affected_folders, unaffected_folders = self._split(keys)
        existing_df = self._scan(affected_folders)
        new_folders = []
        if num_partitions > _FEW_PARTS:
            if found is None:
                affected_df, unaffected_df = split_by_shared_key_bitmap(
                    existing_df, keys, self.key
                )
            else:
                affected_df, unaffected_df = split_by_key_bitmap(
                    existing_df, found, self.key
                )
            merged_df = self._gathered(merge_fn(affected_df)).unionByName(
                unaffected_df, allowMissingColumns=True
            )
        else:
            merged_df = merge_fn(existing_df)
        if num_partitions:
            new_folders = self._write(merged_df)
            self._commit([*unaffected_folders, *new_folders], label)
        return self._scan(new_folders, merged_df.schema.toNullable().toDDL())

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        removed: DataFrame | None = None,
        found: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete the ``removed`` keys.

        If a materialized DataFrame with exactly the keys of ``df`` is available, pass it as
        ``keys``. ``df`` is then read only once and is not materialized first. For ``found``, see
        ``update``.
        """
        if keys is None:
            df = materialize(df.select(*self._columns))
        self.upsert_stored(df, label, removed, found, keys)

    def upsert_stored(
        self,
        df: DataFrame,
        label: str | None = None,
        removed: DataFrame | None = None,
        found: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Like ``upsert``, but assume that ``df`` or its ``keys`` are already materialized."""
        df = df.select(*self._columns)
        keys = (df if keys is None else keys).select(*self.key)
        if removed is not None:
            keys = keys.union(removed.select(*self.key))
        keys_to_drop = keys if found is None else found.select(*self.key)

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(existing_df.join(keys_to_drop, self.key, "left_anti"))

        self.update(keys, merge_rows, label, found)

    def _committed(self) -> _Commit:
        if not self.exists():
            return _Commit(self._part_width)
        return _Commit(
            **json.loads(storage.read_text(self.spark, _get_commit_path(self.path)))
        )

    def _commit(self, folders: Sequence[str], label: str | None) -> None:
        part_width, _, labels = self._committed()
        labels = [*labels, label][-_REMEMBERED_LABELS:] if label else labels
        commit_json = json.dumps(_Commit(part_width, folders, labels)._asdict())
        storage.publish_text(self.spark, _get_commit_path(self.path), commit_json)

    def _part(self) -> Column:
        range_index = F.call_function(
            "div", self._position, F.lit(self._committed().part_width)
        )
        return F.pmod(range_index, F.lit(_MAX_PARTS)).cast("int")

    def _split(self, keys: DataFrame) -> tuple[int, list[str], list[str]]:
        """Return the number of partitions ``keys`` map to, their folders, and all other folders."""
        partitions = {
            f"_part={part_id}"
            for (part_id,) in keys.select(self._part()).distinct().collect()
        }
        folders = self.version()
        affected_folders = [
            folder for folder in folders if folder.partition("/")[2] in partitions
        ]
        return (
            len(partitions),
            affected_folders,
            sorted(set(folders) - set(affected_folders)),
        )

    def _listed(self, write_id: str) -> list[str]:
        paths = storage.glob(
            self.spark, f"{self.path}/data", f"_write={write_id}/_part=*"
        )
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _scan(self, folders: Sequence[str], schema: str | None = None) -> DataFrame:
        schema = schema or self._schema
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        read_schema = f"{schema}, _write string, _part int"
        df = self.spark.read.load(
            paths, "parquet", read_schema, basePath=f"{self.path}/data"
        )
        # Spark writes empty strings to the same partition folder as nulls, so restore them.
        df = df.fillna("", self._partition_by) if self._partition_by else df
        return df.select(*StructType.fromDDL(schema).names)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by output partition so that tasks do not each write a small file to all."""
        with_partition_df = df.withColumn("_part", self._part())
        return with_partition_df.hint("rebalance", "_part", *self._partition_by).drop(
            "_part"
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        partition_cols = ["_part", *self._partition_by]
        df = df.withColumn("_part", self._part())
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/data/_write={write_id}"
        )
        return self._listed(write_id)
