"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import LocationError
from shelfcast.sources import storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave that unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise LocationError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
        checkpoint_dir = storage.TemporaryFolder(spark, temp_dir_uri, "shelfcast").path
    if current_dir is None or not storage.contains(spark, checkpoint_dir, current_dir):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints that this thread created in the block."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when its scope or the application ends."""
    folder = storage.TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    if cleanups := _cleanups.get():
        cleanups.callback(folder.remove)
    return folder.path


def checkpoint(df: DataFrame, outlast_scope: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = storage.Checkpoint(df)
    if not outlast_scope and (cleanups := _cleanups.get()):
        cleanups.callback(checkpointed.remove)
    return checkpointed.rows


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table, optionally partitioned, and read it back.

    Unlike a checkpoint, this allows column pruning on later reads and lets Spark plan joins from
    the table's actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Append DataFrames to one scratch table in turn, so the plan does not grow with their count."""
    folder = create_scratch_folder(spark, "table")
    for df in dfs:
        df.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
