"""File and path utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from itertools import combinations, product

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.errors import LocationError

SUCCESS_MARKER = "_SUCCESS"

# Glob for the entries that this library's completed or interrupted writes leave in a folder.
_OUTPUT_NAMES = "{part-*,_*,.*.crc,.spark-staging-*,store=*,file_id=*}"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    # Dotted attribute access would make the JVM search all its jars for each package name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes of one data file at or under a path or glob; empty if none."""
    fs, hadoop_path = _resolve(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            if file.getLen() and not file.getPath().getName().startswith(("_", ".")):
                with closing(fs.open(file.getPath())) as stream:
                    return bytes(stream.readNBytes(count))
    return b""


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input files as a ``path`` column, without copying them to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically via a rename, so that readers never see partial content."""
    fs, hadoop_path = _resolve(spark, path)
    hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if (uri := fs.getUri()).getScheme() == "file":
        # The default LocalFileSystem would rename the checksum file in a separate step.
        fs = hadoop.RawLocalFileSystem()
        fs.initialize(uri, hadoop_conf)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(uri, hadoop_conf).rename(
            temp_path, hadoop_path, options
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A randomly named folder that this object creates and owns, so it is safe to delete.

    The folder is deleted on application exit at the latest.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._file_system, self._location = _resolve(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self.path: str = self._location.toString()
        if self._file_system.exists(self._location):
            raise LocationError(f"{self.path} exists already")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class Checkpoint:
    """A DataFrame checkpoint that this object creates and owns, so it is safe to delete."""

    def __init__(self, df: DataFrame):
        self.rows = df.checkpoint()

    def remove(self) -> None:
        """Delete the checkpoint files immediately instead of waiting for JVM garbage collection."""
        checkpoint_file = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        if checkpoint_file.isDefined():
            fs, hadoop_path = _resolve(self.rows.sparkSession, checkpoint_file.get())
            fs.delete(hadoop_path, True)


def contains(spark: SparkSession, outer: str, inner: str) -> bool:
    """Return whether ``inner`` equals ``outer`` or is nested under it."""
    outer, inner = (
        _resolve(spark, path)[1].toString().rstrip("/") for path in (outer, inner)
    )
    return f"{inner}/".startswith(f"{outer}/")


def require_disjoint_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str] = ()
) -> None:
    """Raise if an output path equals, contains or is nested under another output or an input."""
    for first, second in [*combinations(outputs, 2), *product(outputs, inputs)]:
        if contains(spark, first, second) or contains(spark, second, first):
            raise LocationError(f"locations must not overlap: {first} and {second}")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything but previous output, to guard against mistyped paths."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_NAMES)
        if len(fs.listStatus(hadoop_path, output_filter)) < len(
            fs.listStatus(hadoop_path)
        ):
            raise LocationError(f"{folder} holds other files than earlier output")


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites all of ``folder``, raising if it contains unrelated files."""
    require_replaceable(df.sparkSession, folder)
    return df.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static"
    )
