"""Completion markers that let a job skip stages already finished for the same inputs."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import named
from shelfcast.sources import storage

log = logging.getLogger(__name__)


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that hashes rows regardless of order or file layout."""
    values = [named(name) for name in columns]
    row_hash = F.xxhash64(*values, *[value.isNull() for value in values])
    return F.md5(F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))))


def fingerprint(df: DataFrame) -> str:
    """Compute the content digest of an entire DataFrame."""
    return df.agg(content_digest(df.columns)).first()[0]


def _marker_path(folder: str, inputs: object) -> str:
    return f"{folder}/_DONE-{hashlib.sha256(repr(inputs).encode()).hexdigest()}"


def is_done(spark: SparkSession, folders: Sequence[str], inputs: object) -> bool:
    """Return whether ``run_once`` has finished writing all folders for these inputs."""
    return all(
        storage.exists(spark, _marker_path(folder, inputs))
        and storage.is_complete(spark, folder)
        for folder in folders
    )


def run_once(
    spark: SparkSession,
    folders: Sequence[str],
    inputs: object,
    write: Callable[[], object],
) -> None:
    """Call ``write`` to overwrite the folders, unless they are up to date for these inputs.

    Once all folders are complete, each gets a marker file named by a hash of ``repr(inputs)``.
    Overwriting a folder deletes its marker, so partial or stale output is never reused.
    """
    if is_done(spark, folders, inputs):
        log.info("Reusing %s", ", ".join(folders))
        return
    write()
    for folder in folders:
        storage.touch(spark, _marker_path(folder, inputs))
