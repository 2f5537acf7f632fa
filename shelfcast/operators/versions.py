"""SCD Type 2 versioning of sales lines, with a validity interval for each version.

A line's *entries* are its row in the initial history, if any, followed by its cleaned export rows
ordered by seq. An entry is a *version* unless its values are unchanged from the previous entry.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.functions.quantities import nan_as_null
from shelfcast.operators.blocks import (
    sum_before,
    with_running_totals,
    with_sliding_columns,
)
from shelfcast.operators.cleaning import clean
from shelfcast.operators.sieve import split_by_key_bitmap
from shelfcast.schemas import HISTORY_COLUMNS
from shelfcast.sources.scratch import materialize

ENTRY_COLUMNS = [*HISTORY_COLUMNS, "source_seq", "valid_from"]

# Rows from the initial history have a null source_seq, which sorts first.
_LINE, _ORDER = ["line_id"], ["source_seq"]


def _as_single_versions(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "version_no": F.lit(1).cast("long"),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    )


def build_initial_versions(history: DataFrame) -> DataFrame:
    """Return each line of a history as its first and current version."""
    entries = history.select(*HISTORY_COLUMNS).withColumns(
        {
            "qty": nan_as_null(F.col("qty")),
            "source_seq": F.lit(None).cast("long"),
            "valid_from": F.lit(None).cast("timestamp_ntz"),
        }
    )
    return _as_single_versions(entries)


def clean_export_entries(exports: DataFrame) -> DataFrame:
    """Clean the export rows that have a line_id and return them as entries."""
    lines = clean(exports.where(F.col("line_id").isNotNull()))
    return lines.select(*HISTORY_COLUMNS, "seq", "exported_at").toDF(*ENTRY_COLUMNS)


def with_versions(entries: DataFrame) -> DataFrame:
    """Add version_no, valid_to and is_current, which are null for unchanged entries.

    The input must contain all entries for each of its lines. It is read several times, so
    materialize it first if it is expensive to compute.
    """
    # Most lines have a single entry and can skip the window functions.
    maybe_multi_entry, single_entry = split_by_key_bitmap(
        entries, entries.groupBy(*_LINE).count().where("count > 1"), _LINE
    )
    return _version_entries_in_order(maybe_multi_entry).unionByName(
        _as_single_versions(single_entry)
    )


def _version_entries_in_order(entries: DataFrame) -> DataFrame:
    values = F.struct(*HISTORY_COLUMNS)
    entries = materialize(entries)
    # The count is only used to size the window blocks, so all three windows can reuse it.
    entry_count = entries.count()
    flagged = materialize(
        with_sliding_columns(
            entries,
            _LINE,
            _ORDER,
            1,
            lambda window: {"is_repeat": values.eqNullSafe(F.lag(values).over(window))},
            row_count=entry_count,
        )
    )
    end_dated = with_sliding_columns(
        flagged.where(~F.col("is_repeat")),
        _LINE,
        _ORDER,
        0,
        lambda window: {
            "valid_to": F.lead("valid_from").over(window),
            "is_current": F.lead("source_seq").over(window).isNull(),
        },
        row_count=entry_count,
    )
    running_aggs = {"_no": sum_before(F.lit(1))}
    numbered = with_running_totals(
        materialize(end_dated), _LINE, _ORDER, running_aggs, row_count=entry_count
    )
    # Materialize so that no task holds both the window sort and a partitioned write's sort.
    versions = materialize(numbered).withColumn("version_no", F.col("_no") + 1)
    unchanged = flagged.where("is_repeat")
    return versions.unionByName(unchanged, allowMissingColumns=True).drop(
        "_no", "is_repeat"
    )


def get_history_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot with each line's latest version exported by ``as_of``."""
    valid_from = F.col("valid_from")
    visible_versions = versions.where(
        valid_from.isNull() | (valid_from <= timestamp_ntz_literal(as_of))
    )
    # Most lines were never corrected and can skip the shuffle.
    is_only_version = (F.col("version_no") == 1) & F.col("is_current")
    latest = F.max_by(F.struct(*HISTORY_COLUMNS), "version_no").alias("latest")
    corrected = (
        visible_versions.where(~is_only_version)
        .groupBy("line_id")
        .agg(latest)
        .select("latest.*")
    )
    return (
        visible_versions.where(is_only_version)
        .select(*HISTORY_COLUMNS)
        .union(corrected)
    )
