"""Incremental updates of the stored history, line versions, features and product dictionary."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingOutputError, require_columns
from shelfcast.operators import corrections, versions
from shelfcast.operators.cleaning import clean
from shelfcast.operators.features import get_active_keys, index_products
from shelfcast.operators.history import normalize_history, filter_keyed_lines
from shelfcast.operators.sieve import (
    split_by_key_bitmap,
    split_tables_by_key_bitmap,
    split_by_shared_key_bitmap,
)
from shelfcast.parallel import run_together
from shelfcast.schemas import HISTORY_COLUMNS, TABLE_SCHEMAS
from shelfcast.sources.csv_files import read_history
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.stored_table import StoredTable, is_stored_table

PART_ROWS_SETTING = "spark.shelfcast.partRows"
"""Config key for the number of consecutive line ids per partition in a new table of lines."""

_DEFAULT_PART_ROWS = 2_000_000
_ENTRY_SCHEMA = (
    "line_id bigint, version_no bigint, store string, sold_at timestamp_ntz, pno string, "
    "memo string, qty double, source_seq bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)
_FEATURE_SCHEMA = (
    "line_id bigint, pno string, sold_at timestamp_ntz, qty double, sales_last_4w double, "
    "avg_weekly_sales double, next_sold_at timestamp_ntz, will_sell_next_week int, "
    "earlier_qty array<double>"
)


def _open_line_partitioned_table(
    spark: SparkSession, path: str, schema: str, partition_by: str | None = None
) -> StoredTable:
    """Open a table range-partitioned by line_id.

    Line ids are assigned in order, so a week's inserts and corrections touch few partitions.
    """
    ids_per_partition = int(spark.conf.get(PART_ROWS_SETTING, str(_DEFAULT_PART_ROWS)))
    return StoredTable(
        spark,
        path,
        schema,
        ["line_id"],
        partition_by,
        F.col("line_id"),
        ids_per_partition,
    )


def open_history(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> StoredTable:
    """Open the history table, partitioned by store, seeding it from ``initial`` if it is missing.

    A line's source_seq identifies the export row that last updated it, or is null if none has.
    """
    table = _open_line_partitioned_table(
        spark, path, f"{TABLE_SCHEMAS['sales_history']}, source_seq bigint", "store"
    )
    if initial is not None and not table.exists():
        require_columns(initial.columns, HISTORY_COLUMNS, "the history")
        table.load(corrections.prepare_initial_lines(initial))
    return table


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored history as of its last committed merge."""
    table = open_history(spark, path)
    if not table.exists():
        raise MissingOutputError(f"there is no stored history at {path}")
    return table.read().select(*HISTORY_COLUMNS)


def history_at(
    spark: SparkSession,
    path: str,
    ordered: bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a history from a stored table or from CSV or Parquet files."""
    if is_stored_table(spark, path):
        return normalize_history(read_stored_history(spark, path))
    return read_history(spark, path, ordered=ordered, date_formats=date_formats)


def _open_withdrawals(history: StoredTable) -> StoredTable:
    return StoredTable(history.spark, f"{history.path}/withdrawn", "seq bigint")


def _exclude_withdrawn(history: StoredTable, exports: DataFrame) -> DataFrame:
    """Filter out export rows that have been withdrawn from the history."""
    withdrawn = _open_withdrawals(history)
    return (
        exports.join(withdrawn.read(), "seq", "left_anti")
        if withdrawn.exists()
        else exports
    )


def _get_pending_versions(history: StoredTable, exports: DataFrame) -> DataFrame:
    candidates, _ = history.split(exports)
    return materialize(
        corrections.get_pending_versions(
            _exclude_withdrawn(history, exports), candidates
        )
    )


def _apply_versions(
    history: StoredTable, updates: DataFrame, label: str | None = None
) -> DataFrame:
    return history.update(
        updates, partial(corrections.merged_with_origin, versions=updates), label
    )


def upsert_exports(
    history: StoredTable, exports: DataFrame, label: str | None = None
) -> DataFrame:
    """Upsert the latest cleaned version of each exported line and return the applied versions.

    Versions no newer than the stored line are skipped, so the upsert is idempotent and exports
    may arrive in any order.
    """
    updates = _get_pending_versions(history, exports)
    _apply_versions(history, updates, label)
    return updates


def merge_exports(
    history: StoredTable, exports: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert exports and return the merged history, with each line's merge action in ``origin``.

    If the table does not exist yet, it is seeded from ``initial``. None of those lines comes from
    an export, so the exports are cleaned concurrently with the initial load.
    """
    if initial is None or history.exists():
        updates = _get_pending_versions(history, exports)
    else:
        load_initial = partial(open_history, history.spark, history.path, initial)
        tasks = [
            load_initial,
            lambda: materialize(corrections.get_latest_versions(exports)),
        ]
        _, updates = run_together(history.spark, tasks)
    previous_version = history.version()
    rewritten = _apply_versions(history, updates).fillna("kept", "origin")
    untouched = history.untouched_since(previous_version).withColumn(
        "origin", F.lit("kept")
    )
    return rewritten.unionByName(untouched).select(*HISTORY_COLUMNS, "origin")


def withdraw_exports(
    spark: SparkSession,
    path: str,
    store: str,
    first_day: date,
    last_day: date,
    initial: DataFrame,
    exports: DataFrame,
) -> DataFrame:
    """Roll back one store's exports for a date range from the stored history.

    The history ends up as if those exports had never been merged, and later merges ignore them.
    The result marks each line that existed before the rollback as kept, restored or removed.
    Withdrawals are idempotent and order-independent, so an interrupted run can simply be retried.

    Args:
        spark: The Spark session.
        path: Path of the stored history.
        store: The store name, exactly as it appears in the exports.
        first_day: First export date to roll back.
        last_day: Last export date to roll back.
        initial: The history that the table was seeded from.
        exports: All export rows that were merged into the table.
    """
    history = open_history(spark, path)
    if not history.exists():
        raise MissingOutputError(f"there is no stored history at {path}")
    withdrawn = corrections.filter_exports_by_date_range(
        exports, store, first_day, last_day
    )
    withdrawn = materialize(withdrawn.select("line_id", "seq"))
    if not (new_withdrawals := _exclude_withdrawn(history, withdrawn)).isEmpty():
        _open_withdrawals(history).append(new_withdrawals)

    candidates, untouched = history.split(withdrawn)
    withdrawn_keys = withdrawn.toDF("line_id", "source_seq")
    affected, unaffected = split_by_key_bitmap(
        candidates, withdrawn_keys, withdrawn_keys.columns
    )
    affected = materialize(affected)
    invalidated = materialize(
        affected.join(withdrawn_keys, withdrawn_keys.columns, "left_semi")
    )
    # The lookups scan their inputs several times, so materialize the few rows that can match.
    (initial_lines, _), (export_rows, _) = split_tables_by_key_bitmap(
        [initial, exports], invalidated, ["line_id"]
    )
    initial_lines = materialize(initial_lines.select(*HISTORY_COLUMNS))
    export_rows = materialize(_exclude_withdrawn(history, export_rows))
    rollbacks = materialize(
        corrections.find_rollback_versions(invalidated, initial_lines, export_rows)
    )
    is_removed = F.col("line").isNull()
    restored_lines = rollbacks.where(~is_removed).select("line.*")
    history.upsert(restored_lines, removed=rollbacks.where(is_removed), found=rollbacks)
    unchanged = affected.join(withdrawn_keys, withdrawn_keys.columns, "left_anti")
    return corrections.build_rollback_report(
        untouched.unionByName(unaffected).unionByName(unchanged), rollbacks
    )


def open_versions(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> StoredTable:
    """Open the line version table (SCD Type 2), seeding it from ``initial`` if it is missing.

    Entries that change nothing are stored too, with a null version_no, because a late-arriving
    export can turn them into versions.
    """
    table = _open_line_partitioned_table(spark, path, _ENTRY_SCHEMA)
    if initial is not None and not table.exists():
        table.load(versions.build_initial_versions(initial))
    return table


def _read_versions(version_table: StoredTable) -> DataFrame:
    return version_table.read().where(F.col("version_no").isNotNull())


def _find_new_entries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming entries that are not stored yet. Input and result are materialized."""
    existing = stored.where(F.col("source_seq").isNotNull())
    if existing.isEmpty():
        return incoming
    join_keys = ["line_id", "source_seq"]
    candidates, unmatched = split_by_key_bitmap(incoming, existing, join_keys)
    return materialize(
        unmatched.unionByName(candidates.join(existing, join_keys, "left_anti"))
    )


def load_versions(version_table: StoredTable, exports: DataFrame) -> DataFrame:
    """Load new export rows, which may arrive in any order, and return all versions."""
    incoming = materialize(versions.clean_export_entries(exports))
    candidates, _ = version_table.split(incoming)
    new_entries = _find_new_entries(incoming, candidates)
    affected, _ = split_by_shared_key_bitmap(candidates, new_entries, ["line_id"])
    existing_entries = materialize(affected.join(new_entries, "line_id", "left_semi"))
    versioned = versions.with_versions(
        existing_entries.select(*new_entries.columns).union(new_entries)
    )
    version_table.upsert(versioned, found=existing_entries, keys=new_entries)
    return _read_versions(version_table)


def history_as_of(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the history from the version table at ``path``."""
    version_table = open_versions(spark, path)
    if not version_table.exists():
        raise MissingOutputError(f"there are no stored versions at {path}")
    return versions.get_history_as_of(_read_versions(version_table), as_of)


def open_features(
    spark: SparkSession, path: str, history: DataFrame | None = None
) -> StoredTable:
    """Open the rolling feature table, building it from ``history`` if it is missing."""
    table = _open_line_partitioned_table(spark, path, _FEATURE_SCHEMA)
    if history is not None and not table.exists():
        table.replace(corrections.compute_rolling_features(normalize_history(history)))
    return table


def refresh_features(features: StoredTable, updates: DataFrame) -> DataFrame:
    """Apply the line versions returned by ``upsert_exports`` and return a change report."""
    changes = materialize(
        corrections.compute_feature_changes(*features.split(updates), updates)
    )
    # Every feature row has a pno. Parquet can skip files by that field, but not by a whole struct.
    is_added = F.col("old.pno").isNull()
    is_removed = F.col("new.pno").isNull()
    new_rows = changes.where(~is_removed).select("new.*")
    features.upsert_stored(
        new_rows, removed=changes.where(is_removed), found=changes.where(~is_added)
    )
    return corrections.build_change_report(changes)


def open_dictionary(
    spark: SparkSession, path: str, history: DataFrame | None = None
) -> StoredTable:
    """Open the product dictionary, seeding it with the history's active products if missing."""
    table = StoredTable(spark, path, "pno string, pno_encoded bigint, is_new boolean")
    if history is not None and not table.exists():
        products = checkpoint(get_active_keys(normalize_history(history)))
        table.replace(index_products(products).withColumn("is_new", F.lit(False)))
    return table


def extend_dictionary(dictionary: StoredTable, exports: DataFrame) -> DataFrame:
    """Assign the next indices to new product codes in the exports and return the dictionary."""
    existing = dictionary.read()
    codes = (
        filter_keyed_lines(normalize_history(clean(exports))).select("pno").distinct()
    )
    new_codes = checkpoint(codes.join(existing, "pno", "left_anti"))
    if count := new_codes.count():
        indexed = index_products(new_codes, start=existing.count(), count=count)
        dictionary.append(indexed.withColumn("is_new", F.lit(True)))
    return dictionary.read()
