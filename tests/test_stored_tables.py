"""Tests for stored tables and the jobs that maintain the history, feature and dictionary tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.errors import LocationError, MissingOutputError
from shelfcast.jobs import history as jobs
from shelfcast.operators.corrections import compute_rolling_features
from shelfcast.operators.history import normalize_history, of_store
from shelfcast.plans.streams import STREAM_HISTORY_UPSERT_SQL
from shelfcast.plans.upkeep import HISTORY_VERSIONS_SQL
from shelfcast.sources import storage
from shelfcast.sources.scratch import materialize, get_checkpoint_dir
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    plan_of,
    collect_rows,
    shared_folder_at,
    shuffled_columns,
    stop,
    table,
)

SCHEMA = "id bigint, store string, qty double"


@pytest.fixture
def stored(spark, tmp_path):
    stored = StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, key=["id"], partition_by="store"
    )
    assert not stored.exists() and stored.read().isEmpty()
    stored.replace(
        table(spark, [(1, "007", 1.0), (2, "", 2.0), (3, "a/b", 3.0)], SCHEMA)
    )
    return stored


def test_upsert_keeps_latest_row_per_key_across_partitions(spark, stored):
    snapshot = stored.read()
    stored.upsert(table(spark, [(1, "a/b", 10.0), (4, "", None)], SCHEMA))
    stored.upsert(
        table(spark, [(4, "007", 40.0)], SCHEMA),
        removed=table(spark, [(3,)], "id bigint"),
    )
    assert_same_rows(stored.read(), [(1, "a/b", 10.0), (2, "", 2.0), (4, "007", 40.0)])
    assert_same_rows(of_store(stored.read(), "007"), [(4, "007", 40.0)])
    assert_same_rows(snapshot, [(1, "007", 1.0), (2, "", 2.0), (3, "a/b", 3.0)])


def test_store_filter_uses_partition_pruning(stored):
    assert "PartitionFilters: [(coalesce(store" in plan_of(
        of_store(stored.read(), "007")
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, stored, monkeypatch):
    updates = table(spark, [(1, "007", 5.0)], SCHEMA)
    rows_before = collect_rows(stored.read())
    with pytest.raises(PySparkException):
        failing_column = F.raise_error(F.lit("lost")).cast("double")
        stored.upsert(
            updates.repartition(2).withColumn("qty", failing_column), "monday"
        )
    assert not stored.has("monday")
    assert_same_rows(stored.read(), rows_before)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "publish_text", stop)
        stored.upsert(updates, "monday")
    assert not stored.has("monday") and len(stored.superseded()) == 1
    assert_same_rows(stored.read(), rows_before)
    stored.upsert(updates, "monday")
    assert stored.has("monday") and (1, "007", 5.0) in collect_rows(stored.read())


def test_append_avoids_rewrites_and_read_avoids_file_listing(
    spark, tmp_path, monkeypatch
):
    log = StoredTable(spark, str(tmp_path), SCHEMA)
    rows = [(n, "a", 1.0) for n in range(3)]
    for row in rows:
        log.append(table(spark, [row], SCHEMA), f"batch{row[0]}")
    assert (
        not log.superseded()
        and sorted(x.name for x in tmp_path.iterdir())[0] == "commit.json"
    )
    monkeypatch.setattr(storage, "glob", stop)
    assert len(log.version()) == 3 and log.has("batch0")
    assert_same_rows(log.read(), rows)


def test_upsert_keeps_original_partitioning_and_lists_superseded_partitions(
    spark, tmp_path
):
    def open_table(partition_width):
        return StoredTable(
            spark, str(tmp_path), SCHEMA, ["id"], None, F.col("id"), partition_width
        )

    rows = [(row_id, "a", 1.0) for row_id in range(-15, 30)]
    open_table(10).replace(table(spark, rows, SCHEMA))
    open_table(7).upsert(table(spark, [(29, "b", 2.0)], SCHEMA))
    assert_same_rows(open_table(7).read(), [*rows[:-1], (29, "b", 2.0)])
    [superseded_path] = map(Path, open_table(7).superseded())
    assert superseded_path.name == "_part=2" and list_data_files(superseded_path)


def test_merge_does_not_shuffle_or_rewrite_unaffected_partitions(
    spark, tmp_path, as_if_large, stored_frames
):
    sales = [
        (n, "shop", at("2024-01-01"), f"ABC{n % 9}", None, 1.0) for n in range(3000)
    ]
    history = jobs.open_history(
        spark, str(tmp_path), table(spark, sales, "sales_history")
    )
    partitions_before = set(history.version())
    fields = None, "1/9/2024", None, "ABC1", "2", "1", "2"
    exports = table(
        spark, [(n, "shop", None, n, *fields) for n in (2999, 3000)], "export_lines"
    )
    merged = jobs.merge_exports(history, exports)

    [affected_partition] = partitions_before - set(history.version())
    rewrite_df = stored_frames[-1]
    input_files = [file for file in rewrite_df.inputFiles() if str(tmp_path) in file]
    assert (
        len(partitions_before) > 10
        and input_files
        and all(affected_partition in file for file in input_files)
    )
    assert plan_of(rewrite_df).count("Join") == 1
    assert not shuffled_columns(merged) and not shuffled_columns(history.read())
    origin_counts = merged.groupBy("origin").count()
    assert_same_rows(origin_counts, [("kept", 2999), ("updated", 1), ("inserted", 1)])


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with shared_folder_at(spark, tmp_path):
        assert materialize(spark.range(3)).count() == 3
    assert list_data_files(tmp_path)


def test_cluster_without_checkpoint_dir_raises_location_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LocationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def inputs(spark, odd_folder):
    return [
        read_table(spark, odd_folder, name)
        for name in ("sales_history", "export_lines")
    ]


def test_merge_exports_is_order_independent_and_idempotent(
    spark, inputs, odd_folder, tmp_path
):
    initial, exports = inputs
    history = jobs.open_history(spark, str(tmp_path), initial)
    jobs.merge_exports(history, exports.where("seq > 400"))
    jobs.merge_exports(history, exports.where("seq <= 400"))
    assert_matches_sql(history.read(), STREAM_HISTORY_UPSERT_SQL, odd_folder)

    files_before = list_data_files(tmp_path)
    jobs.merge_exports(jobs.open_history(spark, str(tmp_path), initial), exports)
    assert list_data_files(tmp_path) == files_before


def test_failed_first_merge_keeps_initial_history_and_can_be_retried(
    spark, inputs, odd_folder, tmp_path, monkeypatch
):
    (initial, exports), history = inputs, jobs.open_history(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "update", stop)
        jobs.merge_exports(history, exports, initial)
    assert_same_rows(history.read().drop("qty", "source_seq"), initial.drop("qty"))
    jobs.merge_exports(history, exports, initial)
    assert_matches_sql(history.read(), STREAM_HISTORY_UPSERT_SQL, odd_folder)


def test_withdrawals_are_order_independent_idempotent_and_crash_safe(
    spark, tmp_path, monkeypatch
):
    def make_export_row(seq, month, line_id, qty, store="shop"):
        exported_at = at(f"2024-{month:02d}-30 23:59")
        return (
            seq,
            store,
            exported_at,
            line_id,
            None,
            "1/9/2024",
            None,
            "ABC1",
            qty,
            "1",
            "1",
        )

    def withdraw(month):
        date_range = date(2024, month, 1), date(2024, month, 30)
        return jobs.withdraw_exports(
            spark, history.path, "shop", *date_range, initial, exports
        )

    initial = table(
        spark, [(n, "shop", None, "ABC1", None, 1.0) for n in (1, 2)], "sales_history"
    )
    export_rows = [
        (1, 5, 1, "5"),
        (2, 6, 1, "6"),
        (3, 4, 3, "4"),
        (4, 4, 3, None),
        (5, 6, 3, "6"),
    ]
    export_rows += [(6, 6, 4, "6"), (7, 6, 2, "6"), (8, 6, 2, "7", "Shop")]
    exports = table(
        spark, [make_export_row(*row) for row in export_rows], "export_lines"
    )
    history = jobs.open_history(spark, str(tmp_path / "history"))
    with pytest.raises(MissingOutputError):
        withdraw(6)
    jobs.upsert_exports(jobs.open_history(spark, history.path, initial), exports)
    rows_before = collect_rows(history.read())
    assert withdraw(5).where("action <> 'kept'").isEmpty()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "update", stop)
        withdraw(6)
    assert_same_rows(history.read(), rows_before)

    expected_actions = [
        (1, "restored", -5.0),
        (2, "kept", 0.0),
        (3, "restored", -2.0),
        (4, "removed", -6.0),
    ]
    assert_same_rows(
        withdraw(6).select("line_id", "action", "qty_change"), expected_actions
    )
    files_before = list_data_files(tmp_path)
    withdraw(6)
    jobs.upsert_exports(history, exports)
    assert list_data_files(tmp_path) == files_before
    actual = jobs.read_stored_history(spark, history.path).select("line_id", "qty")
    assert_same_rows(actual, [(1, 1.0), (2, 7.0), (3, 4.0)])


def test_load_versions_is_order_independent_and_supports_point_in_time_reads(
    spark, inputs, odd_folder, tmp_path
):
    (initial, exports), path = inputs, str(tmp_path / "versions")
    version_table = jobs.open_versions(spark, path, initial)
    jobs.load_versions(version_table, exports.where("seq % 2 = 0"))
    assert_matches_sql(
        jobs.load_versions(version_table, exports), HISTORY_VERSIONS_SQL, odd_folder
    )
    files_before = list_data_files(path)
    jobs.load_versions(version_table, exports)
    assert list_data_files(path) == files_before

    expected_history = jobs.open_history(spark, str(tmp_path / "history"), initial)
    jobs.upsert_exports(expected_history, exports.where("exported_at = '2024-08-28'"))
    restored = jobs.history_as_of(spark, path, at("2024-08-28"))
    assert_same_rows(restored, expected_history.read().drop("source_seq"))


def test_incremental_feature_refresh_matches_full_recompute(
    spark, inputs, tmp_path, as_if_large
):
    initial, exports = inputs
    history = jobs.open_history(spark, str(tmp_path / "history"), initial)
    features = jobs.open_features(spark, str(tmp_path / "features"), initial)
    for batch_filter in ("seq > 400", "seq <= 400"):
        versions = jobs.upsert_exports(history, exports.where(batch_filter))
        assert not jobs.refresh_features(features, versions).isEmpty()
        assert_same_rows(
            features.read(), compute_rolling_features(normalize_history(history.read()))
        )
    assert jobs.refresh_features(features, versions).isEmpty()


def test_extend_dictionary_preserves_existing_ids_and_is_idempotent(
    spark, inputs, tmp_path
):
    initial, exports = inputs
    dictionary = jobs.open_dictionary(spark, str(tmp_path), initial)
    partial_rows = set(
        collect_rows(jobs.extend_dictionary(dictionary, exports.where("item = 'new1'")))
    )
    all_rows = set(collect_rows(jobs.extend_dictionary(dictionary, exports)))
    assert partial_rows < all_rows
    assert sorted(encoded_id for _, encoded_id, _ in all_rows) == list(
        range(len(all_rows))
    )
    assert_same_rows(jobs.extend_dictionary(dictionary, exports), list(all_rows))
