"""Tests that jobs maintaining stored tables avoid redundant scans of large tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import history as jobs
from shelfcast.operators.blocks import MIN_BLOCK_ROWS_SETTING, with_sliding_columns
from shelfcast.operators.corrections import get_latest_versions
from shelfcast.sources.scratch import materialize
from tests.support import assert_same_rows, at, session_settings, table

ROW_COUNT = 600
CHANGED_IDS = range(0, ROW_COUNT, 150)


def sold(line_id, day, pno, qty):
    return line_id, "shop", day and at(f"2024-01-{day:02d}"), pno, None, qty


def exported(seq, line_id, day, item, qty, month=2):
    exported_at = at(f"2024-{month:02d}-01")
    return (
        seq,
        "shop",
        exported_at,
        line_id,
        None,
        f"1/{day}/2024",
        None,
        item,
        qty,
        "1",
        "1",
    )


@pytest.fixture
def inputs(spark, as_if_large):
    """Return a synthetic four-partition history and exports that update one row per partition."""
    history_rows = [sold(n, 9, f"ABC{n}", 1.0) for n in range(ROW_COUNT)]
    export_rows = [exported(n + 1, n, 9, f"ABC{n}", "2") for n in CHANGED_IDS]
    dfs = table(spark, history_rows, "sales_history"), table(
        spark, export_rows, "export_lines"
    )
    return [materialize(df.coalesce(1)) for df in dfs]


@pytest.fixture
def run_frames(spark, stored_frames, monkeypatch):
    """Record every DataFrame that a test writes, counts, collects or checks for emptiness."""

    def spy_on(cls, name):
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda df: stored_frames.append(df) or method(df)
        )

    for name in ("count", "collect", "isEmpty"):
        spy_on(type(spark.range(0)), name)
    return stored_frames


def count_source_scans(source_df, *dfs):
    """Count the scans in the optimized plans of ``dfs`` that read any file of ``source_df``."""
    source_files = set(source_df.inputFiles())
    scan_count = 0
    for df in dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scan_count += not source_files.isdisjoint(leaf.relation().inputFiles())
    return scan_count


def test_estimated_count_splits_large_group_without_changing_results(spark, run_frames):
    def build_columns(window):
        return {"before": F.lag("id").over(window), "first": F.first("id").over(window)}

    df = materialize(spark.range(50_000).withColumn("group", F.lit("hot")))
    run_frames.clear()
    with session_settings(spark, {MIN_BLOCK_ROWS_SETTING: "100"}):
        result = with_sliding_columns(
            df, ["group"], ["id"], 1, build_columns, estimate_count=True
        )
    assert count_source_scans(df, result, *run_frames) == 2
    assert (
        result.where("before = id - 1").count() == 49_999 and result.count() == 50_000
    )
    assert 200 < result.select("first").distinct().count() < 320


def test_feature_refresh_avoids_redundant_scans(spark, inputs, tmp_path, run_frames):
    initial, exports = inputs
    features = jobs.open_features(spark, str(tmp_path), initial)
    snapshot = features.read()
    report = jobs.refresh_features(features, materialize(get_latest_versions(exports)))
    assert count_source_scans(initial, report, *run_frames) == 2
    # Two scans each: for the corrected lines, for the window, and for the rewrite.
    assert count_source_scans(snapshot, report, *run_frames) == 6
    assert_same_rows(
        report.select("line_id", "new_avg"), [(n, 2.0) for n in CHANGED_IDS]
    )


def test_feature_refresh_handles_nulls_and_duplicates(spark, as_if_large, tmp_path):
    sales = [sold(1, 1, "ABC1", 2.0), sold(1, 1, "ABC1", 2.0), sold(2, 2, "ABC1", None)]
    sales += [
        sold(3, 3, "ABC1", 8.0),
        sold(4, None, "ABC1", 1.0),
        sold(5, 3, None, 1.0),
    ]
    sales += [sold(200, 1, "ABC2", 1.0), sold(200, 1, "ABC2", 1.0)]
    export_rows = [
        (1, 400, 4, "ABC1", "5"),
        (1, 400, 4, "ABC1", "5"),
        (2, None, 4, "ABC1", "9"),
    ]
    export_rows += [(3, 200, 1, None, "1")]
    exports = table(spark, [exported(*row) for row in export_rows], "export_lines")
    features = jobs.open_features(
        spark, str(tmp_path), table(spark, sales, "sales_history")
    )
    assert jobs.refresh_features(
        features, get_latest_versions(exports.limit(0))
    ).isEmpty()
    report = jobs.refresh_features(features, materialize(get_latest_versions(exports)))
    expected_changes = [
        (3, "changed", 4.0),
        (400, "added", 5.0),
        *[(200, "removed", None)] * 2,
    ]
    assert_same_rows(
        report.select("line_id", "change_type", "new_avg"), expected_changes
    )
    expected_means = [(1, 2.0), (1, 2.0), (2, 2.0), (3, 4.0), (400, 5.0)]
    assert_same_rows(
        features.read().select("line_id", "avg_weekly_sales"), expected_means
    )


def test_withdrawal_looks_up_previous_values_in_one_scan_per_input(
    spark, inputs, tmp_path, run_frames
):
    initial, exports = inputs
    history = jobs.open_history(spark, str(tmp_path), initial)
    jobs.upsert_exports(history, exports)
    snapshot, day = history.read(), date(2024, 2, 1)
    run_frames.clear()
    report = jobs.withdraw_exports(
        spark, history.path, "shop", day, day, initial, exports
    )
    # The exports are also scanned for the withdrawn rows, and the history twice for the rewrite.
    assert [
        count_source_scans(df, report, *run_frames)
        for df in (initial, exports, snapshot)
    ] == [1, 2, 4]
    assert_same_rows(history.read().drop("source_seq"), initial)


def test_withdrawal_handles_nulls_and_duplicates(spark, as_if_large, tmp_path):
    sales = [
        sold(1, None, None, None),
        *[sold(2, 2, "ABC1", 2.0)] * 2,
        sold(200, 2, "ABC1", 2.0),
    ]
    export_rows = [
        (1, 200, 4, "ABC1", "3", 1),
        *[(2, 1, 4, "ABC1", "5")] * 2,
        (3, None, 4, "ABC1", "9"),
    ]
    export_rows += [
        (4, 200, 4, None, "7"),
        *[(5, 400, 4, "ABC1", "2 cs")] * 2,
        (6, 2, 4, "ABC1", None),
    ]
    initial = table(spark, sales, "sales_history")
    exports = table(spark, [exported(*row) for row in export_rows], "export_lines")
    history = jobs.open_history(spark, str(tmp_path), initial)
    day = date(2024, 2, 1)
    jobs.upsert_exports(history, exports)
    report = jobs.withdraw_exports(
        spark, history.path, "shop", day, day, initial, exports
    )
    expected_actions = [
        (1, "restored", -5.0),
        *[(2, "kept", 0.0)] * 2,
        (200, "restored", -4.0),
    ]
    expected_actions += [(400, "removed", 0.0)]
    assert_same_rows(report.select("line_id", "action", "qty_change"), expected_actions)
    expected_history = [(1, None, None), *[(2, 2.0, None)] * 2, (200, 3.0, 1)]
    assert_same_rows(
        history.read().select("line_id", "qty", "source_seq"), expected_history
    )


def test_load_versions_avoids_redundant_scans_and_counts(
    spark, inputs, tmp_path, run_frames, monkeypatch
):
    initial, exports = inputs
    version_table = jobs.open_versions(spark, str(tmp_path), initial)
    snapshot = version_table.read()
    count_calls = []
    count = type(initial).count
    monkeypatch.setattr(
        type(initial), "count", lambda df: count_calls.append(df) or count(df)
    )
    run_frames.clear()
    versions = jobs.load_versions(version_table, exports)
    # One scan for the exports already loaded, two for the corrected lines, two for the rewrite.
    assert count_source_scans(snapshot, *run_frames) == 5
    assert len(count_calls) == 1
    assert_same_rows(
        versions.groupBy("version_no").count(), [(1, ROW_COUNT), (2, len(CHANGED_IDS))]
    )


@pytest.mark.parametrize("part_rows", ["150", "1000"])
def test_load_versions_handles_nulls_and_duplicates(spark, tmp_path, part_rows):
    sales = [
        sold(1, None, None, None),
        *[sold(2, 2, "ABC1", 2.0)] * 2,
        sold(None, 2, "ABC1", 6.0),
    ]
    sales += [sold(200, 2, "ABC1", 2.0)] * 2
    export_rows = [
        *[(1, 1, 4, "ABC1", "5")] * 2,
        (2, None, 4, "ABC1", "9"),
        (3, 200, 4, None, "7"),
    ]
    export_rows += [
        (4, 400, 4, "ABC1", "2 cs"),
        (5, 200, 2, "ABC1", "2"),
        (6, 2, 4, "ABC1", None),
    ]
    exports = table(spark, [exported(*row) for row in export_rows], "export_lines")
    with session_settings(spark, {jobs.PART_ROWS_SETTING: part_rows}):
        version_table = jobs.open_versions(
            spark, str(tmp_path), table(spark, sales, "sales_history")
        )
    initial_version = version_table.version()
    jobs.load_versions(version_table, exports.limit(0))
    assert version_table.version() == initial_version
    jobs.load_versions(version_table, exports.where("seq <= 4"))
    versions = jobs.load_versions(version_table, exports)
    expected = [(1, 1, None, False), (1, 2, 5.0, True), *[(2, 1, 2.0, True)] * 2]
    expected += [(200, 1, 2.0, False), (200, 2, 7.0, False), (200, 3, 2.0, True)]
    expected += [(400, 1, None, True), (None, 1, 6.0, True)]
    assert_same_rows(
        versions.select("line_id", "version_no", "qty", "is_current"), expected
    )
