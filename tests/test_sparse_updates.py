"""Tests that sparse updates across a stored table do not trigger a full-table shuffle."""

from datetime import date

import pytest

from shelfcast.jobs import history as jobs
from shelfcast.operators.corrections import get_latest_versions
from shelfcast.operators.sieve import split_by_key_bitmap
from shelfcast.sources.scratch import materialize
from tests.support import assert_same_rows, at, table

ROW_COUNT = 600
CHANGED_IDS = range(0, ROW_COUNT, 150)


@pytest.fixture
def inputs(spark, as_if_large):
    """Return a synthetic four-partition history and exports that update one row per partition."""
    history_rows = [
        (n, "shop", at("2024-01-09"), f"ABC{n}", "tea", 1.0) for n in range(ROW_COUNT)
    ]
    export_rows = [
        (
            n + 1,
            "shop",
            at("2024-02-01"),
            n,
            None,
            "1/9/2024",
            "tea",
            f"ABC{n}",
            "2",
            "1",
            "2",
        )
        for n in CHANGED_IDS
    ]
    dfs = table(spark, history_rows, "sales_history"), table(
        spark, export_rows, "export_lines"
    )
    return [materialize(df.coalesce(1)) for df in dfs]


def measure_max_shuffled_rows(*dfs):
    """Execute ``dfs`` and return the maximum row count of any shuffle with a ``qty`` column."""
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    max_rows = 0
    for plan in nodes:
        plan.execute().count()
    for node in nodes:
        if node.nodeName() == "Exchange" and "qty" in node.schema().catalogString():
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return max_rows


def test_bitmap_split_preserves_rows_with_null_duplicate_or_narrower_typed_keys(spark):
    df = table(spark, [(1,), (1,), (-2,), (3,), (None,)], "id int")
    candidates, unmatched = split_by_key_bitmap(
        df, table(spark, [(1,), (1,), (-2,), (9,)], "id bigint"), ["id"]
    )
    assert_same_rows(candidates, [(1,), (1,), (-2,)])
    assert_same_rows(unmatched, [(3,), (None,)])


def test_merge_shuffles_only_changed_rows(spark, inputs, tmp_path, stored_frames):
    initial, exports = inputs
    merged = jobs.merge_exports(
        jobs.open_history(spark, str(tmp_path), initial), exports
    )
    assert measure_max_shuffled_rows(merged, *stored_frames) == len(CHANGED_IDS)
    assert_same_rows(
        merged.groupBy("origin").count(), [("kept", ROW_COUNT - 4), ("updated", 4)]
    )


def test_feature_refresh_shuffles_only_changed_rows(
    spark, inputs, tmp_path, stored_frames
):
    initial, exports = inputs
    features = jobs.open_features(spark, str(tmp_path), initial)
    stored_frames.clear()
    report = jobs.refresh_features(features, materialize(get_latest_versions(exports)))
    assert measure_max_shuffled_rows(report, *stored_frames) == len(CHANGED_IDS)
    assert_same_rows(
        report.select("line_id", "new_avg"), [(n, 2.0) for n in CHANGED_IDS]
    )


def test_load_versions_shuffles_only_changed_rows(
    spark, inputs, tmp_path, stored_frames
):
    initial, exports = inputs
    versions = jobs.load_versions(
        jobs.open_versions(spark, str(tmp_path), initial), exports
    )
    # Each changed line has two version entries, one of which is replicated across a block boundary.
    assert measure_max_shuffled_rows(versions, *stored_frames) == 3 * len(CHANGED_IDS)
    assert_same_rows(versions.groupBy("version_no").count(), [(1, ROW_COUNT), (2, 4)])


def test_withdrawal_shuffles_only_changed_rows(spark, inputs, tmp_path, stored_frames):
    initial, exports = inputs
    jobs.upsert_exports(jobs.open_history(spark, str(tmp_path), initial), exports)
    stored_frames.clear()
    day = date(2024, 2, 1)
    report = jobs.withdraw_exports(
        spark, str(tmp_path), "shop", day, day, initial, exports
    )
    assert measure_max_shuffled_rows(report, *stored_frames) == len(CHANGED_IDS)
    assert_same_rows(
        report.groupBy("action").count(), [("kept", ROW_COUNT - 4), ("restored", 4)]
    )
