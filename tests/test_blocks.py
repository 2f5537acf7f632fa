"""Compare the block-partitioned ordered operators with standard window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import blocks
from shelfcast.operators.blocks import (
    _BlockPartitioner,
    max_before,
    sum_after,
    sum_before,
    with_running_totals,
    with_sliding_columns,
)
from shelfcast.operators.numbering import (
    assign_row_numbers_by_run,
    with_row_ids,
    with_row_numbers,
)
from shelfcast.sources.scratch import checkpoint
from tests.support import assert_same_rows, plan_of, session_settings, table

pytestmark = pytest.mark.usefixtures("as_if_large")

ORDER_COLUMNS = ["time", "id"]


def full_group_window():
    return Window.partitionBy("name").orderBy(*ORDER_COLUMNS)


def make_skewed_df(spark, num_rows):
    rng = Random(num_rows)
    keys = ["hot"] * 20 + [f"cold{number}" for number in range(20)] + ["", "z"]
    rows = [
        (rng.choice(keys), rng.randrange(4), row_id, rng.choice([None, *range(-5, 50)]))
        for row_id in range(num_rows)
    ]
    return table(spark, rows, "name string, time int, id bigint, value bigint")


def neighbours(window):
    return {
        "total": F.sum("value").over(window.rowsBetween(-3, 0)),
        "next_id": F.lead("id").over(window),
    }


@pytest.mark.parametrize("count", [0, 1, 5, 70, 6000])
def test_sliding_columns_match_standard_window(spark, count):
    df = make_skewed_df(spark, count)
    actual = with_sliding_columns(df, ["name"], ORDER_COLUMNS, 3, neighbours)
    assert_same_rows(actual, df.withColumns(neighbours(full_group_window())))


def test_sliding_columns_handle_duplicate_rows(spark):
    df = (
        make_skewed_df(spark, 60)
        .withColumn("copy", F.explode(F.lit([1, 2, 3])))
        .drop("copy")
    )
    actual = with_sliding_columns(df, ["name"], ORDER_COLUMNS, 3, neighbours)
    assert_same_rows(actual, df.withColumns(neighbours(full_group_window())))


def test_per_group_join_reuses_window_shuffle(spark):
    df = make_skewed_df(spark, 3000)
    lookup_df = table(
        spark, [("hot", 1), ("cold3", 2), ("absent", 3)], "name string, code int"
    )
    actual = with_sliding_columns(
        df, ["name"], ORDER_COLUMNS, 3, neighbours, per_group=lookup_df
    )
    assert plan_of(actual).count("Exchange hashpartitioning") == 2
    assert_same_rows(
        actual, df.join(lookup_df, "name").withColumns(neighbours(full_group_window()))
    )


@pytest.mark.parametrize("block_rows", ["1", "20000"])
@pytest.mark.parametrize(("broadcast", "shuffles"), [("-1", 2), ("10m", 1)])
def test_large_table_is_sorted_once_in_small_partitions(
    spark, monkeypatch, block_rows, broadcast, shuffles
):
    num_partitions = spark.sparkContext.defaultParallelism + 20
    monkeypatch.setattr(blocks, "_SORTED_ROWS", 100, raising=False)
    df = make_skewed_df(spark, 100 * num_partitions)
    lookup_df = table(
        spark, [("hot", 1), ("cold3", 2), ("absent", 3)], "name string, code int"
    )
    settings = {
        blocks.MIN_BLOCK_ROWS_SETTING: block_rows,
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
    }
    with session_settings(spark, settings):
        actual = with_sliding_columns(
            df, ["name"], ORDER_COLUMNS, 3, neighbours, per_group=lookup_df
        )
        plan = plan_of(actual)
        assert_same_rows(
            actual,
            df.join(lookup_df, "name").withColumns(neighbours(full_group_window())),
        )
    assert (plan.count("Sort ["), plan.count("Exchange hashpartitioning")) == (
        1,
        shuffles,
    )
    assert actual.rdd.getNumPartitions() == num_partitions


def test_hot_key_is_split_into_small_windows_despite_tied_timestamps(spark):
    df = make_skewed_df(spark, 6000).withColumn("time", F.lit(0))
    numbered_df = with_sliding_columns(
        df,
        ["name"],
        ORDER_COLUMNS,
        3,
        lambda window: {"place": F.row_number().over(window)},
    )
    assert df.where("name = 'hot'").count() > 2500
    assert numbered_df.agg(F.max("place")).first()[0] < 500


@pytest.mark.parametrize("count", [0, 1, 70, 6000])
def test_running_totals_match_standard_windows(spark, count):
    df = make_skewed_df(spark, count)
    value = F.col("value")
    totals = {
        "before": sum_before(value),
        "after": sum_after(value),
        "most": max_before(value),
    }
    preceding_window = full_group_window().rowsBetween(Window.unboundedPreceding, -1)
    following_window = full_group_window().rowsBetween(1, Window.unboundedFollowing)
    expected = {
        "before": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "after": F.coalesce(F.sum(value).over(following_window), F.lit(0)),
        "most": F.max(value).over(preceding_window),
    }
    assert_same_rows(
        with_running_totals(df, ["name"], ORDER_COLUMNS, totals),
        df.withColumns(expected),
    )


def test_row_numbers_follow_descending_order_across_thousands_of_blocks(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        numbered_df = with_row_numbers(
            spark.range(20_000), "place", [-F.col("id")], start=10
        )
    assert_same_rows(
        numbered_df, [(row_id, 20_009 - row_id) for row_id in range(20_000)]
    )


def test_block_assignment_limits_boundaries_per_row_without_codegen(spark):
    settings = {
        "spark.sql.shuffle.partitions": "1000",
        "spark.sql.codegen.wholeStage": "false",
    }
    with session_settings(spark, settings):
        df = spark.range(300_000).withColumn("name", (F.col("id") < 0).cast("string"))
        assigned_df = _BlockPartitioner(df, ["name"], ["id"], None).assign(df)
        max_block_id, max_boundaries = assigned_df.agg(
            F.max("_block"), F.max(F.size("_cuts"))
        ).first()
    assert max_block_id > 30_000 and max_boundaries <= 17


def test_sorted_runs_are_numbered_in_stored_order(spark):
    df = make_skewed_df(spark, 500)
    runs_df = checkpoint(
        with_row_ids(df.repartition(3, "name").sortWithinPartitions("name", "id"))
    )
    expected = df.withColumn("place", F.row_number().over(Window.orderBy("name", "id")))
    assert_same_rows(assign_row_numbers_by_run(runs_df, "place", ["name"]), expected)
