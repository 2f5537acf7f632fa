"""Tests for lookup joins and connected components against brute-force implementations."""

from random import Random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.components import smallest_connected
from shelfcast.operators.leaders import top_n_per_group
from shelfcast.operators.lookup import fits_broadcast, join_lookup
from tests.support import assert_same_rows, plan_of, session_settings, table


def make_skewed_join_inputs(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 10 > 0, id_col % 9000)
    skewed_df = spark.range(30_000).select(key.alias("key"), id_col)
    return skewed_df, spark.range(0, 9000, 2).select(
        id_col.alias("key"), (id_col + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["10m", "1k"])
def test_lookup_join_matches_plain_join(spark, how, limit):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = join_lookup(skewed_df, lookup_df, ["key"], how)
        assert ("SortMergeJoin" in plan_of(joined)) == (limit == "1k")
        assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))


def test_hot_key_stays_spread_across_partitions_with_large_lookup(spark, as_if_large):
    joined = join_lookup(*make_skewed_join_inputs(spark), ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = joined.where("key = 0").groupBy("task").count()
    max_count = partition_counts.agg(F.max("count")).first()[0]
    assert max_count <= 10_000 / spark.sparkContext.defaultParallelism + 1


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = plan_of(
        top_n_per_group(make_skewed_join_inputs(spark)[0], ["key"], ["id"], 4)
    )
    assert plan.index("Exchange") < plan.index("4, Partial")


def find_components_by_label_propagation(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, root) for node, root in labels.items() if node != root]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2050, node) for node in range(2000, 2100)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    actual = smallest_connected(table(spark, edges, "one bigint, other bigint"))
    assert_same_rows(actual, find_components_by_label_propagation(edges))


@pytest.mark.parametrize(
    ("limit", "fits"),
    [("-1", False), ("1000", False), ("2k", False), ("3kb", True), ("1MB", True)],
)
def test_fits_broadcast_uses_session_threshold(spark, limit, fits):
    names = table(spark, [("x" * 1000,), ("é" * 1000,), (None,)], "name string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(names) == fits
