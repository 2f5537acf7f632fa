"""Test the sorted-neighbour search, tiling and connected components used by both near-duplicate operators."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import links
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows, collect_rows, session_settings, table


def test_links_neighbours_across_batches_and_partitions(spark):
    def pair_at_offset_three(batch):
        ids = batch["id"].to_numpy()
        return ids[:-3], ids[3:]

    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, small_batch_conf):
        result_df = links.find_sorted_neighbour_links(
            [spark.range(200)], ["id"], 3, pair_at_offset_three
        )
    assert_same_rows(result_df, [(i, i + 3) for i in range(197)])


@pytest.mark.parametrize("count", [2, 12, 50, 130])
def test_links_neighbours_across_partitions_smaller_than_window(spark, count):
    def pair_within_window(batch):
        ids = batch["id"].to_numpy()
        left, right = np.triu_indices(len(ids), 1)
        in_window = (right - left <= 10) & (ids[right] - ids[left] <= 10)
        return ids[left[in_window]], ids[right[in_window]]

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = links.find_sorted_neighbour_links(
            [spark.range(count)], ["id"], 10, pair_within_window
        )
    expected = [(a, b) for b in range(count) for a in range(max(b - 10, 0), b)]
    assert_same_rows(result_df.distinct(), expected)


def test_compares_each_probe_with_each_group_member_once_in_small_tiles(spark):
    def cross_join_tile(tile):
        ids = tile["id"].to_numpy()
        as_probe = tile["as_probe"].to_numpy(zero_copy_only=False)
        probes, members = np.meshgrid(ids[as_probe], ids[~as_probe])
        return probes.ravel(), members.ravel(), np.full(probes.size, len(tile))

    rows = [(i, i % 3, i % 6 < 2) for i in range(300)]
    members_df = table(spark, rows, "id long, group long, is_probe boolean")
    pairs_df = links.compare_in_tiles(
        members_df, F.lit(0.1), cross_join_tile, "probe long, member long, tile int"
    )
    expected = [(a, b) for a in range(300) if a % 6 < 2 for b in range(a % 3, 300, 3)]
    assert_same_rows(pairs_df.drop("tile"), expected)
    assert max(size for *_, size in collect_rows(pairs_df)) < 45


@pytest.mark.parametrize("per_task", [100, 10**6])
def test_connected_components_are_independent_of_partitioning(spark, per_task):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(300, 900), 2) for _ in range(250)),
    ]
    with session_settings(spark, {links.LINKS_PER_TASK_SETTING: str(per_task)}):
        result_df = links.connected_components(table(spark, edges, links.LINKS))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(result_df, list(expected.items()))


def test_small_graph_is_contracted_within_existing_partitions(spark, monkeypatch):
    partition_counts = []
    original_smallest_connected = links.smallest_connected

    def spy_smallest_connected(stars):
        partition_counts.append(stars.select(F.spark_partition_id()).distinct().count())
        return original_smallest_connected(stars)

    monkeypatch.setattr(links, "smallest_connected", spy_smallest_connected)
    chain_df = spark.range(0, 100, numPartitions=4).withColumn("other", F.col("id") + 1)
    assert_same_rows(
        links.connected_components(chain_df), [(node, 0) for node in range(101)]
    )
    assert partition_counts == [4]
