"""Test joins by id when the number of ids exceeds the broadcast limit."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import frames
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def too_many_ids(as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)


def make_texts_and_ids(spark):
    """Return texts with two rows per id (including null) and a lookup of every 20th id in a wider type."""
    doc_id = F.nullif(F.col("id") % 1000 - 500, F.lit(3)).cast("int").alias("doc_id")
    texts_df = spark.range(2000).select(
        doc_id, F.col("id").cast("string").alias("text")
    )
    return texts_df, spark.range(-600, 600, 20).select(
        F.col("id").alias("doc_id"), "id"
    )


def count_shuffled_text_rows(df):
    """Run the query and count the records written by shuffles that include the text column."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    for node in nodes:
        if node.nodeName() == "Exchange" and "text" in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize("cells", [1, 2**20])
def test_matches_plain_join_with_saturated_or_sparse_filter(
    spark, monkeypatch, how, cells
):
    monkeypatch.setattr(frames, "_FILTER_CELLS", cells)
    texts_df, ids_df = make_texts_and_ids(spark)
    assert_same_rows(
        frames.join_by_id(texts_df, ids_df, "doc_id", how),
        texts_df.join(ids_df, "doc_id", how),
    )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_shuffles_only_texts_with_matching_ids(spark, how):
    assert (
        count_shuffled_text_rows(
            frames.join_by_id(*make_texts_and_ids(spark), "doc_id", how)
        )
        == 100
    )
