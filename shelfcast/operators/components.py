"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"])
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return degrees.where(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()


def smallest_connected(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``parent``.

    ``links`` has two columns, the endpoints of an undirected edge. A component's smallest node has
    no row in the result.
    """
    src_col, dst_col = links.columns
    edges = checkpoint(
        links.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges
