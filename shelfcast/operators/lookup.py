"""Skew-aware joins between a large table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import get_conf_bytes
from shelfcast.sources.scratch import checkpoint

_FIELD_BYTES = 16
_ELEMENT_BYTES = 8
_MAX_HOT_KEYS = 1_000
_HOT_KEY_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's measured size is within spark.sql.autoBroadcastJoinThreshold.

    Its columns hold single values or arrays of numbers.
    """
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += F.coalesce(F.array_size(name), F.lit(0)) * _ELEMENT_BYTES
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a flat lookup table with unique keys. Supports inner, left, left_semi and left_anti.

    The lookup is broadcast if its measured size is small enough. Otherwise, rows with hot keys (the
    1,000 most frequent in a sample, including null) are broadcast-joined to just their matching
    lookup rows, and only the remaining rows are shuffled.
    """
    on = list(on)
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)

    join_key = F.struct(*on)
    key_counts = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(join_key.alias("_hot_key"))
        .count()
    )
    hot_keys = checkpoint(
        key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select("_hot_key")
    )

    def filter_by_hot_keys(table: DataFrame, join_type: str) -> DataFrame:
        return table.join(
            F.broadcast(hot_keys), join_key == F.col("_hot_key"), join_type
        )

    hot_joined = filter_by_hot_keys(df, "left_semi").join(
        F.broadcast(filter_by_hot_keys(lookup, "left_semi")), on, how
    )
    cold_joined = filter_by_hot_keys(df, "left_anti").join(
        lookup.hint("merge"), on, how
    )
    return hot_joined.unionByName(cold_joined)
