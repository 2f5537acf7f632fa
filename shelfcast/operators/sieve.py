"""Bloom-style join pre-filtering that avoids shuffling rows that cannot match.

The other side's join keys are hashed into a bounded-size bitmap, which is broadcast. A row whose
bit is unset matches none of the keys. The bitmap only affects which rows are shuffled, never the
result: the more keys there are, the more false positives reach the exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

_WORD_BITS = 19


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and non-matches, without shuffling it."""
    return split_tables_by_key_bitmap([df], keys, on)[0]


def split_tables_by_key_bitmap(
    tables: Sequence[DataFrame], keys: DataFrame, on: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Apply ``split_by_key_bitmap`` to several tables, building the bitmap only once."""
    # Cast the keys to common types, because equal values of different types hash differently.
    common_schema = reduce(
        DataFrame.union, [df.select(*on) for df in (*tables, keys)]
    ).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return [
        (
            df.join(F.broadcast(bitmap), is_bit_set, "left_semi"),
            df.join(F.broadcast(bitmap), is_bit_set, "left_anti"),
        )
        for df in tables
    ]


def split_by_shared_key_bitmap(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Variant of ``split_by_key_bitmap`` for when most of the keys do not occur in ``df``.

    A semi join on just the key columns excludes those keys from the bitmap.
    """
    return split_by_key_bitmap(
        df, df.select(*on).join(keys.select(*on), list(on), "left_semi"), on
    )
