"""Deterministic sampling by line ID hash, independent of row order, file layout and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 1_000_000


def assign_fold(line_id: Column, num_folds: int, seed: int) -> Column:
    """Assign a sales line to one of ``num_folds`` folds, numbered from 0."""
    return F.pmod(F.xxhash64(F.lit(seed), line_id), F.lit(num_folds))


def is_holdout(line_id: Column, fraction: float, seed: int) -> Column:
    """Check whether a sales line is in the holdout set, which is excluded from training."""
    return assign_fold(line_id, _HASH_BUCKETS, seed) < fraction * _HASH_BUCKETS
