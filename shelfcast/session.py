"""Spark session setup for the CLI. The library itself works with any session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark config value such as ``10485760b``, ``64MB`` or ``-1`` into bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * _SIZE_UNITS[unit]


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, sizing and spark.checkpoint.dir come from the cluster."""
    settings = {**_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("shelfcast").config(map=settings).getOrCreate()
