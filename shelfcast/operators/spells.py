"""Sessionize each store and product's sales into spells, split at gaps of more than 28 days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import activity_cutoff, period_number
from shelfcast.functions.quantities import total
from shelfcast.operators.history import STORE_PRODUCT_KEY, filter_product_lines
from shelfcast.settings import ACTIVE_DAYS

SPELL_SCHEMA = (
    "store string, pno string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "lines bigint, qty double"
)


def build_partial_spells(history: DataFrame) -> DataFrame:
    """Pre-aggregate lines by fixed 28-day period, within which no gap can split a spell."""
    return (
        filter_product_lines(history)
        .groupBy(
            *STORE_PRODUCT_KEY,
            period_number(F.col("sold_at"), ACTIVE_DAYS).alias("period")
        )
        .agg(
            F.min("sold_at").alias("started_at"),
            F.max("sold_at").alias("ended_at"),
            F.count("*").alias("lines"),
            total("qty").alias("qty"),
        )
        .drop("period")
    )


def join_spells(pieces: DataFrame) -> DataFrame:
    """Merge full or partial spells that overlap or are at most 28 days apart."""
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "follows_gap", max_previous_end < activity_cutoff(F.col("started_at"))
        )
        .withColumn("spell_no", F.count_if("follows_gap").over(window))
        .groupBy(*STORE_PRODUCT_KEY, "spell_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("lines").alias("lines"),
            F.sum("qty").alias("qty"),
        )
        .drop("spell_no")
    )
