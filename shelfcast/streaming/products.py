"""Streaming queries that maintain per-product aggregates from sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.periods import week_start
from shelfcast.functions.quantities import total
from shelfcast.operators.history import (
    STORE_PRODUCT_KEY,
    normalize_history,
    filter_product_lines,
)
from shelfcast.operators.product_state import STATE_SCHEMA, merge_states, product_states
from shelfcast.operators.spells import SPELL_SCHEMA, join_spells, build_partial_spells
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.running import (
    PartialAggregateTable,
    merge_partial_aggregates,
    start_foreach_batch,
    start_deduplicated_batches,
)

_WEEKLY_SCHEMA = "sku bigint, week_start date, lines bigint, qty double, max_qty double"
_DAYS_PER_PART = 91


def open_weekly_demand_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table maintained by ``keep_weekly_demand``."""
    path = f"{folder}/weekly_demand"
    key_cols = ["sku", "week_start"]
    epoch_day = F.unix_date("week_start")
    return StoredTable(
        spark,
        path,
        _WEEKLY_SCHEMA,
        key_cols,
        position=epoch_day,
        part_width=_DAYS_PER_PART,
    )


def _aggregate_weekly_totals(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy("sku", "week_start").agg(
        F.sum("lines").alias("lines"),
        total("qty").alias("qty"),
        F.max("max_qty").alias("max_qty"),
    )


def keep_weekly_demand(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly line count, total qty and max qty per SKU, ignoring redelivered lines."""
    table = open_weekly_demand_table(feed.sparkSession, folder)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        weekly_df = _aggregate_weekly_totals(
            batch_df.withColumns({"lines": F.lit(1), "max_qty": F.col("qty")})
        )
        merge_partial_aggregates(table, weekly_df, _aggregate_weekly_totals, label)

    lines_df = filter_product_lines(normalize_history(feed, "sku"), "sku").select(
        "line_id", "sku", week_start(F.col("sold_at")).alias("week_start"), "qty"
    )
    return start_deduplicated_batches(
        lines_df, process_batch, f"{folder}/checkpoint", every
    )


def open_product_state_table(spark: SparkSession, folder: str) -> PartialAggregateTable:
    """Open the table maintained by ``keep_product_states``."""
    return PartialAggregateTable(
        StoredTable(spark, f"{folder}/product_states", STATE_SCHEMA), merge_states
    )


def keep_product_states(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest forecast inputs per store and product, by event time (``sold_at``)."""
    table = open_product_state_table(lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.add(product_states(normalize_history(batch_df)), label)

    return start_foreach_batch(lines, process_batch, f"{folder}/checkpoint", every)


def open_spell_table(spark: SparkSession, folder: str) -> PartialAggregateTable:
    """Open the table maintained by ``keep_selling_spells``. Spells are merged per product."""
    return PartialAggregateTable(
        StoredTable(spark, f"{folder}/spells", SPELL_SCHEMA), join_spells
    )


def keep_selling_spells(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain selling spells. A late-arriving line that closes a gap merges two spells."""
    table = open_spell_table(lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.add(build_partial_spells(batch_df), label)

    sales_df = normalize_history(lines).select(*STORE_PRODUCT_KEY, "sold_at", "qty")
    return start_foreach_batch(sales_df, process_batch, f"{folder}/checkpoint", every)
