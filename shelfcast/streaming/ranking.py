"""Incrementally maintain each store's best sellers over a rolling six-month window.

A store's window covers the full months after its cutoff plus part of the cutoff month. The stream
therefore stores monthly totals, along with individual sales partitioned by month, of which a
refresh reads only the cutoff month. The anchor never moves backward, so sales before the cutoff
month are not stored, and totals for months that fall out of the window are evicted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.periods import month_start, ranked_since
from shelfcast.functions.quantities import total
from shelfcast.operators.history import (
    STORE_PRODUCT_KEY,
    normalize_history,
    filter_keyed_lines,
    filter_dated_lines,
    get_store_anchors,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.ranking import rank_top_products_per_group
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.running import merge_partial_aggregates, start_foreach_batch

_PRODUCT_MONTH_KEY = [*STORE_PRODUCT_KEY, "month_start"]
_MONTHS_SCHEMA = "store string, pno string, month_start date, qty double"
_SALES_SCHEMA = f"{_MONTHS_SCHEMA}, sold_at timestamp_ntz"
_ANCHORS_SCHEMA = "store string, anchor_at timestamp_ntz"
_RANKING_SCHEMA = (
    "store string, pno string, sales_rank int, qty double, anchor_at timestamp_ntz"
)


def open_ranking_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table maintained by ``keep_top_products``."""
    return StoredTable(spark, f"{folder}/ranking", _RANKING_SCHEMA)


def _get_latest_anchors(anchors_df: DataFrame) -> DataFrame:
    return anchors_df.groupBy("store").agg(F.max("anchor_at").alias("anchor_at"))


def _add_cutoff_columns(anchors_df: DataFrame) -> DataFrame:
    cutoff = ranked_since(F.col("anchor_at"))
    return anchors_df.withColumns(
        {"cutoff": cutoff, "cutoff_month": month_start(cutoff)}
    )


def _aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_PRODUCT_MONTH_KEY).agg(total("qty").alias("qty"))


def _evict_expired_months(monthly_table: StoredTable, cutoffs_df: DataFrame) -> None:
    """Delete totals before each store's cutoff month, rewriting only the affected partitions."""
    is_expired = F.col("month_start") < F.col("cutoff_month")

    def drop_expired(existing_df: DataFrame) -> DataFrame:
        return (
            join_lookup(existing_df, cutoffs_df, ["store"])
            .where(~is_expired)
            .select(*existing_df.columns)
        )

    monthly_table.update(
        join_lookup(monthly_table.read(), cutoffs_df, ["store"]).where(is_expired),
        drop_expired,
    )


def _compute_ranking(
    monthly_df: DataFrame, sales: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    month = F.col("month_start")
    cutoff_month = F.col("cutoff_month")
    cutoff_months = cutoffs_df.agg(F.collect_set(cutoff_month)).scalar()
    full_months_df = join_lookup(monthly_df, cutoffs_df, ["store"]).where(
        month > cutoff_month
    )
    cutoff_month_sales_df = sales.where(F.array_contains(cutoff_months, month))
    is_in_partial_month = (month == cutoff_month) & (
        F.col("sold_at") >= F.col("cutoff")
    )
    partial_months_df = join_lookup(cutoff_month_sales_df, cutoffs_df, ["store"]).where(
        is_in_partial_month
    )
    totals_df = (
        full_months_df.unionByName(partial_months_df.drop("sold_at"))
        .groupBy(*STORE_PRODUCT_KEY, "anchor_at")
        .agg(total("qty").alias("qty"))
    )
    return rank_top_products_per_group(totals_df, "store")


def keep_top_products(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each store's top ten products over its latest six months of sales."""
    spark = lines.sparkSession
    anchors_table = StoredTable(spark, f"{folder}/anchors", _ANCHORS_SCHEMA)
    month_index = 12 * F.year("month_start") + F.month("month_start")
    monthly_table = StoredTable(
        spark,
        f"{folder}/months",
        _MONTHS_SCHEMA,
        _PRODUCT_MONTH_KEY,
        position=month_index,
    )
    sales_table = StoredTable(
        spark, f"{folder}/sales", _SALES_SCHEMA, partition_by="month_start"
    )
    ranking_table = open_ranking_table(spark, folder)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        anchors_table.replace(
            _get_latest_anchors(
                get_store_anchors(batch_df).unionByName(anchors_table.read())
            )
        )
        cutoffs_df = _add_cutoff_columns(anchors_table.read())
        recent_sales_df = materialize(
            join_lookup(filter_keyed_lines(batch_df), cutoffs_df, ["store"])
            .withColumn("month_start", month_start(F.col("sold_at")))
            .where(F.col("month_start") >= F.col("cutoff_month"))
            .groupBy(*_PRODUCT_MONTH_KEY, "sold_at")
            .agg(total("qty").alias("qty"))
        )
        if not sales_table.has(label):
            sales_table.append(recent_sales_df, label)
        merge_partial_aggregates(
            monthly_table,
            _aggregate_monthly_totals(recent_sales_df),
            _aggregate_monthly_totals,
            label,
        )
        _evict_expired_months(monthly_table, cutoffs_df)
        ranking_table.replace(
            _compute_ranking(monthly_table.read(), sales_table.read(), cutoffs_df)
        )

    dated_lines_df = filter_dated_lines(normalize_history(lines)).select(
        *STORE_PRODUCT_KEY, "sold_at", "qty"
    )
    return start_foreach_batch(
        dated_lines_df, process_batch, f"{folder}/checkpoint", every
    )
