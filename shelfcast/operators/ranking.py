"""Best-seller rankings. Totals ignore null quantities; ties break by ascending product code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.periods import month_start, ranked_since, steps
from shelfcast.functions.quantities import total
from shelfcast.operators.blocks import sum_before, with_running_totals
from shelfcast.operators.history import (
    STORE_PRODUCT_KEY,
    filter_keyed_lines,
    filter_dated_lines,
    first_name,
    filter_product_lines,
    filter_trailing_months,
    with_store_anchor,
)
from shelfcast.operators.leaders import top_n_per_group
from shelfcast.operators.lookup import join_lookup
from shelfcast.settings import RANKING_MONTHS, RANKING_SIZE
from shelfcast.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the total share of higher-ranked products.
_CLASS_A_SHARE = 0.8
_CLASS_B_SHARE = 0.95


def sum_qty_by_product(lines: DataFrame) -> DataFrame:
    """Return the total qty per product."""
    return filter_keyed_lines(lines).groupBy("pno").agg(total("qty").alias("qty"))


def rank_top_products(totals: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``size`` products by qty, with their sales_rank."""
    entry = F.struct((-F.col("qty")).alias("descending"), "pno", "qty")
    top_totals = totals.orderBy(F.desc("qty"), "pno").limit(size)
    entries = top_totals.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = entries.select(F.posexplode("entries").alias("index", "entry"))
    return ranked.select(
        "entry.pno", "entry.qty", (F.col("index") + 1).alias("sales_rank")
    )


def rank_top_products_per_group(
    totals: DataFrame, group_col: str, size: int = RANKING_SIZE
) -> DataFrame:
    """Return each group's top ``size`` products by qty, with their sales_rank."""
    return top_n_per_group(
        totals, [group_col], [F.desc("qty"), "pno"], size, rank="sales_rank"
    )


def rank_best_sellers_with_names(
    lines: DataFrame, history: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Rank the best sellers in ``lines``, with one row per distinct memo in the dated history.

    A null memo counts as a distinct name. The broadcast ranking has at most ``size`` rows.
    """
    ranking = F.broadcast(rank_top_products(sum_qty_by_product(lines), size))
    ranking_with_names = (
        filter_dated_lines(history).select("pno", "memo").join(ranking, "pno")
    )
    return ranking_with_names.select("pno", "memo", "qty", "sales_rank").distinct()


def top_products(
    history: DataFrame, size: int = RANKING_SIZE, months: int = RANKING_MONTHS
) -> DataFrame:
    """Return the best sellers of the trailing ``months``, one row per historical product name."""
    return rank_best_sellers_with_names(
        filter_trailing_months(history, months), history, size
    )


def top_products_by_store(
    history: DataFrame, stores: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return each store's best sellers over its own last six months.

    Each product is labeled with its earliest name in that store.
    """
    lines = filter_product_lines(history)
    totals = (
        with_store_anchor(lines, history)
        .where(F.col("sold_at") >= ranked_since(F.col("anchor_at")))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(total("qty").alias("qty"))
    )
    ranking = rank_top_products_per_group(totals, "store", size).join(
        stores, "store", "left"
    )
    return (
        join_lookup(lines.drop("qty"), ranking, STORE_PRODUCT_KEY)
        .groupBy(*STORE_PRODUCT_KEY, "store_name", "sales_rank", "qty")
        .agg(first_name().alias("product_name"))
    )


def top_products_by_month(history: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Rank each month's best sellers over a rolling six months, with the previous month's rank."""
    lines = filter_product_lines(history)
    month = F.col("month_start")
    last_month = lines.agg(month_start(F.max("sold_at"))).scalar()
    totals = (
        lines.groupBy("pno", month_start(F.col("sold_at")).alias("month_start"))
        .agg(total("qty").alias("qty"))
        .withColumn("months_later", F.explode(steps(RANKING_MONTHS)))
        .withColumn("month_start", F.add_months(month, F.col("months_later")))
        .where(month <= last_month)
        .groupBy("month_start", "pno")
        .agg(F.sum("qty").alias("qty"))
    )
    product_window = Window.partitionBy("pno").orderBy("month_start")
    was_ranked_prior_month = F.lag(month).over(product_window) == F.add_months(
        month, -1
    )
    previous_rank = F.when(
        was_ranked_prior_month, F.lag("sales_rank").over(product_window)
    )
    return rank_top_products_per_group(totals, "month_start", size).select(
        "month_start", "pno", "sales_rank", "qty", previous_rank.alias("previous_rank")
    )


def assign_abc_classes(history: DataFrame) -> DataFrame:
    """Rank products with a positive six-month total and assign ABC classes by cumulative share."""
    qty = F.col("qty")
    totals = materialize(
        sum_qty_by_product(filter_trailing_months(history)).where(qty > 0)
    )
    product_count, total_qty = totals.agg(F.count("*"), total(qty)).first()
    running_sums = {
        "products_ahead": sum_before(F.lit(1)),
        "qty_ahead": sum_before(qty),
    }
    ranked = with_running_totals(
        totals, [], [-qty, "pno"], running_sums, row_count=product_count
    )

    sales_rank = F.col("products_ahead") + 1
    preceding_share = F.col("qty_ahead") / total_qty
    # Floating-point sums are order-dependent, so set the last cumulative share to exactly 1.0.
    cumulative_share = F.when(sales_rank == product_count, 1.0).otherwise(
        (F.col("qty_ahead") + qty) / total_qty
    )
    volume_class = (
        F.when(preceding_share < _CLASS_A_SHARE, "A")
        .when(preceding_share < _CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "pno",
        "qty",
        sales_rank.alias("sales_rank"),
        cumulative_share.alias("cumulative_share"),
        volume_class.alias("volume_class"),
    )
