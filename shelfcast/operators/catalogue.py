"""Derive the product catalogue from sales history: codes, names and product families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.quantities import total
from shelfcast.functions.text import ascii_upper, normalize_name
from shelfcast.operators.components import smallest_connected
from shelfcast.operators.history import (
    LINE_ORDER,
    filter_keyed_lines,
    first_name,
    filter_product_lines,
)
from shelfcast.operators.leaders import top_n_per_group
from shelfcast.operators.lookup import join_lookup
from shelfcast.settings import CAP_FACTOR
from shelfcast.sources.scratch import materialize

# A name shared by more codes than this, such as "Special order", is treated as generic.
MAX_CODES_PER_NAME = 10


def _most_frequent_code() -> Column:
    """Return an aggregate that picks the pno with the most lines, or the smallest pno on a tie."""
    return F.min_by("pno", F.struct(-F.col("lines"), "pno"))


def build_product_profiles(history: DataFrame) -> DataFrame:
    """Return each product's first and latest name, lifetime totals and forecast cap."""
    return (
        filter_product_lines(history)
        .groupBy("pno")
        .agg(
            first_name().alias("first_name"),
            F.max_by("memo", F.struct(*LINE_ORDER)).alias("latest_name"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            F.count("*").alias("lines"),
            F.count_distinct("store").alias("store_count"),
            total("qty").alias("total_qty"),
            F.max("qty").alias("max_qty"),
            (F.max("qty") * CAP_FACTOR).alias("forecast_cap"),
        )
    )


def summarize_product_names(history: DataFrame) -> DataFrame:
    """Summarize each product's memos and flag the most frequent, breaking ties by recency."""
    name_stats = materialize(
        filter_product_lines(history)
        .groupBy("pno", "memo")
        .agg(
            F.count("*").alias("lines"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    rank_order = [F.desc("lines"), F.desc("last_sold_at"), "memo"]
    top_names = top_n_per_group(
        name_stats.where(F.col("memo").isNotNull()), ["pno"], rank_order
    )
    flags = top_names.select("pno", "memo", F.lit(True).alias("is_usual"))
    return name_stats.join(flags, ["pno", "memo"], "left").fillna({"is_usual": False})


def find_case_conflicts(history: DataFrame) -> DataFrame:
    """Find codes that differ only in ASCII case, along with their canonical spelling."""
    codes = materialize(
        filter_keyed_lines(history)
        .groupBy("pno")
        .agg(F.count("*").alias("lines"), total("qty").alias("qty"))
        .withColumn("folded_pno", ascii_upper(F.col("pno")))
    )
    conflicts = (
        codes.groupBy("folded_pno")
        .agg(F.count("*").alias("spellings"), _most_frequent_code().alias("main_pno"))
        .where(F.col("spellings") > 1)
    )
    return join_lookup(codes, conflicts, ["folded_pno"]).select(
        "pno", "folded_pno", "lines", "qty", "spellings", "main_pno"
    )


def _aggregate_by_memo(history: DataFrame) -> DataFrame:
    """Count lines and sum qty per code and memo, then normalize the memo into ``name``."""
    return (
        filter_keyed_lines(history)
        .groupBy("pno", "memo")
        .agg(F.count("*").alias("lines"), total("qty").alias("qty"))
        .select("pno", normalize_name(F.col("memo")).alias("name"), "lines", "qty")
    )


def _count_lines_by_name_and_code(memo_totals: DataFrame) -> DataFrame:
    named_totals = memo_totals.where(F.col("name").isNotNull())
    return named_totals.groupBy("name", "pno").agg(F.sum("lines").alias("lines"))


def suggest_codes(history: DataFrame) -> DataFrame:
    """For each line without a code, suggest the most frequent code for its normalized name."""
    suggestions = (
        _count_lines_by_name_and_code(_aggregate_by_memo(history))
        .groupBy("name")
        .agg(
            _most_frequent_code().alias("suggested_pno"),
            F.max("lines").alias("supporting_lines"),
            F.count("*").alias("matching_codes"),
        )
    )
    uncoded_lines = history.where(F.col("pno").isNull()).select(
        "line_id", "store", "memo", normalize_name(F.col("memo")).alias("name")
    )
    matched = join_lookup(uncoded_lines, suggestions, ["name"], "left").drop("name")
    return matched.fillna(0, ["supporting_lines", "matching_codes"])


def build_product_families(
    history: DataFrame, max_codes: int = MAX_CODES_PER_NAME
) -> DataFrame:
    """Group codes into families: the connected components of codes linked by shared names.

    Each name adds an edge from each of its codes to its smallest code, rather than between all
    pairs. Generic names, those with more than ``max_codes`` codes, add no edges.
    """
    memo_totals = materialize(_aggregate_by_memo(history))
    # Keeping one code beyond the limit is enough to detect a generic name.
    codes = top_n_per_group(
        _count_lines_by_name_and_code(memo_totals), ["name"], ["pno"], max_codes + 1
    )
    edges = (
        codes.groupBy("name")
        .agg(F.collect_list("pno").alias("codes"))
        .where(F.size("codes") <= max_codes)
        .select(F.array_min("codes").alias("smallest"), F.explode("codes").alias("pno"))
    )
    roots = smallest_connected(edges).withColumnRenamed("node", "pno")
    members = materialize(
        memo_totals.groupBy("pno")
        .agg(F.sum("qty").alias("qty"))
        .join(roots, "pno", "left")
        .select("pno", F.coalesce("parent", "pno").alias("family_pno"), "qty")
    )
    families = members.groupBy("family_pno").agg(
        F.count("*").alias("family_codes"), F.sum("qty").alias("family_qty")
    )
    return join_lookup(members, families, ["family_pno"]).select(
        "pno", "family_pno", "family_codes", "family_qty"
    )
