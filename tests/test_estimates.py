"""Check that sketch estimates and random splits stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.two_stage import with_holdout_flag
from shelfcast.operators import estimates
from shelfcast.operators.features import filter_active_history
from shelfcast.operators.history import normalize_history
from shelfcast.operators.patterns import compute_four_week_sales
from shelfcast.plans.activity import approx_products_sold
from shelfcast.plans.demand import approx_quantity_quantiles
from shelfcast.plans.feature_steps import train_split
from shelfcast.plans.features import train_test_split
from shelfcast.plans.shared_sql import FEATURES_CTE, HISTORY_CTE
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    to_pandas,
    make_history_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_folder("sf0.1")


def test_distinct_product_estimates_are_within_five_percent(spark, folder):
    sql = f"""
        WITH {HISTORY_CTE},
        lines AS (SELECT *, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM sold)
        SELECT store, month_start, count(*) FILTER (month = month_start),
               count(DISTINCT pno) FILTER (month = month_start), count(DISTINCT pno)
        FROM (SELECT DISTINCT store, month AS month_start FROM lines) JOIN lines USING (store)
        WHERE month BETWEEN month_start - INTERVAL 5 MONTH AND month_start
        GROUP BY store, month_start
    """
    estimated = collect_rows(approx_products_sold(spark, folder))
    exact = collect_rows(run_sql(sql, folder))
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_distinct_product_estimates_stay_accurate_far_beyond_sketch_size(spark):
    sold_at = F.make_date(F.lit(2024), (F.col("id") % 2 + 1).cast("int"), F.lit(1))
    sales_df = spark.range(600_000).select(
        F.lit("shop").alias("store"),
        F.col("id").cast("string").alias("pno"),
        sold_at.alias("sold_at"),
    )
    latest = (
        estimates.estimate_distinct_products(sales_df)
        .orderBy(F.desc("month_start"))
        .first()
    )
    assert (latest.products, latest.products_6m) == pytest.approx(
        (300_000, 600_000), rel=0.05
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = f"""
        WITH {HISTORY_CTE}
        SELECT pno, list(qty ORDER BY qty) FROM sold WHERE qty IS NOT NULL GROUP BY pno
    """
    quantities = dict(collect_rows(run_sql(sql, folder)))
    estimated = collect_rows(approx_quantity_quantiles(spark, folder))
    assert sorted(row[0] for row in estimated) == sorted(quantities)
    for pno, line_count, max_qty, *quantiles in estimated:
        assert (line_count, max_qty) == (len(quantities[pno]), quantities[pno][-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(quantities[pno]) == value) + 1
            assert (
                np.abs(ranks - probability * line_count).min() <= 0.01 * line_count + 1
            )


def test_holds_out_twenty_percent_of_active_lines_in_each_large_group(spark, folder):
    split_df = train_test_split(spark, folder)
    sql = f"WITH {FEATURES_CTE} SELECT line_id, pno, sold_at FROM features"
    assert_same_rows(split_df.drop("is_holdout"), run_sql(sql, folder))
    split_pdf = to_pandas(split_df)
    groups = [
        *split_pdf.groupby("pno"),
        *split_pdf.groupby(split_pdf.sold_at.dt.to_period("M")),
    ]
    for group in [split_pdf, *[group for _, group in groups if len(group) >= 1000]]:
        assert abs(group.is_holdout.mean() - 0.2) <= 2 / math.sqrt(len(group))


def test_split_is_independent_of_row_order_and_partitioning(spark, odd_folder):
    shuffled_df = read_table(spark, odd_folder, "sales_history").repartition(7, "memo")
    split_df = with_holdout_flag(filter_active_history(normalize_history(shuffled_df)))
    expected_df = train_test_split(spark, odd_folder)
    assert_same_rows(split_df.select(*expected_df.columns), expected_df)


def test_classifier_training_set_excludes_holdout_lines(spark, odd_folder):
    sql = f"WITH {FEATURES_CTE} SELECT line_id FROM features WHERE avg_weekly_sales IS NOT NULL"
    train_df = (
        train_test_split(spark, odd_folder).where("NOT is_holdout").select("line_id")
    )
    expected = set(collect_rows(run_sql(sql, odd_folder))) & set(collect_rows(train_df))
    assert_same_rows(train_split(spark, odd_folder).select("line_id"), list(expected))


def test_extreme_quantity_causes_no_precision_loss_in_later_four_week_totals(spark):
    lines = [("2024-01-01", 1e30), ("2024-01-29", 0.1), ("2024-01-29 00:00:01", 0.2)]
    totals_df = compute_four_week_sales(
        make_history_df(spark, [(time, "AAA1", None, qty) for time, qty in lines])
    )
    assert_same_rows(
        totals_df.select("line_id", "qty_28d"), [(1, 1e30), (2, 1e30), (3, 0.3)]
    )
