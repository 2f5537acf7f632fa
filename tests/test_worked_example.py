"""Tests for ranking, features and forecasting on a sales history small enough to verify by hand."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import MissingColumnsError
from shelfcast.jobs.ranking import top_products
from shelfcast.operators import forecast
from shelfcast.operators.features import build_feature_table, compute_line_features
from shelfcast.operators.history import normalize_history
from shelfcast.settings import ForecastSettings
from tests.support import assert_same_rows, at, make_history_df, collect_rows, table

SALES_ROWS = [
    ("2024-04-27", "AAA1", "Rice", 100.0),
    ("2024-04-28", "AAA1", "Rice", 2.0),
    ("2024-09-02", "AAA1", "Rice 10 lb", 4.0),
    ("2024-09-29", "CCC3", "Salt", 9.0),
    ("2024-09-30", "BBB2", "Tea", 1.0),
    ("2024-10-21", "AAA1", "Rice", 6.0),
    ("2024-10-21", "AAA1", "Rice", 8.0),
    ("2024-10-28", "DDD4", "Oil", 9.0),
]
PROBABILITIES = [0.8, 0.9, 0.9, 0.0, 0.95, 0.7, 0.1, 0.71]


def test_top_products_returns_one_row_per_name_and_breaks_ties_by_lowest_code(spark):
    assert_same_rows(
        top_products(make_history_df(spark, SALES_ROWS), size=2),
        [
            ("AAA1", "Rice", 20.0, 1),
            ("AAA1", "Rice 10 lb", 20.0, 1),
            ("CCC3", "Salt", 9.0, 2),
        ],
    )


def test_string_columns_are_cast_and_invalid_dates_are_logged(spark, caplog):
    rows = [("10/28/2024", "N/A", "Loose", "99"), ("2024-04-28", "AAA1", "Rice", "2.5")]
    rows += [("2024-04-27", "AAA1", "Rice", "7"), ("soon", "AAA1", "Undated", "50")]
    raw_df = table(spark, rows, "Date string, PNo string, Memo string, Qty string")
    with caplog.at_level(logging.WARNING):
        assert collect_rows(top_products(raw_df)) == [("AAA1", "Rice", 2.5, 1)]
    assert "Excluded 1 lines" in caplog.text
    with pytest.raises(MissingColumnsError, match="Memo"):
        top_products(raw_df.drop("Memo"))


def test_features_use_four_row_window_and_label_all_but_last_sale_positive(spark):
    columns = [
        "line_id",
        "days_since_last_sale",
        "sales_last_4w",
        "avg_weekly_sales",
        "iso_week",
    ]
    columns += ["sale_month", "pno_encoded", "will_sell_next_week", "recency_score"]
    assert_same_rows(
        build_feature_table(make_history_df(spark, SALES_ROWS)).select(*columns),
        [
            (1, 7, 100.0, 100.0, 17, 4, 0, 1, 1.0),
            (2, 7, 102.0, 51.0, 17, 4, 0, 1, 1.0),
            (3, 7, 106.0, 106 / 3, 36, 9, 0, 1, 1.0),
            (5, 28, 1.0, 1.0, 40, 9, 1, 0, 4.0),
            (6, 7, 112.0, 28.0, 43, 10, 0, 1, 1.0),
            (7, 7, 20.0, 5.0, 43, 10, 0, 0, 1.0),
            (8, 0, 9.0, 9.0, 44, 10, 2, 0, 0.0),
        ],
    )


def test_numeric_keys_are_encoded_in_numeric_order(spark):
    rows = [(1, at("2024-01-01"), 10, "Tea", 1.0), (2, at("2024-01-01"), 2, "Oil", 1.0)]
    features = build_feature_table(
        normalize_history(table(spark, rows, "sku_lines"), "sku"), "sku"
    )
    assert_same_rows(features.select("sku", "sku_encoded"), [(2, 0), (10, 1)])


@pytest.fixture(scope="module")
def scored(spark):
    history = make_history_df(spark, SALES_ROWS)
    active_products = forecast.find_forecast_products(history)
    probability = F.lit(PROBABILITIES)[F.col("line_id") - 1]
    return (
        compute_line_features(history, active_products).withColumn(
            "sell_probability", probability
        ),
        active_products,
    )


@pytest.mark.parametrize(
    ("settings", "line_ids"),
    [
        (ForecastSettings(), [1, 2, 3, 8]),
        (ForecastSettings(likeliest_lines=1), [2]),
        (ForecastSettings(min_idle_weeks=0), [1, 2, 3]),
        (ForecastSettings(min_idle_weeks=1), []),
    ],
)
def test_candidate_thresholds_are_exclusive(scored, settings, line_ids):
    candidates = forecast.filter_candidate_lines(scored[0], settings=settings)
    assert sorted(row.line_id for row in candidates.collect()) == line_ids


def test_forecast_selects_earliest_highest_probability_line_and_caps_before_rounding(
    scored,
):
    def estimate(grid):
        return grid.withColumn(
            "estimated_qty", F.when(F.col("pno") == "AAA1", 7.2).otherwise(20)
        )

    scored_df, active_products = scored
    forecast_df = forecast.forecast_from_candidates(
        forecast.filter_candidate_lines(scored_df),
        active_products,
        estimate,
        date(2024, 12, 24),
        date(2025, 1, 6),
    )
    columns = [
        "row_no",
        "iso_week",
        "sale_month",
        "product_name",
        "best_line_id",
        "predicted_quantity",
    ]
    assert_same_rows(
        forecast.with_forecast_row_numbers(forecast_df).select(*columns),
        [
            (1, 1, 12, "Rice", 2, 8.0),
            (2, 1, 12, "Oil", 8, 14.0),
            (3, 2, 1, "Rice", 2, 8.0),
            (4, 2, 1, "Oil", 8, 14.0),
        ],
    )
