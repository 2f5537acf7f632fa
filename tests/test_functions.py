"""Tests for column expressions on hand-picked inputs. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import codes, dates, periods, quantities, text
from tests.support import at, collect_rows, table


def assert_function_outputs(spark, function, schema, cases):
    """Apply a function to the schema's columns and check each (*inputs, expected) case."""
    df = table(spark, [case[:-1] for case in cases], schema)
    result = function(*map(F.col, df.columns))
    assert collect_rows(df.select("*", result.alias("result"))) == cases


def test_missing_markers_require_exact_match(spark):
    cases = [(marker, None) for marker in text.MISSING_MARKERS]
    cases += [(field, field) for field in (None, " ", " NA", "none", "Null", "N/A ")]
    assert_function_outputs(spark, text.blank_missing, "field string", cases)


def test_parses_plain_numbers(spark):
    cases = [(" 4 ", 4.0), ("+007", 7.0), ("-1.5", -1.5), (".5", 0.5), ("6.", 6.0)]
    invalid = [
        "1e3",
        "1,000",
        "2 cs",
        ".",
        "-",
        "1.2.3",
        "1d",
        "４",
        "4\n",
        "\t4",
        "Infinity",
        None,
    ]
    assert_function_outputs(
        spark, text.plain_number, "field string", cases + [(f, None) for f in invalid]
    )


def test_money_accepts_dollar_sign_and_thousands_separators(spark):
    cases = [("1,250.00", 1250.0), ("-$1,000,000", -1e6), (" $4.50 ", 4.5), (".5", 0.5)]
    invalid = ["1,25", "12,50.00", "free", "10.0%", "$", None]
    assert_function_outputs(
        spark, text.money, "field string", cases + [(f, None) for f in invalid]
    )


def test_parses_supported_date_formats(spark):
    cases = [
        ("9/3/2024", at("2024-09-03")),
        (" 02/29/2024 23:59:59 ", at("2024-02-29 23:59:59")),
        ("2024-03-10 02:30:00", at("2024-03-10 02:30")),
        ("1582-10-10", at("1582-10-10")),
    ]
    invalid = [
        "2/29/2023",
        "2024-9-3",
        "9/3/24",
        "9/3/2024 24:00:00",
        "9/3/2024 10:00",
        None,
    ]
    invalid += [
        "9/3/2024  10:00:00",
        "9/3/2024 10:00:60",
        "2024-09-03T10:00:00",
        "0000-01-01",
    ]
    assert_function_outputs(
        spark, dates.readable_date, "text string", cases + [(t, None) for t in invalid]
    )


def test_history_date_also_accepts_iso_timestamps(spark):
    cases = [
        ("2024-03-10T02:30:00.000250", at("2024-03-10 02:30:00.000250")),
        ("2024-03-10T02:30:00.000+05:30", at("2024-03-10 02:30")),
        ("3/10/2024", at("2024-03-10")),
        ("2024-03", None),
    ]
    assert_function_outputs(spark, dates.history_date, "text string", cases)


@pytest.mark.parametrize(
    "function", [codes.product_code, codes.code_rule, codes.is_cut_code]
)
def test_product_code_extraction(spark, function):
    expected_index = 1 + [codes.product_code, codes.code_rule, codes.is_cut_code].index(
        function
    )
    cases = [
        ("ABC12 TIGIN", "TIGIN", "exception", False),
        ("TICHA+TICAR", "TICAR", "exception", False),
        ("Grain:RIC10LB (rice)", "RIC10LB", "pattern", False),
        ("ABCDE1", "ABCDE1", "pattern", False),
        ("SEMOLINA20LB", "OLINA20LB", "pattern", True),
        ("tin4x6", "tin4x", "pattern", True),
        ("éPEP३०cs", "PEP३०cs", "pattern", False),
        ("tigin KX40", "N/A", "none", False),
        (None, "N/A", "none", False),
    ]
    assert_function_outputs(
        spark,
        function,
        "item string",
        [(case[0], case[expected_index]) for case in cases],
    )


def test_six_month_lookback_preserves_time_and_clamps_to_month_end(spark):
    cases = [
        (at("2024-08-31 10:00"), at("2024-02-29 10:00")),
        (at("2024-09-10 02:30"), at("2024-03-10 02:30")),
    ]
    assert_function_outputs(spark, periods.ranked_since, "anchor timestamp_ntz", cases)


def test_whole_days_counts_24_hour_periods_regardless_of_dst(spark):
    cases = [
        (at("2024-01-01 23:00"), at("2024-01-02 01:00"), 0),
        (at("2024-03-10 02:30"), at("2024-03-11 02:30"), 1),
        (at("2024-03-09 12:00"), at("2024-03-10 12:00"), 1),
        (at("2023-01-01 12:00"), at("2024-01-01 11:59"), 364),
    ]
    assert_function_outputs(
        spark, periods.whole_days, "start timestamp_ntz, end timestamp_ntz", cases
    )


def test_mondays_between_has_inclusive_bounds(spark):
    cases = [
        (date(2024, 10, 28), date(2024, 11, 3), [date(2024, 10, 28)]),
        (date(2024, 12, 24), date(2025, 1, 6), [date(2024, 12, 30), date(2025, 1, 6)]),
        (date(2024, 10, 29), date(2024, 11, 3), None),
        (date(2024, 11, 30), date(2024, 11, 1), None),
        (None, date(2024, 11, 1), None),
    ]
    assert_function_outputs(
        spark, periods.mondays_between, "first date, last date", cases
    )


def test_estimates_are_capped_then_rounded_up_without_lower_bound(spark):
    def cap_and_round_up(estimate, max_qty):
        return quantities.round_up(quantities.cap_estimate(estimate, max_qty, 1.5))

    cases = [
        (7.2, 100.0, 8.0),
        (20.0, 9.0, 14.0),
        (-1.2, 9.0, -1.0),
        (1e30, 1e30, 1e30),
        (None, 9.0, None),
    ]
    assert_function_outputs(
        spark, cap_and_round_up, "estimate double, max_qty double", cases
    )
