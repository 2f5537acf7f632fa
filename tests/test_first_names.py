"""Looking up each product's earliest name must not sort the entire history."""

import re

from shelfcast.operators.features import find_active_products
from shelfcast.operators.history import normalize_history
from tests.support import assert_same_rows, at, plan_of, table


def test_semi_join_filters_later_lines_even_if_products_are_too_large_to_broadcast(
    spark, as_if_large
):
    lines = [
        (1, "shop", at("2024-08-02"), "AAA1", "renamed", 1.0),
        (2, "shop", at("2024-08-01"), "AAA1", "tea", 1.0),
        (3, "shop", at("2024-08-01"), "AAA1", "green tea", 1.0),
        (4, "shop", at("2024-08-02"), "BBB2", None, 1.0),
        (5, "shop", at("2024-08-03"), "BBB2", "rice", 1.0),
        (6, "shop", None, "BBB2", "undated", 1.0),
    ]
    active = find_active_products(
        normalize_history(table(spark, lines, "sales_history"))
    )
    names_df = active.with_names(active.products).select("pno", "product_name")
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_of(names_df))
    assert_same_rows(names_df, [("AAA1", "tea"), ("BBB2", None)])
