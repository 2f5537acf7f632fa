"""Tests for named queries: reference SQL parity on sample and edge-case tables, and empty input."""

import re
from pathlib import Path

import pytest

from shelfcast.errors import UnknownStoreError
from shelfcast.plans.forecasting import SELECTED_STORE, OUTLOOK_STORE
from shelfcast.plans.registry import named_queries, get_reference_sql
from tests.support import (
    assert_matches_sql,
    assert_scalable_plans,
    get_data_folder,
    write_tables,
)

QUERIES = named_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
SINGLE_STORE_QUERIES = {
    "forecast_store": SELECTED_STORE,
    "forecast_from_stored_history": OUTLOOK_STORE,
}
SINGLE_ROW_QUERIES = {"anchor_date", "input_diagnostics"}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    folder = get_data_folder("sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, folder), get_reference_sql(QUERIES[name]), folder
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_folder, as_if_large, must_scale, name
):
    result = QUERIES[name](spark, odd_folder)
    assert_scalable_plans(result)
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), odd_folder)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SINGLE_STORE_QUERIES))
def test_handles_empty_tables(spark, empty_folder, name):
    assert len(QUERIES[name](spark, empty_folder).collect()) == (
        name in SINGLE_ROW_QUERIES
    )


@pytest.mark.parametrize(("name", "store"), SINGLE_STORE_QUERIES.items())
def test_store_without_sales_raises_only_if_unknown(
    spark, empty_folder, tmp_path, name, store
):
    assert QUERIES[name](
        spark, write_tables(tmp_path, stores=[(store, "New")])
    ).isEmpty()
    with pytest.raises(UnknownStoreError, match=store):
        QUERIES[name](spark, empty_folder)


def test_query_docs_are_up_to_date():
    markdown = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE))
    assert documented == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }
