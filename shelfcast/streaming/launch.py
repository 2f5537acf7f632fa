"""Launchers that start each streaming job on a folder of input tables.

Each launcher takes the Spark session, the input folder, the folder for the job's output tables and
checkpoint, and the trigger interval (None to process all available data and stop).
"""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.baselines import compute_baseline_quantities
from shelfcast.operators.history import normalize_history
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming import exports, products, ranking, requests

Queries = list[StreamingQuery]
Launcher = Callable[[SparkSession, str, str, str | None], Queries]


def cleaning(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Clean export_lines, writing to the history and quarantine tables."""
    return exports.clean_continuously(
        stream_table(spark, tables, "export_lines"), folder, every
    )


def history_upsert(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Upsert export_lines into a history table seeded from sales_history."""
    history_table = exports.open_history_table(
        spark, folder, read_table(spark, tables, "sales_history")
    )
    exports_df = stream_table(spark, tables, "export_lines")
    return [
        exports.start_history_upsert(
            exports_df, history_table, f"{folder}/checkpoint", every
        )
    ]


def weekly_sku_demand(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Maintain weekly demand per SKU from sku_lines."""
    return [
        products.keep_weekly_demand(
            stream_table(spark, tables, "sku_lines"), folder, every
        )
    ]


def top_products(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Maintain each store's best sellers from sales_history."""
    return [
        ranking.keep_top_products(
            stream_table(spark, tables, "sales_history"), folder, every
        )
    ]


def product_states(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Maintain the latest forecast inputs for each product in sales_history."""
    sales_df = stream_table(spark, tables, "sales_history")
    return [products.keep_product_states(sales_df, folder, every)]


def selling_spells(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Maintain the selling spells of each product in sales_history."""
    sales_df = stream_table(spark, tables, "sales_history")
    return [products.keep_selling_spells(sales_df, folder, every)]


def request_answers(
    spark: SparkSession, tables: str, folder: str, every: str | None
) -> Queries:
    """Answer forecast_requests using baseline quantities computed from sales_history."""
    requests_df = stream_table(spark, tables, "forecast_requests")
    stores_df = read_table(spark, tables, "stores")
    quantities_df = compute_baseline_quantities(
        normalize_history(read_table(spark, tables, "sales_history"))
    )
    return [
        requests.start_answering_requests(
            requests_df, stores_df, quantities_df, folder, every
        )
    ]


STREAM_LAUNCHERS: dict[str, Launcher] = {
    "cleaning": cleaning,
    "history-upsert": history_upsert,
    "weekly-sku-demand": weekly_sku_demand,
    "top-products": top_products,
    "product-states": product_states,
    "selling-spells": selling_spells,
    "request-answers": request_answers,
}
