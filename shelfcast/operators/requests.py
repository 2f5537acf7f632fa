"""Validate and answer forecast requests logged by a form, each for one store and date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.periods import (
    add_weeks,
    calendar_features,
    count_mondays,
    first_monday,
    steps,
)
from shelfcast.operators.history import with_store_anchor
from shelfcast.operators.leaders import top_n_per_group
from shelfcast.operators.lookup import join_lookup

OK = "ok"


def with_status(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's columns, first_day, last_day, mondays and status to each request.

    The status is unknown_store, bad_date, reversed, no_monday or ok. There is no default store.
    """
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    status = (
        F.when(F.col("store").isNull(), "unknown_store")
        .when(first_day.isNull() | last_day.isNull(), "bad_date")
        .when(first_day > last_day, "reversed")
        .when(F.col("mondays") == 0, "no_monday")
        .otherwise(OK)
    )
    store_lookup = stores.withColumn("store_option", F.col("store"))
    return (
        join_lookup(requests, store_lookup, ["store_option"], "left")
        .withColumn("first_day", parse_iso_date(F.col("start_date")))
        .withColumn("last_day", parse_iso_date(F.col("end_date")))
        .withColumn("mondays", count_mondays(first_day, last_day))
        .withColumn("status", status)
    )


def validate_requests(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Deduplicate the logged requests and add their validation status."""
    return with_status(requests.distinct(), stores.select("store"))


def get_latest_request_per_store(validated_requests: DataFrame) -> DataFrame:
    """Return each store's latest valid request, breaking ties by the highest request_id."""
    newest_first = [F.desc("submitted_at"), F.desc("request_id")]
    return top_n_per_group(
        validated_requests.where(F.col("status") == OK), ["store"], newest_first
    )


def summarize_requested_mondays(
    validated_requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Count valid requests per store and Monday, with the days elapsed from the store's anchor.

    Requests that cover the same Mondays are pre-aggregated before their ranges are exploded.
    """
    monday = F.col("forecast_date")
    request_counts = (
        validated_requests.where(F.col("status") == OK)
        .groupBy(
            "store", first_monday(F.col("first_day")).alias("first_monday"), "mondays"
        )
        .agg(
            F.count("*").alias("requests"), F.min("submitted_at").alias("submitted_at")
        )
        .withColumn("week", F.explode(steps(F.col("mondays"))))
        .groupBy(
            "store",
            add_weeks(F.col("first_monday"), F.col("week")).alias("forecast_date"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.min("submitted_at").alias("first_submitted_at"),
        )
    )
    return (
        with_store_anchor(request_counts, history)
        .withColumns(calendar_features(monday))
        .withColumn("days_ahead", F.datediff(monday, F.col("anchor_at").cast("date")))
        .drop("anchor_at")
    )


def summarize_store_forecasts(stores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the product count and total weekly predicted_quantity for each store in ``stores``."""
    store_totals = predictions.groupBy("store").agg(
        F.count("*").alias("products"),
        F.sum("predicted_quantity").alias("weekly_quantity"),
    )
    return stores.select("store").join(store_totals, "store", "left").fillna(0)


def build_responses(requests: DataFrame, store_forecasts: DataFrame) -> DataFrame:
    """Build a response for each request from the output of ``summarize_store_forecasts``."""
    is_ok = F.col("status") == OK
    mondays = F.col("mondays")
    return with_status(requests, store_forecasts).select(
        "request_id",
        "status",
        F.when(is_ok, mondays).alias("mondays"),
        F.when(is_ok, F.col("products")).alias("products"),
        F.when(is_ok, mondays * F.col("weekly_quantity")).alias("total_quantity"),
    )
