"""Next-week demand models for each product, evaluated on a holdout of the latest weeks.

Unlike the two-stage forecast, these use only data available before each Monday. They are linear in
a product's recent weekly rates, so they are cheap to fit and, unlike trees, extrapolate to a best
seller whose volume far exceeds that of every other product.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.periods import weeks_between
from shelfcast.functions.quantities import round_up
from shelfcast.models.bins import input_vector
from shelfcast.operators.history import anchor
from shelfcast.operators.weekly import (
    PRODUCT_WEEK_KEY,
    compute_monday_features,
    compute_weekly_totals,
    lookback_window,
)
from shelfcast.sources.scratch import materialize

HOLDOUT_WEEKS = 8

_RATE_WEEKS = (13, 52)
_SELL_INPUTS = [
    "lines_last_4w",
    "lines_rate_13",
    "lines_rate_52",
    "days_since_last_sale",
    "age",
]
_QTY_INPUTS = ["qty_last_week", "qty_last_4w", "qty_rate_13", "qty_rate_52"]
# Just enough regularisation to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-4

# Added to the estimate in the demand-to-estimate ratio, so that an estimate of 0 can be scaled.
_ESTIMATE_OFFSET = 0.25
# Products with at least this many lines per week are stable enough to share one frequency bucket.
_STEADY_SELLER_MIN_LINES = 64
_MAX_RATIO = 1_000


def _split_train_holdout(
    history: DataFrame, holdout_weeks: int
) -> tuple[DataFrame, DataFrame]:
    """Build Monday features with long-run weekly rates and split off the latest weeks as holdout."""
    monday = F.col("week_start")
    age = weeks_between(F.min(monday).over(lookback_window()), monday)
    rates = {
        f"{name}_rate_{weeks}": F.sum(name).over(lookback_window(weeks))
        / F.least(age, F.lit(weeks))
        for name in ("lines", "qty")
        for weeks in _RATE_WEEKS
    }
    features = materialize(
        compute_monday_features(
            compute_weekly_totals(history), anchor(history), age=age, **rates
        )
    )
    holdout_mondays = F.slice(
        F.sort_array(F.collect_set(monday), asc=False), 1, holdout_weeks
    )
    holdout_start = F.lit(
        features.agg(F.array_min(holdout_mondays).cast("string")).first()[0]
    ).cast("date")
    return features.where(monday < holdout_start), features.where(
        monday >= holdout_start
    )


def _with_sell_probability(train_df: DataFrame, df: DataFrame) -> DataFrame:
    features = array_to_vector(F.array(*[F.log(name) for name in _SELL_INPUTS]))
    classifier = LogisticRegression(
        labelCol="will_sell", family="binomial", regParam=_RIDGE_PENALTY
    )
    scored = classifier.fit(train_df.withColumn("features", features)).transform(
        df.withColumn("features", features)
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("sell_probability")
    )


def _fit_demand_model(train_df: DataFrame) -> LinearRegressionModel:
    """Fit weighted least squares, assuming that a row's variance grows with its weekly rate."""
    columns = {
        "features": input_vector(_QTY_INPUTS),
        "weight": 1 / (1 + F.abs("qty_rate_13")),
    }
    regression = LinearRegression(
        labelCol="next_qty", weightCol="weight", regParam=_RIDGE_PENALTY
    )
    return regression.fit(train_df.withColumns(columns))


def _with_expected_qty(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    predictions = model.transform(df.withColumn("features", input_vector(_QTY_INPUTS)))
    expected_qty = F.greatest("prediction", F.lit(0.0))
    return predictions.select(*df.columns, expected_qty.alias("expected_qty"))


def demand_estimates(
    history: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Return sell probability, expected qty and actuals for each product and holdout week."""
    train_df, holdout_df = _split_train_holdout(history, holdout_weeks)
    prediction_cols = ["sell_probability", "expected_qty"]
    if train_df.isEmpty():
        result = holdout_df.limit(0).withColumns(
            dict.fromkeys(prediction_cols, F.lit(0.0))
        )
    else:
        result = _with_expected_qty(
            _fit_demand_model(train_df), _with_sell_probability(train_df, holdout_df)
        )
    return result.select(*PRODUCT_WEEK_KEY, "will_sell", "next_qty", *prediction_cols)


def _calibrate_stock_multiplier(predictions: DataFrame, service_level: float) -> Column:
    """Return the stock level as a multiple of expected_qty, calibrated on rows with known demand.

    Demand is more dispersed for slow movers than for steady sellers, so the multiplier is the
    quantile of the demand-to-estimate ratio within each of about two dozen sales frequency buckets.
    """
    bucket = F.floor(
        2 * F.log2(F.least("lines_rate_52", F.lit(_STEADY_SELLER_MIN_LINES)))
    )
    smoothed_qty = F.col("expected_qty") + _ESTIMATE_OFFSET
    # Clamp and round the ratio to limit its cardinality, which bounds the exact percentile's memory.
    ratio = F.round(
        F.least(
            F.greatest(F.col("next_qty") / smoothed_qty, F.lit(0)), F.lit(_MAX_RATIO)
        ),
        2,
    )
    ratios = predictions.select(bucket.alias("band"), ratio.alias("ratio"))
    multipliers = dict(
        ratios.rollup("band").agg(F.percentile("ratio", service_level)).collect()
    )
    default_multiplier = multipliers.pop(None)
    bucket_cases = [
        F.when(bucket == bucket_id, multiplier)
        for bucket_id, multiplier in multipliers.items()
    ]
    return round_up(F.coalesce(*bucket_cases, F.lit(default_multiplier)) * smoothed_qty)


def stock_levels(
    history: DataFrame, service_level: float = 0.9, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Estimate the stock needed to meet the service level for each product and holdout week."""
    train_df, holdout_df = _split_train_holdout(history, holdout_weeks)
    if train_df.isEmpty():
        result = holdout_df.limit(0).withColumn("stock_level", F.lit(0.0))
    else:
        model = _fit_demand_model(train_df)
        stock_level = _calibrate_stock_multiplier(
            _with_expected_qty(model, train_df), service_level
        )
        result = _with_expected_qty(model, holdout_df).withColumn(
            "stock_level", stock_level
        )
    is_covered = F.col("next_qty") <= F.col("stock_level")
    return result.select(
        *PRODUCT_WEEK_KEY, "next_qty", "stock_level", is_covered.alias("is_covered")
    )
