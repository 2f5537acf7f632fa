"""Check that a boosted model depends only on its training data and seed."""

import pickle
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.sampling import is_holdout
from shelfcast.models import boosting, evaluation
from shelfcast.operators.history import normalize_history
from shelfcast.plans.forecasting import forecast_demand
from shelfcast.settings import BoostingSettings
from tests.support import assert_same_rows, at, get_data_folder, stop, table

TWO_CORE_SCRIPT = """
import pickle, sys
from shelfcast.plans.forecasting import forecast_demand
from shelfcast.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "3"})
with open(sys.argv[2], "wb") as file:
    pickle.dump(forecast_demand(spark, sys.argv[1]).toArrow(), file)
"""


def test_forecast_is_independent_of_core_count(spark, tmp_path):
    data_dir = get_data_folder("sf0.1")
    result_path = tmp_path / "forecast"
    command = [sys.executable, "-c", TWO_CORE_SCRIPT, data_dir, str(result_path)]
    with subprocess.Popen(command, cwd=Path(__file__).parent.parent) as process:
        forecast_df = forecast_demand(spark, data_dir)
    assert process.returncode == 0
    assert_same_rows(forecast_df, pickle.loads(result_path.read_bytes()))


@pytest.mark.parametrize("line_count", [3_000, 450_000])
def test_training_uses_all_rows_with_unbinned_features(spark, monkeypatch, line_count):
    fit_inputs = []
    monkeypatch.setattr(
        boosting.GBTRegressor, "fit", lambda _, df: fit_inputs.append(df)
    )
    size = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") / 7).alias("size")
    train_df = spark.range(line_count).select(size, (F.col("id") % 2).alias("qty"))
    boosting.fit_regressor(train_df, ["size"], "qty", BoostingSettings(), seed=42)
    totals_df = fit_inputs[0].agg(
        F.count("*"), F.sum("weight"), F.sum(F.col("label") * F.col("weight"))
    )
    assert_same_rows(totals_df, [(line_count * 2 // 3 + 1, line_count, line_count / 2)])


def test_holdout_rows_are_scored_but_excluded_from_training(spark, monkeypatch):
    for estimator in (boosting.GBTClassifier, boosting.GBTRegressor):
        monkeypatch.setattr(estimator, "fit", stop)
    holdout_ids = sorted(
        spark.range(100).where(is_holdout(F.col("id"), 0.2, 42)).collect()
    )
    rows = [
        (holdout_ids[n].id, "shop", at("2024-08-01"), "AAA1", None, 5.0 + n)
        for n in range(3)
    ]
    history_df = normalize_history(table(spark, rows, "sales_history"))
    predictions_df = evaluation.predict_quantities(history_df).select(
        "is_holdout", "qty", "estimated_qty"
    )
    assert_same_rows(
        predictions_df, [(True, 5.0, 5.0), (True, 6.0, 5.5), (True, 7.0, 6.0)]
    )
    scores_df = evaluation.predict_sell_probabilities(history_df).select(
        "is_holdout", "sell_probability"
    )
    assert_same_rows(scores_df, [(True, 0.5)] * 3)
