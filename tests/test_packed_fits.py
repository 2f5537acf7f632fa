"""Tests that boosting on packed arrays, used for large training sets, matches MLlib's trees."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.models import boosting, growing, packed
from shelfcast.settings import BoostingSettings
from tests.support import assert_same_rows, collect_rows, session_settings
from tests.test_binned_fits import seeded_random_int, force_packed_fit

BOOSTING_SETTINGS = BoostingSettings(trees=4, max_depth=4, max_bins=300)
INPUT_COLUMNS = ["size", "week", "same"]


@pytest.fixture
def lines(spark):
    features = {
        "size": seeded_random_int(1, 10**6) / 7 - 500,
        "week": 2 * seeded_random_int(2, 9),
        "same": F.lit(3),
    }
    label = (
        F.col("size") * (F.col("week") + 1) > seeded_random_int(3, 4 * 10**6) - 10**6
    ).cast("int")
    return spark.range(30_000).withColumns(features).withColumn("sold", label)


@pytest.mark.parametrize("fit", [boosting.fit_classifier, boosting.fit_regressor])
def test_packed_fit_matches_mllib(lines, monkeypatch, fit):
    # Odd weeks fall on split thresholds, and the last weeks are outside the training range.
    test_df = lines.where("id < 3000").withColumn("week", seeded_random_int(2, 20))
    mllib_model = fit(lines, INPUT_COLUMNS, "sold", BOOSTING_SETTINGS, 42)
    force_packed_fit(monkeypatch)
    monkeypatch.setattr(packed, "_BLOCK_EXAMPLES", 500)
    monkeypatch.setattr(growing, "_NODES_AT_ONCE", 3)
    monkeypatch.setattr(growing, "_CHAINED_TREES", 3)
    packed_model = fit(lines, INPUT_COLUMNS, "sold", BOOSTING_SETTINGS, 42)
    assert packed_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-9
    )
    predictions = [
        model.predict(test_df, "estimate", F.lit(None))
        for model in (packed_model, mllib_model)
    ]
    assert_same_rows(*predictions)


def test_packed_fit_ignores_row_order_and_leaves_no_cached_rdds(
    spark, lines, monkeypatch
):
    def fit_and_predict(train_df):
        model = boosting.fit_regressor(
            train_df, INPUT_COLUMNS, "sold", replace(BOOSTING_SETTINGS, trees=2), 42
        )
        return sorted(
            collect_rows(
                model.predict(lines.where("id < 500"), "estimate", F.lit(None))
            )
        )

    force_packed_fit(monkeypatch)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    expected = fit_and_predict(lines)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}
    ):
        assert fit_and_predict(lines.repartition(5)) == expected
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    ("inputs", "target"), [(INPUT_COLUMNS, "0.1D"), (["same"], "id % 2 / 5")]
)
def test_packed_fit_predicts_mean_when_no_split_exists(
    lines, monkeypatch, inputs, target
):
    force_packed_fit(monkeypatch)
    model = boosting.fit_regressor(
        lines.withColumn("qty", F.expr(target)), inputs, "qty", BOOSTING_SETTINGS, 42
    )
    predictions = model.predict(lines, "estimate", F.lit(None)).select("estimate")
    assert_same_rows(predictions.distinct(), [(0.1,)])
    assert model.importances() == dict.fromkeys(inputs, 0.0)


def test_equal_probabilities_in_different_leaves_tie_exactly(lines, monkeypatch):
    force_packed_fit(monkeypatch)
    lines = lines.withColumn("sold", (~F.col("week").isin(4, 10)).cast("int"))
    model = boosting.fit_classifier(lines, INPUT_COLUMNS, "sold", BOOSTING_SETTINGS, 42)
    assert (
        model.predict(lines, "estimate", F.lit(None))
        .select("estimate")
        .distinct()
        .count()
        == 2
    )
