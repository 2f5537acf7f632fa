"""Models trained on large datasets score with compiled trees, which must match MLlib's scores."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.models import boosting, two_stage
from shelfcast.models.saving import load_model, save_model
from shelfcast.settings import BoostingSettings
from tests.support import assert_same_rows, make_history_df, plan_of
from tests.test_binned_fits import SETTINGS, seeded_random_int, force_packed_fit


@pytest.mark.parametrize("fit", [boosting.fit_classifier, boosting.fit_regressor])
def test_compiled_trees_match_mllib_scores_without_udfs(spark, monkeypatch, fit):
    features = {
        "size": (seeded_random_int(1, 10**6) - 10**5) / 7e9,
        "week": 2 * seeded_random_int(2, 9),
    }
    label = (
        F.col("size") * (F.col("week") + 1) > seeded_random_int(3, 10**6) / 1e9
    ).cast("int")
    train_df = spark.range(5_000).withColumns(features).withColumn("sold", label)
    force_packed_fit(monkeypatch)
    model = fit(train_df, list(features), "sold", BoostingSettings(trees=3), 42)
    # Odd weeks fall on a split threshold, and the highest weeks are outside the training range.
    test_df = train_df.withColumn("week", seeded_random_int(2, 20))
    scored_df = model.predict(test_df, "estimate", F.lit(None))
    assert "UDF" not in plan_of(scored_df)
    expected = replace(model, on_many=False).predict(test_df, "estimate", F.lit(None))
    assert scored_df.dtypes == expected.dtypes
    assert_same_rows(scored_df, expected)


def test_loaded_models_use_compiled_trees(spark, monkeypatch, tmp_path):
    sales = [
        (f"2024-08-{day:02d}", f"AAA{day % 3}", "tea", 2.0 + day)
        for day in range(1, 29)
    ]
    force_packed_fit(monkeypatch)
    forecaster = two_stage.fit(make_history_df(spark, sales), settings=SETTINGS)
    save_model(forecaster.model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    for stage in (loaded_model.classifier, loaded_model.regressor):
        assert stage.model is not None
        assert "UDF" not in plan_of(
            stage.predict(forecaster.candidates, "estimate", F.lit(None))
        )
