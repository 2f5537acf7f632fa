"""Save and load a two-stage model together with its product encoding.

Each save goes to a new version directory and writes its manifest last, so an interrupted save can
never pair a new classifier with a stale product encoding.
"""

import json
import logging
from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingOutputError
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.two_stage import TwoStageModel
from shelfcast.operators.features import get_model_inputs
from shelfcast.settings import BoostingSettings, ForecastSettings
from shelfcast.sources import storage

log = logging.getLogger(__name__)

_STAGES = {"classifier": GBTClassificationModel, "regressor": GBTRegressionModel}
# The subdirectories that MLlib writes for a tree ensemble.
_STAGE_PARTS = ("metadata", "treesMetadata", "data")


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return storage.glob(spark, path, "version-*")


def save_model(model: TwoStageModel, path: str) -> None:
    """Save both stages, the product encoding and the settings as a new version under ``path``."""
    spark = model.dictionary.sparkSession
    versions = [
        int(version_dir.rpartition("-")[2])
        for version_dir in _list_versions(spark, path)
    ]
    version_dir = f"{path}/version-{max(versions, default=0) + 1:06d}"
    model.dictionary.write.parquet(f"{version_dir}/dictionary")
    stages = {name: getattr(model, name).model for name in _STAGES}
    fitted = [name for name, stage in stages.items() if stage is not None]
    for name in fitted:
        stages[name].save(f"{version_dir}/{name}")
    thresholds = {name: getattr(model, name).cuts for name in fitted}
    on_many = [name for name in fitted if getattr(model, name).on_many]
    stage_metadata = {"fitted": fitted, "cuts": thresholds, "on_many": on_many}
    manifest = json.dumps(
        {"key": model.key, "settings": asdict(model.settings), **stage_metadata}
    )
    spark.range(1, numPartitions=1).select(F.lit(manifest)).write.text(
        f"{version_dir}/manifest"
    )


def _find_latest_complete_version(spark: SparkSession, path: str) -> str:
    version_dirs = _list_versions(spark, path)
    if not version_dirs:
        raise MissingOutputError(f"no saved models at {path}")
    for version_dir in reversed(version_dirs):
        if storage.is_complete(spark, f"{version_dir}/manifest"):
            return version_dir
        log.warning("Ignoring the partly saved models at %s", version_dir)
    raise MissingOutputError(f"the models at {path} are only partly saved")


def load_model(spark: SparkSession, path: str) -> TwoStageModel:
    """Load the latest fully saved version of the model."""
    version_dir = _find_latest_complete_version(spark, path)
    manifest = json.loads(spark.read.text(f"{version_dir}/manifest").first().value)
    key = manifest["key"]
    fitted = manifest["fitted"]
    settings = manifest["settings"]
    subdirs = [
        "dictionary",
        *[f"{name}/{subdir}" for name in fitted for subdir in _STAGE_PARTS],
    ]
    missing = [
        subdir
        for subdir in subdirs
        if not storage.is_complete(spark, f"{version_dir}/{subdir}")
    ]
    if missing:
        raise MissingOutputError(
            f"the models at {version_dir} are only partly saved: no {missing[0]}"
        )

    def load_stage(name: str) -> BoostedTrees:
        model = _STAGES[name].load(f"{version_dir}/{name}") if name in fitted else None
        thresholds = manifest.get("cuts", {}).get(name, ())
        return BoostedTrees(
            get_model_inputs(key),
            model,
            thresholds,
            name in manifest.get("on_many", ()),
        )

    return TwoStageModel(
        key,
        ForecastSettings(
            **{**settings, "boosting": BoostingSettings(**settings["boosting"])}
        ),
        spark.read.parquet(f"{version_dir}/dictionary"),
        load_stage("classifier"),
        load_stage("regressor"),
    )
