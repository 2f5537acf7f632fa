"""Training and scoring of MLlib gradient-boosted trees on named feature columns of sales lines.

Training keeps its examples in memory and scans them once per level of every tree, so lines that no
tree can distinguish are first aggregated into one weighted example. Lines are grouped by feature
values or, for large datasets, by feature bins. If many examples remain, the trees are trained by
``shelfcast.models.growing`` instead. All code paths produce the same trees, unless rounding breaks
a tie between equally good splits. The model depends only on the data and the seed, not on row
order, file layout or the cluster.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import with_pushdown_barrier
from shelfcast.models.bins import BinThresholds, input_vector, tree_cuts, with_bins
from shelfcast.models.ensembles import to_mllib_model
from shelfcast.models.growing import grow_trees
from shelfcast.models.scoring import can_compile, with_compiled_score
from shelfcast.settings import BoostingSettings
from shelfcast.sources.scratch import checkpoint, materialize

# Below this line count, aggregating by bin costs more than it saves.
_MIN_BINNED_LINES = 1_000_000
# Below this example count, MLlib's scans take less time than starting Python tasks.
_MIN_PACKED_EXAMPLES = 250_000


def _with_features(
    df: DataFrame, inputs: Sequence[str], cuts: BinThresholds
) -> DataFrame:
    binned_df, feature_cols = with_bins(df, inputs, cuts)
    return binned_df.withColumn("features", input_vector(feature_cols))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model and its feature names. ``model`` is None if there was no training data.

    If ``cuts`` is non-empty, the model expects binned features instead of raw values. ``on_many``
    marks a model fitted on a large training set. Such a model is expected to score large tables,
    so its trees are compiled for scoring.
    """

    inputs: Sequence[str]
    model: GBTClassificationModel | GBTRegressionModel | None
    cuts: BinThresholds = ()
    on_many: bool = False

    def predict(self, df: DataFrame, name: str, untrained: Column) -> DataFrame:
        """Add the prediction, or a classifier's probability of class 1, as column ``name``.

        Falls back to ``untrained`` if there is no model.
        """
        if self.model is None:
            return df.withColumn(name, untrained)
        if self.on_many and can_compile(self.model):
            return with_compiled_score(df, self.model, self.inputs, name)
        prediction = F.col("prediction")
        if isinstance(self.model, GBTClassificationModel):
            prediction = vector_to_array("probability")[1]
        scored_df = self.model.transform(_with_features(df, self.inputs, self.cuts))
        return scored_df.select(
            *df.columns, with_pushdown_barrier(prediction).alias(name)
        )

    def mean_errors(self, lines: DataFrame, target: str) -> list[float]:
        """Return a regressor's mean absolute error on ``lines`` after each boosting iteration."""
        examples = _with_features(lines, self.inputs, self.cuts).select(
            "features", F.col(target).alias("label"), F.lit(1.0).alias("weight")
        )
        return self.model.evaluateEachIteration(examples, "absolute")

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the split gain on the training data."""
        if self.model is None:
            return {}
        return dict(zip(self.inputs, self.model.featureImportances.toArray().tolist()))


@dataclass(frozen=True)
class TrainingSet:
    """Lines aggregated into materialized, weighted examples, reusable for models of any size.

    Attributes:
        estimator: The estimator class the examples were prepared for.
        inputs: The feature column names.
        rows: The weighted examples, or None if the input was empty.
        count: An upper bound on the number of examples.
        max_bins: The maximum number of bins per feature.
        cuts: The bin thresholds, if the lines were aggregated by bin.
        are_many: Whether the rows are formatted for ``grow_trees`` instead of the estimator.
    """

    estimator: type[GBTClassifier | GBTRegressor]
    inputs: Sequence[str]
    rows: DataFrame | None
    count: int
    max_bins: int
    cuts: BinThresholds = ()
    are_many: bool = False

    def fit(self, boosting: BoostingSettings, seed: int) -> BoostedTrees:
        """Fit a model using the tree count, depth and step size from ``boosting``."""
        if self.rows is None:
            return BoostedTrees(self.inputs, None)
        gbt = self.estimator(
            weightCol="weight",
            maxIter=boosting.trees,
            maxDepth=boosting.max_depth,
            stepSize=boosting.step_size,
            maxBins=self.max_bins,
            seed=seed,
        )
        if not self.are_many:
            return BoostedTrees(self.inputs, gbt.fit(self.rows), self.cuts)
        trees = grow_trees(
            self.rows, self.cuts, self.estimator is GBTClassifier, boosting
        )
        model = to_mllib_model(self.rows.sparkSession, gbt, trees, self.cuts)
        return BoostedTrees(self.inputs, model, on_many=True)


def _choose_num_partitions(line_count: int) -> int:
    """Scale the partition count sublinearly: 7 for 200,000 lines, about 10,000 for ten billion."""
    return math.ceil(line_count ** (2 / 3) / 500)


def _partition_and_sort(
    examples: DataFrame, inputs: Sequence[str], num_partitions: int
) -> DataFrame:
    """Partition and sort deterministically by value, as MLlib samples thresholds per partition."""
    return examples.repartition(num_partitions, *inputs).sortWithinPartitions(
        *inputs, "label"
    )


def _assemble_examples(
    examples: DataFrame, inputs: Sequence[str], num_partitions: int
) -> DataFrame:
    features = input_vector(inputs).alias("features")
    return _partition_and_sort(examples, inputs, num_partitions).select(
        features, "label", "weight"
    )


def _build_training_set(
    estimator: type[GBTClassifier | GBTRegressor],
    lines: DataFrame,
    inputs: Sequence[str],
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    max_bins: int,
    seed: int,
) -> TrainingSet:
    """Aggregate lines by feature values or bins into labelled, weighted examples and store them."""
    line_count = lines.count()
    if line_count == 0:
        return TrainingSet(estimator, inputs, None, 0, max_bins)
    num_partitions = _choose_num_partitions(line_count)
    if line_count < _MIN_BINNED_LINES:
        examples = checkpoint(
            _assemble_examples(aggregate(lines, inputs), inputs, num_partitions)
        )
        return TrainingSet(estimator, inputs, examples, line_count, max_bins)

    # Each file has few duplicates, so map-side aggregation saves little. Repartitioning first
    # avoids a second shuffle after the aggregation.
    distinct_df = aggregate(lines.repartition(num_partitions, *inputs), inputs)
    sorted_df = _partition_and_sort(distinct_df, inputs, num_partitions).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        cuts = tree_cuts(sorted_df, inputs, line_count, max_bins, seed)
    finally:
        sorted_df.unpersist()
    binned_df, bin_cols = with_bins(lines, inputs, cuts)
    aggregated_df = materialize(aggregate(binned_df, bin_cols))
    example_count = aggregated_df.count()
    if example_count >= _MIN_PACKED_EXAMPLES:
        # Scale the partition count sublinearly: 3 for a million examples, 29 for a hundred million.
        partitioned_df = aggregated_df.repartition(
            math.ceil(math.sqrt(example_count) / 350), *bin_cols
        )
        examples = partitioned_df.select(
            *bin_cols, F.col("label").cast("double"), "weight"
        )
        return TrainingSet(
            estimator, inputs, examples, example_count, max_bins, cuts, are_many=True
        )

    # Use few partitions, since every level of every tree runs two tasks per partition.
    examples = checkpoint(
        _assemble_examples(
            aggregated_df, bin_cols, math.ceil(math.sqrt(example_count) / 120)
        )
    )
    # MLlib samples maxBins squared examples. Raise it to cover them all so no threshold is lost.
    effective_max_bins = max(max_bins, math.isqrt(example_count) + 1)
    return TrainingSet(
        estimator, inputs, examples, example_count, effective_max_bins, cuts
    )


def fit_classifier(
    lines: DataFrame,
    inputs: Sequence[str],
    label: str,
    boosting: BoostingSettings,
    seed: int,
) -> BoostedTrees:
    """Fit a binary classifier, aggregating equivalent lines per label into weighted examples."""

    def aggregate(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, F.col(label).alias("label")).agg(
            F.count("*").alias("weight")
        )

    training_set = _build_training_set(
        GBTClassifier, lines, inputs, aggregate, boosting.max_bins, seed
    )
    return training_set.fit(boosting, seed)


def build_regression_training_set(
    lines: DataFrame, inputs: Sequence[str], target: str, max_bins: int, seed: int
) -> TrainingSet:
    """Build the training set for squared-error regression on a non-null target.

    Equivalent lines are aggregated into one weighted example with their mean target, which changes
    the squared error only by a constant.
    """
    # Round so that the mean does not depend on floating-point summation order.
    mean_target = F.round(F.avg(target), 9).alias("label")

    def aggregate(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(mean_target, F.count("*").alias("weight"))

    return _build_training_set(GBTRegressor, lines, inputs, aggregate, max_bins, seed)


def fit_regressor(
    lines: DataFrame,
    inputs: Sequence[str],
    target: str,
    boosting: BoostingSettings,
    seed: int,
) -> BoostedTrees:
    """Fit a squared-error regressor on a non-null target."""
    return build_regression_training_set(
        lines, inputs, target, boosting.max_bins, seed
    ).fit(boosting, seed)
