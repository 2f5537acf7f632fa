"""Feature binning that matches MLlib's decision trees.

A tree can split a feature only at one of a few hundred candidate thresholds (``cuts``), which are
chosen before training. Rows in the same bin for every feature are therefore indistinguishable to
all trees.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BinThresholds = Sequence[Sequence[float]]
"""Candidate split thresholds per feature. A value equal to a threshold falls in the lower bin."""

# MLlib samples maxBins squared examples to find thresholds, with this lower bound.
_MIN_SAMPLE = 10_000


def input_vector(inputs: Sequence[str]) -> Column:
    """Build the feature vector. All features are continuous, including the product number."""
    return array_to_vector(F.array(*[F.col(name).cast("double") for name in inputs]))


def _sample_for_binning(
    examples: DataFrame, max_bins: int, seed: int
) -> tuple[DataFrame, int, float]:
    """Return MLlib's binning sample, the total example count and the sampling fraction.

    Only sampling the JVM RDD reproduces the rows that MLlib selects.
    """
    spark = examples.sparkSession
    count = examples.count()
    jvm_rdd = examples._jdf.rdd()
    fraction = min(1.0, max(max_bins**2, _MIN_SAMPLE) / count)
    if fraction < 1.0:
        rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
        jvm_rdd = jvm_rdd.sample(False, fraction, rng.nextInt())
    sample_jdf = spark._jsparkSession.createDataFrame(jvm_rdd, examples._jdf.schema())
    return DataFrame(sample_jdf, spark), count, fraction


def tree_cuts(
    examples: DataFrame,
    inputs: Sequence[str],
    total_weight: int,
    max_bins: int,
    seed: int,
) -> BinThresholds:
    """Return the thresholds MLlib would use for these examples (features, label and weight).

    A fitted model exposes only the thresholds it splits on, so this calls MLlib's ``findSplits``
    through the JVM. Passing in the sample MLlib would draw avoids vectorizing the other examples.
    The examples are read twice, so cache them first.
    """
    jvm = examples.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    sample_df, count, fraction = _sample_for_binning(examples, max_bins, seed)
    vectors_df = sample_df.select(
        input_vector(inputs).alias("features"), "label", "weight"
    )
    num_classes = getattr(jvm, "scala.Option").empty()
    column_params = GBTRegressor(weightCol="weight")._to_java()
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        column_params, vectors_df._jdf, num_classes
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    num_bins = min(max_bins, count)
    categorical_features = strategy.categoricalFeaturesInfo()
    bin_counts = examples.sparkSession.sparkContext._gateway.new_array(
        jvm.int, len(inputs)
    )
    bin_counts[:] = [num_bins] * len(inputs)
    # Pass the bin count as the example count so that MLlib does not subsample again.
    tree_metadata = getattr(jvm, "org.apache.spark.ml.tree.impl.DecisionTreeMetadata")(
        len(inputs),
        num_bins,
        fraction * total_weight,
        strategy.numClasses(),
        num_bins,
        categorical_features,
        categorical_features.keySet(),
        bin_counts,
        strategy.impurity(),
        strategy.quantileCalculationStrategy(),
        strategy.maxDepth(),
        strategy.minInstancesPerNode(),
        strategy.minWeightFractionPerNode(),
        strategy.minInfoGain(),
        1,
        len(inputs),
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, tree_metadata, seed
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def _to_bucketizer_splits(cuts: Sequence[float]) -> list[float]:
    """Convert thresholds for Bucketizer, which uses left-closed bins and requires at least two."""
    inner_splits = {math.nextafter(threshold, math.inf) for threshold in cuts} - {
        math.inf
    }
    return [-math.inf, *sorted(inner_splits or [sys.float_info.max]), math.inf]


def with_bins(
    df: DataFrame, inputs: Sequence[str], cuts: BinThresholds
) -> tuple[DataFrame, Sequence[str]]:
    """Add a bin column per feature and return the DataFrame and the new column names.

    If ``cuts`` is empty, return ``df`` and ``inputs`` unchanged.
    """
    if not cuts:
        return df, inputs
    bin_cols = [f"_{name}_bin" for name in inputs]
    bucketized_df = Bucketizer(
        splitsArray=[_to_bucketizer_splits(thresholds) for thresholds in cuts],
        inputCols=list(inputs),
        outputCols=bin_cols,
        handleInvalid="keep",
    ).transform(df)
    # When a bin has no training rows, a tree splits at its lower threshold. Splitting at the
    # midpoint between the square roots of the bin indexes reproduces that behaviour.
    return (
        bucketized_df.withColumns({name: F.sqrt(name) for name in bin_cols}),
        bin_cols,
    )
