"""Grown trees as an ordinary MLlib model, which scores, saves and explains like any other."""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.models.bins import BinThresholds
from shelfcast.models.growing import Node, Tree
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def _serialize_nodes(root: Node, cuts: BinThresholds) -> Iterator[tuple]:
    """A tree's nodes as MLlib saves them. An impurity is the variance that the tree explains."""
    numbers = {node.path: number for number, node in enumerate(root.nodes())}
    for node in root.nodes():
        explained = sum(below.gain * below.weight for below in node.nodes())
        total = node.weight * node.value
        sums = [node.weight, total, total * node.value + explained]
        split = -1.0, -1, -1, (-1, [], -1)
        if node.children:
            index, cut, _ = node.children[0].path[-1]
            children = [numbers[child.path] for child in node.children]
            split = node.gain, *children, (index, [cuts[index][cut]], -1)
        impurity = explained / node.weight
        yield numbers[node.path], node.value, impurity, sums, int(node.weight), *split


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | GBTRegressor,
    trees: Sequence[Tree],
    cuts: BinThresholds,
) -> GBTClassificationModel | GBTRegressionModel:
    """The estimator's model with these trees, which takes the inputs' values and not their bins.

    MLlib accepts finished trees only by loading them, so they pass through its file format.
    """
    kind = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else GBTRegressionModel
    )
    settings = {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }

    def metadata(name: str, params: dict) -> str:
        described = {
            "class": name.replace("pyspark", "org.apache.spark"),
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {"impurity": "variance"},
            "numFeatures": len(cuts),
            "numTrees": len(trees),
        }
        return json.dumps(described)

    def writer(rows: Sequence[tuple], schema: str):
        fields = to_arrow_schema(StructType.fromDDL(schema))
        return (
            spark.createDataFrame(pa.table(list(zip(*rows)), schema=fields))
            .coalesce(1)
            .write
        )

    of_model = metadata(f"{kind.__module__}.{kind.__name__}", settings)
    of_tree = metadata("pyspark.ml.regression.DecisionTreeRegressionModel", {})
    factors, nodes = [], []
    for number, (root, factor) in enumerate(trees):
        factors.append((number, of_tree, factor))
        nodes += [(number, row) for row in _serialize_nodes(root, cuts)]
    with scratch_scope():
        folder = create_scratch_folder(spark, "trees")
        writer([(of_model,)], "value string").text(f"{folder}/metadata")
        writer(factors, _TREE_METADATA_SCHEMA).parquet(f"{folder}/treesMetadata")
        writer(nodes, _NODE_DATA_SCHEMA).parquet(f"{folder}/data")
        return kind.read().session(spark).load(folder)
