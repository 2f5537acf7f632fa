"""Score a boosted model as a column expression, using Spark's code generation.

This avoids MLlib's repeated conversions between rows and vectors. Compiling the trees takes about a
second, so it only pays off for large tables.
"""

from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import with_pushdown_barrier

# Larger models generate methods that are too long for the JVM to compile.
_MAX_DEPTH = 6
_MAX_TREES = 50


def can_compile(model: GBTClassificationModel | GBTRegressionModel) -> bool:
    """Return whether a model is small enough for ``with_compiled_score`` to be fast."""
    return model.getMaxDepth() <= _MAX_DEPTH and model.getNumTrees <= _MAX_TREES


def _to_double_literal(text: str) -> str:
    return f"{text}D" if text[-1].isdigit() else f"double('{text}')"


def _compile_subtree(debug_lines: Iterator[str]) -> str:
    """Parse the next subtree of an MLlib debug string into nested SQL ``if`` expressions."""
    tokens = next(debug_lines).rstrip(")").split()
    if tokens[0] == "Predict:":
        return _to_double_literal(tokens[-1])
    left = _compile_subtree(debug_lines)
    _ = next(debug_lines)
    right = _compile_subtree(debug_lines)
    return (
        f"if(_input_{tokens[2]} <= {_to_double_literal(tokens[-1])}, {left}, {right})"
    )


def with_compiled_score(
    df: DataFrame,
    model: GBTClassificationModel | GBTRegressionModel,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the model's prediction, or a classifier's probability of 1. Features must be non-null."""
    tree_exprs = [
        _compile_subtree(iter(tree.toDebugString.splitlines()[1:]))
        for tree in model.trees
    ]
    # Repeat each tree so that subexpression elimination evaluates it once, in its own generated
    # method. Otherwise all trees would share a single method.
    score = " + ".join(
        f"greatest({tree}, {tree}) * {weight!r}D"
        for tree, weight in zip(tree_exprs, model.treeWeights)
    )
    if isinstance(model, GBTClassificationModel):
        score = f"1 / (1 + exp(-2 * ({score})))"
    features = [
        F.col(name).cast("double").alias(f"_input_{index}")
        for index, name in enumerate(feature_cols)
    ]
    return (
        # As in ``with_pushdown_barrier``, a generator stops Spark inlining the features into every node.
        df.select("*", F.inline(F.array(F.struct(*features))))
        .select(*df.columns, F.expr(score).alias("_score"))
        .select(*df.columns, with_pushdown_barrier(F.col("_score")).alias(output_col))
    )
