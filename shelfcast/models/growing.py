"""Histogram-based gradient boosting for millions of binned examples, following MLlib's algorithm.

MLlib keeps several objects per example and scans them all for each level of each tree. Here the
executors cache the examples as arrays, and each level is one Spark job that aggregates histograms
for only the lower-weight child of each split. The sibling's histogram is derived by subtraction
from the parent's. The driver collects only histograms, whose size is independent of the number of
examples.
"""

import pickle
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from shelfcast.models import packed
from shelfcast.models.bins import BinThresholds
from shelfcast.settings import BoostingSettings

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(packed)

# Caps the number of histograms per job, regardless of tree depth.
_NODES_AT_ONCE = 128
# Recompute predictions from the source examples after this many trees to truncate the RDD lineage.
_CHAINED_TREES = 32
# Round classifier node values so that floating-point noise cannot break ties between lines.
_CLASSIFIER_DECIMALS = 10


@dataclass
class Node:
    """A tree node with the total weight and mean target of its examples. Leaves have no children."""

    path: packed.Path
    weight: float
    value: float
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def nodes(self) -> list["Node"]:
        """Return this node and its descendants in pre-order."""
        return [self, *(node for child in self.children for node in child.nodes())]


Tree = tuple[Node, float]
"""A tree's root node and its weight in the ensemble."""


def _split(node: Node, histogram: np.ndarray) -> None:
    """Split a node at the threshold with the largest variance reduction, if any. Ties go to the first."""
    left = histogram.cumsum(axis=-1)[..., :-1]
    right = histogram[..., ::-1].cumsum(axis=-1)[..., -2::-1]
    with np.errstate(all="ignore"):
        mean_diffs = left[1] / left[0] - right[1] / right[0]
        gains = left[0] * right[0] / node.weight**2 * mean_diffs**2
    gains[(left[0] == 0) | (right[0] == 0) | np.isnan(gains)] = 0.0
    if gains.max(initial=0.0) <= sys.float_info.epsilon * node.value * node.value:
        return
    feature_idx, split_idx = divmod(int(gains.argmax()), gains.shape[1])

    def make_child(sums: np.ndarray, is_left: bool) -> Node:
        weight, target_sum = sums[:, feature_idx, split_idx].tolist()
        return Node(
            (*node.path, (feature_idx, split_idx, is_left)), weight, target_sum / weight
        )

    node.gain, node.children = float(gains[feature_idx, split_idx]), (
        make_child(left, True),
        make_child(right, False),
    )


def _grow_tree(
    compute_histograms: Callable[[Sequence[packed.Path]], np.ndarray], max_depth: int
) -> Node:
    pending_splits = []

    def expand_node(node: Node, histogram: np.ndarray) -> None:
        if len(node.path) < max_depth:
            _split(node, histogram)
        if node.children and len(node.path) + 1 < max_depth:
            pending_splits.append(
                (*sorted(node.children, key=lambda child: child.weight), histogram)
            )

    [root_hist] = compute_histograms([()])
    weight, target_sum = root_hist[:, 0].sum(axis=-1).tolist()
    root = Node((), weight, target_sum / weight)
    expand_node(root, root_hist)
    while pending_splits:
        splits = [
            pending_splits.pop()
            for _ in range(min(len(pending_splits), _NODES_AT_ONCE))
        ]
        smaller_hists = compute_histograms([smaller.path for smaller, _, _ in splits])
        for (smaller, larger, parent_hist), smaller_hist in zip(splits, smaller_hists):
            larger_hist = parent_hist - smaller_hist
            expand_node(smaller, smaller_hist)
            # Zero out empty bins so that floating-point residue cannot break ties between splits.
            expand_node(larger, np.where(larger_hist[0] > 0, larger_hist, 0.0))
    return root


def _aggregate_histograms(
    blocks: RDD, paths: Sequence[packed.Path], **options
) -> np.ndarray:
    """Sum the histograms in partition order so that floating-point results are deterministic."""
    return sum(
        blocks.mapPartitions(
            partial(packed.histograms, paths=paths, **options)
        ).collect()
    )


def _update_predictions(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    leaves = [
        (node.path, tree_weight * node.value)
        for root, tree_weight in trees
        for node in root.nodes()
        if not node.children
    ]
    updated = blocks.map(partial(packed.add_leaves, leaves=leaves))
    return updated.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def grow_trees(
    examples: DataFrame,
    cuts: BinThresholds,
    classifies: bool,
    boosting: BoostingSettings,
) -> list[Tree]:
    """Fit boosted trees on the ``with_bins`` columns, followed by a label and an integer weight."""
    pickled = examples.mapInArrow(
        partial(packed.pack, classifies=classifies), "block binary"
    )
    source_blocks = pickled.rdd.map(lambda row: pickle.loads(row.block))
    options = {
        "shape": (len(cuts), max(1, *map(len, cuts)) + 1),
        "classifies": classifies,
    }
    trees, cached_rdds = [], []
    try:
        for tree_idx in range(boosting.trees):
            update_args = (
                (cached_rdds[-1], trees[-1:])
                if tree_idx % _CHAINED_TREES
                else (source_blocks, trees)
            )
            cached_rdds.append(_update_predictions(*update_args))
            compute_histograms = partial(
                _aggregate_histograms, cached_rdds[-1], is_first=not trees, **options
            )
            root = _grow_tree(compute_histograms, boosting.max_depth)
            if classifies:
                for node in root.nodes():
                    node.value = round(node.value, _CLASSIFIER_DECIMALS)
            trees.append((root, boosting.step_size if trees else 1.0))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees
