"""Array storage for binned examples, and the executor-side operations used in training."""

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
"""A batch of examples: bin indices (one row per feature), weights, labels and current predictions."""

Path = tuple[tuple[int, int, bool], ...]
"""The splits from the root to a node, each as (feature index, split index, is left child)."""

# Sized so that a block fits in the CPU cache.
_BLOCK_EXAMPLES = 2**17


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def pack(
    batches: Iterable[pa.RecordBatch], classifies: bool
) -> Iterator[pa.RecordBatch]:
    """Pack the square roots of bin indices, a label and a weight into sorted, pickled blocks."""
    chunks = []
    for batch in batches:
        *sqrt_bins, labels, weights = (column.to_numpy() for column in batch.columns)
        labels = (2 * labels - 1).astype(np.int8) if classifies else labels.copy()
        chunks.append(
            (
                _downcast_counts(np.rint(np.square(sqrt_bins))),
                _downcast_counts(weights),
                labels,
            )
        )
    if not chunks:
        return
    bins, weights, labels = (np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))
    order = np.lexsort([labels, *bins] if classifies else bins)
    for start in range(0, len(order), _BLOCK_EXAMPLES):
        indices = order[start : start + _BLOCK_EXAMPLES]
        block = (
            bins.take(indices, axis=1),
            weights[indices],
            labels[indices],
            np.zeros(len(indices)),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _get_node_row_indices(bins: np.ndarray, path: Path) -> np.ndarray:
    mask = np.ones(bins.shape[1], bool)
    for feature_idx, split_idx, is_left in path:
        mask &= (
            bins[feature_idx] <= split_idx if is_left else bins[feature_idx] > split_idx
        )
    return np.flatnonzero(mask)


def add_leaves(block: Block, leaves: Sequence[tuple[Path, float]]) -> Block:
    """Add each leaf's value to the predictions of the examples in that leaf."""
    bins, weights, labels, predictions = block
    predictions = predictions.copy()
    for path, value in leaves:
        predictions[_get_node_row_indices(bins, path)] += value
    return bins, weights, labels, predictions


def _compute_pseudo_residuals(
    labels: np.ndarray, predictions: np.ndarray, classifies: bool
) -> np.ndarray:
    """Return the negative gradient of MLlib's logistic or squared loss."""
    if classifies:
        return 4.0 * labels / (1.0 + np.exp(2.0 * labels * predictions))
    return 2.0 * (labels - predictions)


def histograms(
    blocks: Iterable[Block],
    paths: Sequence[Path],
    shape: tuple[int, int],
    classifies: bool,
    is_first: bool,
) -> Iterator[np.ndarray]:
    """Sum the weights and weighted targets of each node's examples by feature and bin.

    The targets are the labels for the first tree and the pseudo-residuals for later trees.
    """
    sums = np.zeros((len(paths), 2, *shape))
    num_bins = shape[1]
    for bins, weights, labels, predictions in blocks:
        for (weight_sums, target_sums), path in zip(sums, paths):
            row_indices = _get_node_row_indices(bins, path) if path else slice(None)
            weight = weights[row_indices].astype(float)
            target = labels[row_indices]
            if not is_first:
                target = _compute_pseudo_residuals(
                    target, predictions[row_indices], classifies
                )
            weighted_target = weight * target
            for feature_idx, feature_bins in enumerate(bins):
                bin_indices = feature_bins[row_indices].astype(np.intp)
                weight_sums[feature_idx] += np.bincount(bin_indices, weight, num_bins)
                target_sums[feature_idx] += np.bincount(
                    bin_indices, weighted_target, num_bins
                )
    yield sums
