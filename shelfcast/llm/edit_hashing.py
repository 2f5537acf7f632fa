"""Locality-sensitive hashing (LSH) of sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. At
each step it emits the current symbol, then advances or stays based on a random bit derived from the
step and symbol. Walks over two similar sequences quickly resynchronize after an edit, so a small
edit distance maps to a small Hamming distance. Each key samples a few positions of the embedding,
as in standard LSH for Hamming distance.
"""

from functools import cache

import numpy as np

from shelfcast.llm.arrays import RaggedArray, hash_multipliers

_KEYS_PER_WALK = 4
_SAMPLES_PER_KEY = 3
_MAX_EMBEDDING_CELLS = 2**21
_TRIALS = 1000
_MAX_WALKS = 2048


def embed(sequences: np.ndarray, num_walks: int) -> np.ndarray:
    """Return the CGK embeddings, indexed by step, walk and row. The symbol 0 terminates a row.

    Each walk takes two steps per symbol, the expected number needed to reach the end.
    """
    num_rows, length = sequences.shape
    symbols = np.pad(sequences, [(0, 0), (0, 1)]).ravel()
    positions = np.tile(np.arange(num_rows) * (length + 1), (num_walks, 1))
    embeddings = np.empty((2 * length, num_walks, num_rows), np.uint64)
    for step_output, multipliers in zip(
        embeddings, hash_multipliers(num_walks * 2 * length, 3).reshape(num_walks, -1).T
    ):
        np.take(symbols, positions, out=step_output, mode="clip")
        positions += (step_output * multipliers[:, None]).view(np.int64) < 0
    return embeddings


def compute_lsh_keys(sequences: np.ndarray, num_walks: int) -> np.ndarray:
    """Return each row's LSH keys, ordered by walk. Only rows of equal length can share keys."""
    num_rows, length = sequences.shape
    shape = (num_walks * _KEYS_PER_WALK, _SAMPLES_PER_KEY)
    weights = hash_multipliers(shape[0] * shape[1], seed=100 + length).reshape(shape)
    steps = (weights >> np.uint64(32)).astype(np.int64) % (2 * length)
    walk_indices = np.arange(num_walks).repeat(_KEYS_PER_WALK)[:, None]
    keys = np.empty((num_rows, shape[0]), np.uint64)
    chunk_size = max(1, _MAX_EMBEDDING_CELLS // (num_walks * 2 * length))
    for start in range(0, num_rows, chunk_size):
        sampled = embed(sequences[start : start + chunk_size], num_walks)[
            steps, walk_indices
        ] + np.uint64(1)
        keys[start : start + chunk_size] = (sampled * weights[:, :, None]).sum(axis=1).T
    return keys


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions and insertions, truncating or padding to keep the length."""
    num_rows, length = sequences.shape
    positions = np.arange(length)
    for _ in range(edits):
        new_symbols = rng.integers(1, 2**64, (num_rows, 1), np.uint64)
        edit_pos = rng.integers(length, size=(num_rows, 1))
        shift = rng.integers(-1, 2, (num_rows, 1))
        indices = np.where(
            (positions == edit_pos) & (shift < 1),
            length,
            positions + shift * (positions >= edit_pos),
        )
        sequences = np.take_along_axis(
            np.hstack([sequences, new_symbols]), indices, axis=1
        )
    return sequences


@cache
def walks_needed(length: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach the target ``recall``.

    Recall is the probability that a sequence and a randomly edited copy share a key. The known
    bounds on the embedding's distortion are loose, so this uses a seeded Monte Carlo simulation.
    The allowed miss rate is halved to account for sampling error.
    """
    rng = np.random.default_rng(length)
    originals = rng.integers(1, 2**64, (_TRIALS, length), np.uint64)
    copies = _apply_random_edits(originals, edits, rng)
    num_walks = 1
    while num_walks <= _MAX_WALKS:
        is_missed = (
            compute_lsh_keys(originals, num_walks)
            != compute_lsh_keys(copies, num_walks)
        ).all(axis=1)
        if is_missed.sum() <= (1 - recall) / 2 * _TRIALS:
            return num_walks
        originals = originals[is_missed]
        copies = copies[is_missed]
        num_walks = num_walks * 3 // 2 + 1
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {length} words"
    )


def _to_padded_matrix(ragged: RaggedArray) -> np.ndarray:
    matrix = np.zeros((len(ragged), ragged.sizes.max()), ragged.values.dtype)
    matrix[ragged.rows, ragged.places] = ragged.values
    return matrix


def _align_batch(patterns: RaggedArray, texts: RaggedArray) -> np.ndarray:
    """Fill the edit distance tables row by row, vectorized across all pattern/text pairs.

    Patterns must be sorted by length in descending order.
    """
    # Each cell packs two values: edit distance * ``edit_cost`` + start position of the match.
    words = _to_padded_matrix(texts)
    edit_cost = texts.sizes.max() + 1
    dp = np.tile(np.arange(edit_cost), (len(texts), 1))
    insertion_costs = np.arange(edit_cost) * edit_cost
    for position, symbols in enumerate(_to_padded_matrix(patterns).T):
        num_active = np.count_nonzero(patterns.sizes > position)
        costs = dp[:num_active] + edit_cost
        is_mismatch = words[:num_active] != symbols[:num_active, None]
        np.minimum(
            costs[:, 1:],
            dp[:num_active, :-1] + is_mismatch * edit_cost,
            out=costs[:, 1:],
        )
        dp[:num_active] = (
            np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
        )
    ends = np.ma.array(dp, mask=np.arange(edit_cost) > texts.sizes[:, None]).argmin(
        axis=1
    )
    return np.array([*np.divmod(dp[np.arange(len(texts)), ends], edit_cost), ends])


def find_best_matches(patterns: RaggedArray, texts: RaggedArray) -> np.ndarray:
    """Return the edit distance, start and end of each pattern's closest matching span in its text.

    Pairs are bucketed by text length, so texts in the same batch differ by at most a factor of two.
    """
    matches = np.zeros((3, len(texts)), np.int64)
    length_buckets = np.frexp(texts.sizes)[1]
    longest_first = np.argsort(-patterns.sizes)
    for bucket in np.unique(length_buckets):
        rows = longest_first[length_buckets[longest_first] == bucket]
        matches[:, rows] = _align_batch(patterns.take(rows), texts.take(rows))
    return matches
