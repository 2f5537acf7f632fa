"""Near-duplicate vector detection with random-projection LSH (Charikar, 2002).

Exact duplicates are collapsed first. Each pass then sorts the remaining vectors by an LSH key (the
concatenated signs of random projections) and computes cosine similarity within a sliding window.
The verified pairs from all passes are merged into connected components. Links are then counted
exactly within each component, without materializing the pairs.

The number of passes is adaptive per vector. The length of the key prefix that its window covers
gives the probability that a pass would have found a neighbour at the threshold. Once the cumulative
probability is high enough, the vector is excluded from later passes. The remaining vectors lie in
dense regions and continue with hyperplanes through their centroid, which split them evenly. A pass
never compares a vector with anything outside its window.

More passes would not help in a *dense cluster* ("crowd" in column names), where near-duplicates
saturate each other's windows. A vector that narrowly misses a member of a dense cluster is instead
compared with that member's entire component.

The passes use int8-quantized vectors along with their quantization error. By the triangle
inequality, this decides every pair that is not very close to the threshold. The few ambiguous
vectors are sorted and compared again in full precision, so quantization does not affect the result.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.frames import ColumnArrays, with_computed_columns
from shelfcast.llm.links import (
    LINKS,
    contract_to_stars,
    compare_in_tiles,
    connected_components,
    find_sorted_neighbour_links,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

_KEY_BITS = 56
_BAND_ROWS = 256
# Prevents floating-point error from placing a vector in a component's core.
_CORE_MARGIN = 1e-9
# Limited by the key bits above the sign bits, which store the pass index within a sort.
_MAX_PASSES_PER_SORT = 128
# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702
_SCREENED_SCHEMA = f"{LINKS}, pass int, doubted_key long, chance float, in_crowd boolean, near_crowd long"

Centroids = Mapping[int, np.ndarray]
"""Maps a vector dimension to the point the hyperplanes pass through. Defaults to the origin."""


@dataclass(frozen=True)
class PassSettings:
    """Similarity threshold and search parameters for the LSH passes.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        window: Number of neighbours on each side that a vector is compared with in a pass.
        target_recall: Probability of finding an isolated pair at the threshold. Determines the
            number of passes per vector. More similar pairs have higher recall.
        passes_per_sort: Maximum number of copies of the full set of vectors in one shuffle.
        block_rows: Approximate number of vectors on each side of a comparison tile.
    """

    threshold: float = 0.9
    window: int = 256
    target_recall: float = 0.99
    passes_per_sort: int = 3
    block_rows: int = 1000

    def __post_init__(self) -> None:
        if self.window < 3 or not 0 < self.target_recall < 1:
            raise ValueError(
                "a window has at least 3 vectors, and a recall lies between 0 and 1"
            )

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the key prefix length at which the average bucket holds at most half a window."""
        return math.ceil(math.log2(max(2 * num_vectors / self.window, 1)))

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed for the target recall, assuming uniform vectors."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(1 - self.target_recall, 1 - collision_prob))
        )


def _lengths(vectors: RaggedArray) -> np.ndarray:
    return np.sqrt(vectors.holding(vectors.values**2).reduce(np.add))


def _scale_by_max_abs(vectors: RaggedArray) -> RaggedArray:
    """Cast to float64 and scale each vector so that its maximum absolute value is 1."""
    values = vectors.values.astype(np.float64)
    max_abs = vectors.holding(np.abs(values)).reduce(np.maximum)
    return vectors.holding(values / max_abs.repeat(vectors.sizes))


def _l2_normalize(vectors: RaggedArray) -> RaggedArray:
    """Return float64 unit vectors. Scaling first avoids overflow and underflow when squaring."""
    scaled = _scale_by_max_abs(vectors)
    return scaled.holding(scaled.values / _lengths(scaled).repeat(scaled.sizes))


def _iter_matrices_by_dimension(
    vectors: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of unit vectors for each distinct dimension."""
    unit_vectors = _l2_normalize(vectors)
    for dim in np.unique(unit_vectors.sizes):
        has_dim = unit_vectors.sizes == dim
        values = unit_vectors.values[has_dim.repeat(unit_vectors.sizes)]
        yield np.flatnonzero(has_dim), values.reshape(-1, dim)


def _quantize(vectors: RaggedArray) -> ColumnArrays:
    """Quantize to int8. Return the codes and the L2 error between the normalized vectors."""
    codes = vectors.holding(
        np.rint(127 * _scale_by_max_abs(vectors).values).astype(np.int8)
    )
    residuals = vectors.holding(
        _l2_normalize(codes).values - _l2_normalize(vectors).values
    )
    return [codes.to_binary(), _lengths(residuals)]


def _random_hyperplanes(seed: int, dim: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, _KEY_BITS))


def _keys(vectors: RaggedArray, passes: range, centres: Centroids) -> pa.Array:
    """Compute an LSH key per vector and pass: the pass index, then the projection sign bits."""
    keys = np.zeros((len(vectors), len(passes)), np.int64)
    for rows, matrix in _iter_matrices_by_dimension(vectors):
        centred = matrix - centres.get(matrix.shape[1], 0)
        for index, pass_id in enumerate(passes):
            signs = centred @ _random_hyperplanes(pass_id, matrix.shape[1]) > 0
            keys[rows, index] = (index << _KEY_BITS) | signs @ (
                1 << np.arange(_KEY_BITS)[::-1]
            )
    return pa.FixedSizeListArray.from_arrays(keys.ravel(), len(passes))


def _with_lsh_keys(
    active_df: DataFrame, passes: range, centres: Centroids
) -> DataFrame:
    """Explode to one row per vector and pass, with its LSH ``key`` and quantized vector."""

    def compute_keys_and_codes(list_array: pa.Array) -> ColumnArrays:
        vectors = RaggedArray.of_lists(list_array)
        return [_keys(vectors, passes, centres), *_quantize(vectors)]

    schema = "keys array<long>, code binary, error double"
    return with_computed_columns(
        active_df, F.col("vector"), compute_keys_and_codes, schema
    ).select(
        F.lit(passes.start).alias("sort"),
        F.explode("keys").alias("key"),
        "id",
        "code",
        "error",
    )


def _covered_prefix_lengths(keys: np.ndarray, window: int) -> np.ndarray:
    """For each sorted key, return the shortest prefix length not shared outside its window."""
    common_bits = _KEY_BITS - np.frexp(keys[window:] ^ keys[:-window])[1]
    prefix_lengths = np.zeros(len(keys), np.int64)
    for side in (prefix_lengths[window:], prefix_lengths[:-window]):
        np.maximum(side, common_bits + 1, out=side)
    return prefix_lengths


def _collision_probabilities(
    centred: np.ndarray,
    pass_ids: np.ndarray,
    prefix_lengths: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Estimate the probability that a neighbour at the threshold shares each vector's key prefix.

    The angle between two vectors grows as the centre gets closer to them. A sign bit is less likely
    to flip the further the vector is from that hyperplane.
    """
    radii = np.maximum(np.linalg.norm(centred, axis=1), 1e-12)
    angles = 2 * np.arcsin(
        np.minimum(math.sqrt(2 - 2 * threshold) / (2 * radii), math.sqrt(0.5))
    )
    slopes = _NORMAL_SLOPE / radii / np.tan(angles + 1e-12)
    probabilities = np.ones(len(centred))
    for pass_id in np.unique(pass_ids):
        rows = np.flatnonzero(pass_ids == pass_id)
        planes = _random_hyperplanes(pass_id, centred.shape[1])[
            :, : prefix_lengths[rows].max()
        ]
        flip_odds = np.exp(-np.abs(centred[rows] @ planes) * slopes[rows, None])
        in_prefix = np.arange(planes.shape[1]) < prefix_lengths[rows, None]
        probabilities[rows] = 1 / (1 + flip_odds * in_prefix).prod(axis=1)
    return probabilities


def _iter_similar_pairs(
    matrix: np.ndarray, window: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per band, the row pairs within a window that reach ``min_cosine``, with cosines."""
    for start in range(0, len(matrix), _BAND_ROWS):
        end = start + _BAND_ROWS
        cosines = matrix[start:end] @ matrix[start : end + window].T
        left, right = np.divmod(np.flatnonzero(cosines >= min_cosine), cosines.shape[1])
        pairs = np.array([left, right])[:, (left < right) & (right - left <= window)]
        yield start + pairs, cosines[tuple(pairs)]


def _iter_near_misses(
    matrix: np.ndarray, roots: np.ndarray, is_dense: np.ndarray, settings: PassSettings
) -> Iterator[np.ndarray]:
    """Yield (row, dense cluster member) pairs across components with cosine >= threshold**2.

    That is the typical similarity of vectors that are two links apart.
    """
    dense_rows = np.flatnonzero(is_dense)
    window = settings.window
    lower, upper = np.searchsorted(
        dense_rows, np.arange(len(matrix)) + [[-window], [window + 1]]
    )
    rows = np.flatnonzero(lower < upper)
    for pairs, _ in _iter_similar_pairs(matrix[rows], window, settings.threshold**2):
        pairs = rows[pairs]
        pairs = pairs[:, np.not_equal(*roots[pairs])]
        pairs = np.hstack([pairs, pairs[::-1]])
        yield pairs[:, is_dense[pairs[1]]]


def _screen_neighbours(
    stretch: pa.RecordBatch, centres: Centroids, settings: PassSettings
) -> ColumnArrays:
    """Link the quantized vectors in a sorted chunk that are guaranteed to meet the threshold.

    For each row, ``chance`` is its collision probability. ``doubted_key`` is set if it might match
    a neighbour that confirmed links do not connect it to. ``near_crowd`` is the id of a dense
    cluster member that it narrowly missed.
    """
    ids, sort_ids, keys, errors = (
        stretch[name].to_numpy() for name in ("id", "sort", "key", "error")
    )
    codes = RaggedArray.of_texts(stretch["code"])
    indices = np.arange(len(stretch))
    star_edges = []
    is_ambiguous = np.zeros(len(stretch), bool)
    degrees = np.zeros(len(stretch), np.int64)

    def cosine_cutoff(distance_offset: np.ndarray | float) -> np.ndarray:
        return (
            1
            - np.maximum(math.sqrt(2 - 2 * settings.threshold) + distance_offset, 0)
            ** 2
            / 2
        )

    def assign_roots(members: np.ndarray, member_roots: np.ndarray) -> np.ndarray:
        row_roots = indices.copy()
        row_roots[members] = member_roots
        return row_roots

    matrices = list(
        _iter_matrices_by_dimension(codes.holding(codes.values.view(np.int8)))
    )
    for rows, matrix in matrices:
        # Upper bound on the float32 rounding error in a dot product of two unit vectors.
        margin = (matrix.shape[1] + 4) * 2.0**-23
        min_cosine = float(cosine_cutoff(2 * errors.max())) - margin
        for pairs, cosines in _iter_similar_pairs(
            matrix.astype(np.float32), settings.window, min_cosine
        ):
            pairs = rows[pairs]
            pair_errors = errors[pairs].sum(axis=0)
            endpoints = pairs[:, cosines >= settings.threshold - margin].ravel()
            degrees += np.bincount(endpoints, minlength=len(degrees))
            star_edges.append(
                contract_to_stars(
                    *pairs[:, cosines >= cosine_cutoff(-pair_errors) + margin]
                )
            )
            left_roots, right_roots = assign_roots(*star_edges[-1])[pairs]
            needs_recheck = (left_roots != right_roots) & (
                cosines >= cosine_cutoff(pair_errors) - margin
            )
            is_ambiguous[pairs[:, needs_recheck]] = True
    roots = assign_roots(*contract_to_stars(*np.hstack(star_edges)))

    pass_ids = sort_ids + (keys >> _KEY_BITS)
    prefix_lengths = _covered_prefix_lengths(keys, settings.window)
    is_dense = degrees > max(settings.window // 8, 2)
    probabilities = np.ones(len(ids))
    near_misses = indices.copy()
    for rows, matrix in matrices:
        centred = matrix - centres.get(matrix.shape[1], 0)
        probabilities[rows] = _collision_probabilities(
            centred, pass_ids[rows], prefix_lengths[rows], settings.threshold
        )
        for probes, members in _iter_near_misses(
            matrix, roots[rows], is_dense[rows], settings
        ):
            near_misses[rows[probes]] = rows[members]
    root_ids, near_miss_ids = (
        pa.array(ids[targets], mask=targets == indices)
        for targets in (roots, near_misses)
    )
    return [
        ids,
        root_ids,
        pass_ids,
        pa.array(keys, mask=~is_ambiguous),
        probabilities,
        is_dense,
        near_miss_ids,
    ]


def _link_neighbours(stretch: pa.RecordBatch, settings: PassSettings) -> ColumnArrays:
    """Link the vectors in a sorted chunk that are within a window and meet the threshold."""
    ids = stretch["id"].to_numpy()
    star_edges = [
        contract_to_stars(*ids[rows[pairs]])
        for rows, matrix in _iter_matrices_by_dimension(
            RaggedArray.of_lists(stretch["vector"])
        )
        for pairs, _ in _iter_similar_pairs(matrix, settings.window, settings.threshold)
    ]
    return contract_to_stars(*np.hstack(star_edges))


def _compute_centroids(active_df: DataFrame, window: int) -> Centroids:
    """Compute the mean of the unit vectors for each dimension with more than ``window`` vectors."""
    by_dim = _with_unit_vectors(active_df).groupBy(F.size("vector"))
    means_df = by_dim.agg(_mean_vector("vector"), F.count("*").alias("rows")).where(
        F.col("rows") > window
    )
    return {dim: np.array(mean) for dim, mean, _ in means_df.collect()}


def _filter_unresolved(
    active_df: DataFrame, screened_df: DataFrame, dense_cluster_gain: float
) -> DataFrame:
    """Keep the vectors that need more passes to reach the target recall.

    ``debt`` is log(miss probability / allowed miss probability), and ``gain`` is how much the
    latest passes reduced it.
    """
    # A row near a chunk boundary sees only one side of its window and appears more than once.
    gain = -F.log(F.greatest(1 - F.min("chance"), F.lit(1e-12)))
    gain = F.greatest(gain, F.when(F.bool_or("in_crowd"), dense_cluster_gain))
    gains_df = (
        screened_df.repartition("id").groupBy("id", "pass").agg(gain.alias("gain"))
    )
    joined_df = active_df.drop("gain").join(
        gains_df.groupBy("id").agg(F.sum("gain").alias("gain")), "id"
    )
    return materialize(
        joined_df.withColumn("debt", F.col("debt") - F.col("gain")).where("debt > 0")
    )


def _run_screening_passes(distinct_df: DataFrame, settings: PassSettings) -> DataFrame:
    """Run rounds of screening passes, each over the vectors that are still unresolved."""
    # Either vector of a pair can drop out first, so each gets half of the allowed miss rate.
    required_gain = -math.log((1 - settings.target_recall) / 2)
    active_df = distinct_df.select("id", "vector", F.lit(required_gain).alias("debt"))
    total_count = active_count = max(distinct_df.count(), 1)
    passes, centres, round_dfs = range(settings.passes(total_count)), {}, []
    dense_cluster_gain = 2 * required_gain / len(passes)

    def get_sort_capacity() -> int:
        return min(
            settings.passes_per_sort * total_count // active_count, _MAX_PASSES_PER_SORT
        )

    while True:
        pass_groups = [
            passes[start : start + get_sort_capacity()]
            for start in range(0, len(passes), get_sort_capacity())
        ]
        keyed_dfs = [
            _with_lsh_keys(active_df, pass_group, centres) for pass_group in pass_groups
        ]
        screen_fn = partial(_screen_neighbours, centres=centres, settings=settings)
        round_dfs.append(
            find_sorted_neighbour_links(
                keyed_dfs, ["key", "id"], settings.window, screen_fn, _SCREENED_SCHEMA
            )
        )
        active_df = _filter_unresolved(active_df, round_dfs[-1], dense_cluster_gain)
        passes_needed = len(passes) * F.col("debt") / F.greatest("gain", F.lit(1e-6))
        active_count, quantiles = active_df.agg(
            F.count("*"), F.percentile_approx(passes_needed, [0.5, 1.0])
        ).first()
        if active_count < 2:
            return reduce(DataFrame.union, round_dfs)
        # Schedule enough passes for half of the remaining vectors, or for all of them if that fits
        # in one sort. Centring may reduce the number needed.
        extra_passes = max(
            min(quantiles[0], 4 * len(passes)),
            min(2 * quantiles[1], get_sort_capacity()),
        )
        extra_passes = 1 if active_count <= settings.window else math.ceil(extra_passes)
        passes, centres = range(
            passes.stop, passes.stop + extra_passes
        ), _compute_centroids(active_df, settings.window)


def _collect_links(
    distinct_df: DataFrame, screened_df: DataFrame, settings: PassSettings
) -> DataFrame:
    """Return the distinct links from all passes, rechecking ambiguous vectors in full precision.

    Omitting the other vectors is safe: it only moves the ambiguous ones closer in the sort order.
    """
    links_df = screened_df.select("id", "other")
    sort_cols = ["pass", "doubted_key", "id"]
    ambiguous_df = screened_df.where(F.col("doubted_key").isNotNull()).select(
        *sort_cols
    )
    if not ambiguous_df.isEmpty():
        full_precision_df = materialize(
            ambiguous_df.distinct().join(distinct_df.select("id", "vector"), "id")
        )
        link_fn = partial(_link_neighbours, settings=settings)
        links_df = links_df.union(
            find_sorted_neighbour_links(
                [full_precision_df], sort_cols, settings.window, link_fn
            )
        )
    return links_df.where(F.col("id") != F.col("other")).distinct()


def _link_tile(tile: pa.RecordBatch, threshold: float) -> ColumnArrays:
    """Link the components of the probe-member pairs in a tile that meet the threshold."""
    roots = tile["component"].to_numpy()
    as_probe = tile["as_probe"].to_numpy(zero_copy_only=False)
    edges = []
    for rows, matrix in _iter_matrices_by_dimension(
        RaggedArray.of_lists(tile["vector"])
    ):
        probe_mask = as_probe[rows]
        probe_roots = roots[rows[probe_mask]]
        member_roots = roots[rows[~probe_mask]]
        is_linked = matrix[probe_mask] @ matrix[~probe_mask].T >= threshold
        left, right = np.nonzero(is_linked & (probe_roots[:, None] != member_roots))
        edges.append([probe_roots[left], member_roots[right]])
    return contract_to_stars(*np.hstack(edges))


def _merge_dense_clusters(
    distinct_df: DataFrame,
    screened_df: DataFrame,
    components_df: DataFrame,
    settings: PassSettings,
) -> DataFrame:
    """Compare each near miss with the dense cluster's entire component and merge any matches."""
    component = F.coalesce("component", "id").alias("component")
    near_misses_df = screened_df.where(F.col("near_crowd").isNotNull()).select(
        "id", "near_crowd"
    )
    probes_df = materialize(
        near_misses_df.join(components_df.toDF("near_crowd", "group"), "near_crowd")
        .join(components_df, "id", "left")
        .select("id", "group", component)
        .where(F.col("component") != F.col("group"))
        .distinct()
    )
    if probes_df.isEmpty():
        return components_df
    clusters_df = components_df.withColumn("group", F.col("component"))
    clusters_df = join_lookup(
        clusters_df, probes_df.select("group").distinct(), ["group"], "left_semi"
    )
    members_df = materialize(
        probes_df.unionByName(clusters_df).join(
            distinct_df.select("id", "vector"), "id"
        )
    )
    members_df = members_df.withColumn("is_probe", F.col("component") != F.col("group"))
    link_fn = partial(_link_tile, threshold=settings.threshold)
    new_links_df = materialize(
        compare_in_tiles(members_df, F.lit(1 / settings.block_rows), link_fn, LINKS)
    )
    return (
        components_df
        if new_links_df.isEmpty()
        else connected_components(new_links_df.union(components_df))
    )


def _with_unit_vectors(df: DataFrame) -> DataFrame:
    return with_computed_columns(
        df,
        F.col("vector"),
        lambda list_array: [_l2_normalize(RaggedArray.of_lists(list_array)).to_lists()],
        "vector array<double>",
    )


def _mean_vector(col_name: str) -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector(col_name)))


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _mark_probes(members_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_probe``, which is true for vectors outside their component's *core*.

    The core consists of the vectors within half the threshold angle of the centroid, so by the
    triangle inequality they are all linked to each other.
    """
    normalized_df = materialize(_with_unit_vectors(members_df))
    centroids_df = normalized_df.groupBy("group").agg(
        _mean_vector("vector").alias("centre")
    )
    vector = F.col("vector")
    centroid = F.col("centre")
    core_cutoff = (math.cos(math.acos(threshold) / 2) + _CORE_MARGIN) * F.sqrt(
        _dot_product(centroid, centroid)
    )
    is_probe = (_dot_product(vector, centroid) <= core_cutoff).alias("is_probe")
    joined_df = join_lookup(normalized_df, centroids_df, ["group"])
    return materialize(joined_df.select(*normalized_df.columns, is_probe))


def _count_neighbours_in_tile(tile: pa.RecordBatch, threshold: float) -> ColumnArrays:
    """Count each probe's neighbours among the members, and each core vector's among the probes."""
    [(_, matrix)] = _iter_matrices_by_dimension(RaggedArray.of_lists(tile["vector"]))
    ids, copies, is_probe, as_probe = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("id", "copies", "is_probe", "as_probe")
    )
    is_linked = matrix[as_probe] @ matrix[~as_probe].T >= threshold
    is_linked |= ids[as_probe, None] == ids[~as_probe]
    counts = np.zeros(len(tile), np.int64)
    counts[as_probe] = is_linked @ copies[~as_probe]
    counts[~as_probe] = (copies[as_probe] @ is_linked) * ~is_probe[~as_probe]
    return [ids[counts > 0], counts[counts > 0]]


def _count_neighbours(members_df: DataFrame, settings: PassSettings) -> DataFrame:
    """For each member of a ``group``, count the vectors within the threshold, including itself."""
    members_df = _mark_probes(members_df, settings.threshold)
    core_df = members_df.where(~F.col("is_probe"))
    core_sizes_df = core_df.groupBy("group").agg(F.sum("copies").alias("reached"))
    core_counts_df = join_lookup(core_df, core_sizes_df, ["group"]).select(
        "id", "reached"
    )
    count_fn = partial(_count_neighbours_in_tile, threshold=settings.threshold)
    row_weight = F.lit(1 / settings.block_rows)
    tile_counts_df = compare_in_tiles(
        members_df, row_weight, count_fn, "id long, reached long"
    )
    return (
        core_counts_df.union(tile_counts_df)
        .groupBy("id")
        .agg(F.sum("reached").alias("reached"))
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, settings: PassSettings = PassSettings()
) -> DataFrame:
    """Cluster by ``embedding``; return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Linked vectors have a cosine similarity of at least the threshold, in double precision. The
    component id is the smallest id in the connected component, and only that id is marked ``kept``.
    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Rows are deduplicated by id, keeping the
    smallest vector. Rows with a null id are dropped, and other columns are not read.
    """
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    fingerprint = F.concat_ws(
        " ", *[F.xxhash64(F.lit(seed), vector) for seed in range(2)]
    )
    fingerprinted_df = materialize(
        vectors_df.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn(
            "print", F.when(is_finite & F.exists(vector, lambda x: x != 0), fingerprint)
        )
    )
    distinct_df = materialize(
        fingerprinted_df.where(F.col("print").isNotNull())
        .groupBy("print")
        .agg(
            F.min("id").alias("id"),
            F.first(vector).alias("vector"),
            F.count("*").alias("copies"),
        )
    )

    screened_df = _run_screening_passes(distinct_df, settings)
    components_df = connected_components(
        _collect_links(distinct_df, screened_df, settings)
    )
    components_df = _merge_dense_clusters(
        distinct_df, screened_df, components_df, settings
    )
    members_df = distinct_df.drop("print").join(
        components_df.withColumnRenamed("component", "group"), "id"
    )
    duplicates_df = (
        distinct_df.join(components_df, "id", "left")
        .where((F.col("copies") > 1) | F.col("component").isNotNull())
        .join(_count_neighbours(members_df, settings), "id", "left")
        .select(
            "print",
            (F.coalesce("reached", "copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return join_lookup(fingerprinted_df, duplicates_df, ["print"], "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
