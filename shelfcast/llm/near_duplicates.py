"""Near-duplicate document detection using an LSH forest over MinHash signatures.

1. Each text is converted to a set of 64-bit word shingle hashes. Identical sets are deduplicated.
2. Each tree of the forest (Bawa et al., 2005) sorts the sets by one band of their signatures. A
   set's candidates are the neighbours with the longest common prefixes, so the effective depth
   adapts to the density of its LSH bucket (the ``region`` column).
3. Candidates whose full signatures roughly agree are merged into *candidate groups*. This filter is
   deliberately permissive, so that a cluster too large for any window ends up in a single group.
4. In a *dense* bucket, one with more sets than fit in a window, loosely similar texts can separate
   a matching pair. If such a bucket contains several groups, they are merged, except those that
   share too few shingles with other groups to have a link, such as texts that only quote a common
   passage.
5. Within a group, links are verified on the full shingle sets, with no false negatives. Only the
   links needed to connect the documents are written.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    splitmix64,
    hash_multipliers,
    sizes_to_offsets,
    rows_as_binary,
    shingles,
)
from shelfcast.llm.frames import ColumnArrays, join_by_id, map_slices, sanitized_text
from shelfcast.llm.links import (
    LINKS,
    apply_to_groups,
    contract_to_stars,
    compare_in_tiles,
    connected_components,
    find_sorted_neighbour_links,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

# More than five standard errors of the similarity estimated from 384 signature bits.
_FAMILY_MARGIN = 0.15
_MISS_CHANCE = 1e-6
_MATRIX_CELLS = 2**22
_MAX_SALTS = 4096
_COMBINED_BYTES = 2**22
_MEMBER = ["id", "group", "size", "shingles"]
_RELATED = f"{LINKS}, region long"
# Bucket keys are wide enough that hash collisions won't fill a bucket, however many sets there are.
_REGION_BYTES = 8

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class LshForestSettings:
    """Similarity criteria and LSH forest parameters.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Number of words per shingle.
        trees: Number of trees, each of which is one sort order.
        depth: Number of hashes per tree.
        neighbours: Number of neighbours a bucket needs before its depth increases.
        block_shingles: Approximate number of shingles on each side of a block comparison.
        tile_sets: Approximate maximum number of sets on each side of a block comparison.
        small_family: Maximum number of sets in a group that is compared without selecting a hub.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 24
    depth: int = 16
    neighbours: int = 16
    block_shingles: int = 400_000
    tile_sets: int = 500
    small_family: int = 64

    @property
    def least_depth(self) -> int:
        """The longest prefix that a pair at the threshold almost certainly shares in some tree."""
        depths = range(1, self.depth + 1)
        return sum(
            (1 - self.threshold**depth) ** self.trees <= _MISS_CHANCE
            for depth in depths
        )

    @property
    def label_bytes(self) -> int:
        """The size of a tree label: the bucket key at ``least_depth``, plus a byte per later hash."""
        return _REGION_BYTES + self.depth - self.least_depth

    def links(self, intersection: Counts, sizes: Counts) -> Counts:
        """Check the Jaccard threshold in integer arithmetic. ``sizes`` is the sum of both sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * intersection >= numerator * (sizes - intersection)

    def block_share(self, max_sets: int) -> Column:
        """Return the fraction of a ``max_sets`` block occupied by a set of ``size`` shingles."""
        return F.greatest(F.col("size") / self.block_shingles, F.lit(1 / max_sets))


def _build_shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    text_bytes = RaggedArray.of_texts(pc.ascii_lower(texts))
    is_space = (text_bytes.values == 0x20) | (
        (text_bytes.values >= 0x09) & (text_bytes.values <= 0x0D)
    )
    return (
        shingles(Spans.of_runs(text_bytes, ~is_space).hashes(), words)
        .sorted()
        .run_lengths()[0]
    )


def _compute_fingerprints(sets: RaggedArray) -> pa.Array:
    """Return a 128-bit fingerprint of each set."""
    sums = [
        sets.holding(values).reduce(np.add)
        for values in (sets.values, splitmix64(sets.values))
    ]
    return rows_as_binary(np.column_stack(sums))


def _compute_signatures(texts: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Compute each id's ``signature`` (its tree labels) and ``sketch`` (one bit per MinHash)."""
    multipliers = hash_multipliers(settings.trees * settings.depth, seed=2)
    min_depth = settings.least_depth

    def hash_batch(ids: pa.Array, batch: pa.Array) -> ColumnArrays:
        sets = _build_shingle_sets(batch, settings.shingle_words)
        odd_hashes = sets.values.astype(np.uint32) | np.uint32(1)
        minhashes = [
            sets.holding(odd_hashes * m).reduce(np.minimum)
            for m in multipliers.astype(np.uint32)
        ]
        hashes = splitmix64(np.column_stack(minhashes) + multipliers)
        sketches = np.packbits(hashes.astype(np.uint8) & 1, axis=1)
        prefix, suffix = np.dsplit(
            hashes.reshape(len(sets), settings.trees, -1), [min_depth]
        )
        buckets = (
            prefix.sum(axis=2, keepdims=True) + multipliers[: settings.trees, None]
        )
        labels = np.dstack([buckets.view(np.uint8), suffix.astype(np.uint8)]).reshape(
            len(sets), -1
        )
        return [
            ids,
            _compute_fingerprints(sets),
            sets.sizes,
            *map(rows_as_binary, (labels, sketches)),
        ]

    schema = "id long, fingerprint binary, size long, signature binary, sketch binary"
    return _deduplicate_by_id(map_slices(texts, hash_batch, schema))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Materialize each id's row with the smallest fingerprint, adding its row count as ``n_rows``.

    Rows are wide and duplicate ids are rare, so the check for duplicates shuffles only the ids.
    """
    df = materialize(df)
    if df.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        return df.withColumn("n_rows", F.lit(1).cast("long"))
    first_row = F.min(F.struct("fingerprint", *df.drop("id", "fingerprint").columns))
    deduplicated = df.groupBy("id").agg(
        first_row.alias("first"), F.count("*").alias("n_rows")
    )
    return materialize(deduplicated.select("id", "first.*", "n_rows"))


def _with_shingle_sets(
    texts: DataFrame, candidates: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Add ``size`` and ``shingles`` to a materialized table of integer columns keyed by id."""

    def shingle_batch(*columns: pa.Array) -> ColumnArrays:
        sets = _build_shingle_sets(columns[-1], settings.shingle_words)
        shingle_lists = sets.holding(sets.values.view(np.int64)).to_lists()
        return [*columns[:-1], _compute_fingerprints(sets), sets.sizes, shingle_lists]

    base_schema = ", ".join(f"{name} long" for name in candidates.columns)
    schema = f"{base_schema}, fingerprint binary, size long, shingles array<long>"
    with_text = join_by_id(texts, candidates, "id").select(*candidates.columns, "text")
    deduplicated = _deduplicate_by_id(map_slices(with_text, shingle_batch, schema))
    return deduplicated.select(*candidates.columns, "size", "shingles")


def _link_candidate_neighbours(
    stretch: pa.RecordBatch, settings: LshForestSettings
) -> ColumnArrays:
    """Link the candidates in a sorted batch of tree entries whose sketches roughly agree.

    Each resulting component also emits one row for every dense bucket (``region``) it occurs in,
    meaning a bucket with more than ``neighbours`` sets.
    """
    labels, sketches = (
        RaggedArray.of_texts(stretch[name]).values.reshape(len(stretch), -1)
        for name in ("label", "sketch")
    )
    # LCP is the length of the longest common prefix of two labels.
    adjacent_lcp = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
        axis=1
    )
    lcp_by_lag = [adjacent_lcp]
    for lag in range(1, settings.neighbours):
        lcp_by_lag.append(np.minimum(lcp_by_lag[-1][:-1], adjacent_lcp[lag:]))
    depths = np.full(len(stretch), -1)
    for shift in range(settings.neighbours + 1):
        depths_view = depths[shift : shift + len(lcp_by_lag[-1])]
        np.maximum(depths_view, lcp_by_lag[-1], out=depths_view)
    is_dense = depths >= _REGION_BYTES
    depths = np.maximum(depths, _REGION_BYTES)

    max_hamming = (
        settings.trees * settings.depth * (1 - settings.threshold + _FAMILY_MARGIN) / 2
    )
    pairs = []
    for lag, lcp in enumerate(lcp_by_lag, 1):
        left = np.flatnonzero(lcp >= np.minimum(depths[:-lag], depths[lag:]))
        hamming = np.bitwise_count(sketches[left] ^ sketches[left + lag]).sum(axis=1)
        pairs.append(left[hamming <= max_hamming] + np.array([[0], [lag]]))
    members, roots = contract_to_stars(*np.hstack(pairs))
    ids = stretch["id"].to_numpy()
    root_ids = ids.copy()
    root_ids[members] = ids[roots]
    buckets = labels[is_dense, :_REGION_BYTES].copy().view(np.int64).ravel()
    dense_roots, buckets = np.unique([root_ids[is_dense], buckets], axis=1)
    is_linked = root_ids != ids
    return [
        np.append(ids[is_linked], dense_roots),
        np.append(root_ids[is_linked], dense_roots),
        pa.concat_arrays([pa.nulls(is_linked.sum(), pa.int64()), pa.array(buckets)]),
    ]


def _find_candidate_groups(
    signatures: DataFrame, settings: LshForestSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate id's ``group``, and the groups of each dense bucket that has several."""
    starts = range(1, settings.trees * settings.label_bytes, settings.label_bytes)
    labels = [F.substring("signature", start, settings.label_bytes) for start in starts]
    entries = signatures.select(
        F.explode(F.array(*labels)).alias("label"), "sketch", "id"
    )
    find_links = partial(_link_candidate_neighbours, settings=settings)
    links = find_sorted_neighbour_links(
        [entries], entries.columns, settings.neighbours, find_links, _RELATED
    )
    groups = connected_components(links.select("id", "other")).withColumnRenamed(
        "component", "group"
    )

    dense_buckets = links.where(F.col("region").isNotNull()).join(groups, "id", "left")
    dense_buckets = materialize(
        dense_buckets.select("region", F.coalesce("group", "id").alias("group"))
    )
    has_multiple_groups = (F.min("group") != F.max("group")).alias("several")
    mixed_buckets = (
        dense_buckets.groupBy("region")
        .agg(has_multiple_groups)
        .where("several")
        .select("region")
    )
    return groups, join_lookup(dense_buckets, mixed_buckets, ["region"], "left_semi")


def _open_families(members: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Return each ``group`` sharing enough shingles with others for its smallest set to link."""

    def union_shingles(groups: pa.Array, shingle_lists: pa.Array) -> ColumnArrays:
        sets = RaggedArray.of_lists(shingle_lists)
        exploded = pa.table({"group": groups.take(sets.rows), "shingle": sets.values})
        distinct = exploded.group_by(
            exploded.column_names, use_threads=False
        ).aggregate([])
        return [column.combine_chunks() for column in distinct.columns]

    non_singletons = members.where(F.col("is_alone") == 0).select("group", "shingles")
    unions = map_slices(
        non_singletons, union_shingles, "group long, shingle long", _COMBINED_BYTES
    ).distinct()
    n_shared = F.coalesce("count", "smallest") - F.coalesce("private", F.lit(0))
    return (
        members.groupBy("group")
        .agg(F.min("size").alias("smallest"))
        .join(unions.groupBy("group").count(), "group", "left")
        .join(_count_exclusive_shingles(members, "group"), "group", "left")
        .where(settings.links(n_shared, F.col("smallest") + n_shared))
        .select("group")
    )


def _get_group_members(
    texts: DataFrame, signatures: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return each candidate's full shingle set and a ``group`` that contains all its matches."""
    groups, buckets = _find_candidate_groups(signatures, settings)
    buckets = materialize(buckets)
    dense_groups = buckets.select("group", F.lit(1).alias("is_crowded")).distinct()
    grouped = join_lookup(groups, dense_groups, ["group"], "left").withColumn(
        "is_alone", F.lit(0)
    )
    singletons = dense_groups.withColumn("id", F.col("group")).join(
        groups.select("id"), "id", "left_anti"
    )
    candidates = materialize(
        grouped.unionByName(singletons.withColumn("is_alone", F.lit(1)))
    )
    members = _with_shingle_sets(texts, candidates, settings)
    if buckets.isEmpty():
        return members.select(*_MEMBER)

    mergeable_groups = _open_families(members.where(F.col("is_crowded") == 1), settings)
    buckets = materialize(buckets.join(mergeable_groups, "group"))
    min_groups = buckets.groupBy("region").agg(F.min("group").alias("other"))
    merged = connected_components(
        join_lookup(buckets, min_groups, ["region"]).select("group", "other")
    )
    members = join_lookup(members, merged.toDF("group", "merged"), ["group"], "left")
    return members.withColumn("group", F.coalesce("merged", "group")).select(*_MEMBER)


def _intersection_sizes(
    sets: RaggedArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of rows by multiplying incidence matrices."""
    _, columns, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = sets.rows[is_shared[columns]]
    columns = columns[is_shared[columns]]
    chunk_width = max(1, min(int(is_shared.sum()), _MATRIX_CELLS // len(sets)))
    chunks, columns = np.divmod((is_shared.cumsum() - 1)[columns], chunk_width)
    intersections = np.zeros((len(first), len(second)), np.int64)
    for chunk in range(math.ceil(is_shared.sum() / chunk_width)):
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
        intersections += (incidence[first] @ incidence[second].T).astype(np.int64)
    return intersections


def _verify_links(block: pa.RecordBatch, settings: LshForestSettings) -> ColumnArrays:
    """Link the sets in a block that meet the Jaccard threshold.

    Compares probes with members if the block has an ``as_probe`` column, and all pairs otherwise.
    """
    probes = members = np.arange(len(block))
    if "as_probe" in block.schema.names:
        as_probe = block["as_probe"].to_numpy(zero_copy_only=False)
        probes = probes[as_probe]
        members = members[~as_probe]
    sets = RaggedArray.of_lists(block["shingles"])
    ids = block["id"].to_numpy()
    size_sums = sets.sizes[probes, None] + sets.sizes[members]
    is_linked = settings.links(_intersection_sizes(sets, probes, members), size_sums)
    left, right = np.nonzero(is_linked & (ids[probes, None] != ids[members]))
    return contract_to_stars(ids[probes[left]], ids[members[right]])


def _count_exclusive_shingles(members: DataFrame, key_col: str) -> DataFrame:
    """For each value of ``key_col`` (an id or group), count the shingles unique to it."""

    def aggregate_batch(keys: pa.Array, shingle_lists: pa.Array) -> ColumnArrays:
        sets = RaggedArray.of_lists(shingle_lists)
        order = np.argsort(sets.values)
        values, counts = np.unique(sets.values[order], return_counts=True)
        keys_by_shingle = RaggedArray(
            keys.to_numpy()[sets.rows[order]], sizes_to_offsets(counts)
        )
        min_keys = keys_by_shingle.reduce(np.minimum)
        return [values, min_keys, min_keys != keys_by_shingle.reduce(np.maximum)]

    schema = "shingle long, holder long, is_shared boolean"
    partials = map_slices(
        members.select(key_col, "shingles"), aggregate_batch, schema, _COMBINED_BYTES
    )
    is_shared = F.bool_or("is_shared") | (F.min("holder") != F.max("holder"))
    totals = partials.groupBy("shingle").agg(
        F.min("holder").alias(key_col), is_shared.alias("shared")
    )
    return (
        totals.where(~F.col("shared"))
        .groupBy(key_col)
        .agg(F.count("*").alias("private"))
    )


def _compare_with_hubs(members: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Compare each member with its group's ``hub``, the member with the most shared content.

    Exclusive shingles cannot be part of an intersection, so members with too many of them to have
    a link are dropped. ``is_stray`` flags members that do not link to the hub. ``is_plain`` flags
    members that share enough shingles to link to a set of their own size, which always holds for
    the smaller set of a link.
    """
    size = F.col("size")
    n_shared = F.col("shared")
    hub = F.col("hub")
    with_counts = materialize(
        members.join(_count_exclusive_shingles(members, "id"), "id", "left")
    )
    with_counts = with_counts.withColumn(
        "shared", size - F.coalesce("private", F.lit(0))
    )
    hub_score = F.struct(2 * n_shared - size, -F.col("id"))
    hubs = with_counts.groupBy("group", "salts").agg(
        F.max_by(F.struct("id", "size", "shingles"), hub_score).alias("hub"),
        F.min(size).alias("smallest"),
    )
    salted_hubs = hubs.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    intersection = F.size(F.array_intersect("shingles", hub["shingles"])).cast("long")
    return materialize(
        with_counts.withColumn("salt", F.pmod(F.xxhash64("id"), "salts"))
        .join(salted_hubs, ["group", "salt"])
        .where(settings.links(n_shared, size + F.greatest("smallest", n_shared)))
        .select(
            *_MEMBER,
            hub["id"].alias("hub"),
            (~settings.links(intersection, size + hub["size"])).alias("is_stray"),
            settings.links(n_shared, 2 * size).alias("is_plain"),
        )
    )


def _find_links_in_large_groups(
    members: DataFrame, settings: LshForestSettings
) -> DataFrame:
    """Return the links to each group's hub, plus the links that those do not already imply.

    Each remaining link has an ``is_stray`` endpoint and, like any link, an ``is_plain`` endpoint.
    Members with the rarer flag are used as probes against the whole group. This avoids an all-pairs
    comparison both for clusters of near-duplicates and for texts that only share a template.
    """
    flagged = _compare_with_hubs(members, settings)
    probe_unmatched = (F.count_if("is_stray") <= F.count_if("is_plain")).alias(
        "by_strays"
    )
    is_probe = F.when(F.col("by_strays"), F.col("is_stray")).otherwise(
        F.col("is_plain")
    )
    with_strategy = join_lookup(
        flagged, flagged.groupBy("group").agg(probe_unmatched), ["group"]
    )
    remaining_links = compare_in_tiles(
        with_strategy.select(*_MEMBER, is_probe.alias("is_probe")),
        settings.block_share(settings.tile_sets),
        partial(_verify_links, settings=settings),
        LINKS,
    )
    return (
        flagged.where(~F.col("is_stray"))
        .select("id", "hub")
        .union(materialize(remaining_links))
    )


def _exact_components(members: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Compute exact connected components within each ``group``, using all pairs in small groups."""
    n_blocks = F.ceil(F.sum(settings.block_share(settings.small_family)))
    salt_counts = members.groupBy("group").agg(
        F.least(n_blocks, F.lit(_MAX_SALTS)).alias("salts")
    )
    large_groups = materialize(salt_counts.where(F.col("salts") > 1))
    with_salts = join_lookup(members, large_groups, ["group"], "left")
    is_small = F.col("salts").isNull()
    verify = partial(_verify_links, settings=settings)
    links = materialize(
        apply_to_groups(with_salts.where(is_small), ["group"], verify, LINKS)
    )
    if not large_groups.isEmpty():
        links = links.union(
            _find_links_in_large_groups(with_salts.where(~is_small), settings)
        )
    return connected_components(links)


def find_near_duplicates(
    docs: DataFrame, settings: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text shorter than
    one shingle gets a single shingle of all its words. A text that is null or has no words gets no
    shingles and is never linked. ``component_id`` is the smallest id in the connected component,
    and only that id is marked ``kept``.

    The ``n_rows`` rows that share an id count as one document, whose text is chosen by hash. Rows
    with a null id are dropped, and other columns are not read. A task needs memory of a few dozen
    times the size of its longest text.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitized_text()
    ).dropna(subset="id")
    signatures = _compute_signatures(texts, settings)
    unique_signatures = materialize(
        signatures.where(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("id", "signature", "sketch")).alias("first"),
            F.count("*").alias("ids"),
        )
        .select("fingerprint", "ids", "first.*")
    )

    components = _exact_components(
        _get_group_members(texts, unique_signatures, settings), settings
    )

    fingerprint_components = (
        unique_signatures.join(components, "id", "left")
        .where((F.col("ids") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return join_lookup(
        signatures, fingerprint_components, ["fingerprint"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: LshForestSettings = LshForestSettings()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` of each component.

    Rows with a null id cannot be compared and are all kept. See ``find_near_duplicates`` for the
    matching rules.
    """
    components = find_near_duplicates(docs, settings)
    duplicate_ids = materialize(
        components.where(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "kept"
        )
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_by_id(rows, duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.where("kept")
    if not repeated_ids.isEmpty():
        first_row = F.min_by("row", F.xxhash64(F.to_json("row")))
        deduplicated = deduplicated.union(
            join_by_id(rows, repeated_ids, "doc_id").groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")
