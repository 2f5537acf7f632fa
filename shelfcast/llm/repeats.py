"""Exact substring deduplication using a suffix array built from a prefix-free parse.

Suffixes with a common prefix of ``min_bytes`` also share their first full phrase, so the suffix
sort can be partitioned by phrase. The *context* of a phrase occurrence is the text covered by the
few dozen windows in which it is the first full phrase.

1. Parse the texts and group by phrase hash. A phrase that occurs once yields no repeats. If a
   repeated phrase always has the same context, all its suffixes tie and are repeats. This resolves
   unique text and the interior of every duplicate passage without shuffling their bytes.
2. The remaining phrases *branch* (have multiple contexts), such as at the ends of a shared passage.
   Fetch only their contexts. The suffix arrays of their dictionary and parse give the suffix order,
   in which equal windows are adjacent.
3. Join the repeated windows back to their texts and remove them.

To limit skew, each task pre-aggregates its occurrences of a phrase into one row, and phrases with
many contexts are salted across tasks by window hash. A passage found in every document therefore
overloads no single task. Long texts are parsed in overlapping chunks, and their contexts are
fetched in batches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    uint64_windows,
    splitmix64,
    sizes_to_offsets,
)
from shelfcast.llm.frames import (
    ColumnArrays,
    make_batch_builder,
    slice_batches,
    map_groups,
    map_partitions,
    map_slices,
    coalesce_batches,
)
from shelfcast.llm.links import freeing_shuffles
from shelfcast.llm.prefix_free import MIN_DEPTH, PrefixFreeParser, range_hashes
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

_TEXT = ["id", "digest"]
_SPANS = "id long, digest long, start int, size int"
_PARSE = f"{_SPANS}, phrase long, context long"
_CONTEXTS = "id long, digest long, start int, phrase long, context binary"
_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
_COMBINED_PHRASES = 500_000
_PIECE_BYTES = 2**19
_CONTEXT_BYTES = 2**18
_REMEMBERED_WINDOWS = 2**17


def _split_into_chunks(
    texts: RaggedArray, depth: int, size: int
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield ``(offset, chunk)`` pairs for a long text, or a batch of short texts unchanged.

    Chunks overlap by ``depth - 1`` bytes, so every ``depth``-byte window lies in exactly one chunk.
    """
    if len(texts) > 1:
        yield 0, texts
        return
    for start in range(0, len(texts.values), size):
        chunk = texts.values[start : start + size + depth - 1]
        yield start, RaggedArray(chunk, np.array([0, len(chunk)]))


def _parse_phrases(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser, piece_bytes: int
) -> Iterator[ColumnArrays]:
    """Yield each phrase's hash, its context span and a hash of the phrases covering that span."""
    for ids, digests, texts in slice_batches(batches, piece_bytes):
        for chunk_offset, chunk in _split_into_chunks(
            RaggedArray.of_texts(texts), parser.depth, piece_bytes
        ):
            phrases = parser.phrases(chunk)
            parse = phrases.by_text(parser.names(phrases))
            text_ends = chunk.offsets[parse.rows + 1]
            preceding = np.flatnonzero(phrases.starts + parser.depth <= text_ends)
            rows = parse.rows[preceding]
            starts = phrases.starts[preceding]
            ends = np.minimum(
                phrases.starts[preceding + 1] - 1 + parser.depth, text_ends[preceding]
            )
            context_hashes = range_hashes(
                parse.values, preceding, np.searchsorted(phrases.ends, ends) + 1
            )
            spans = [chunk_offset + starts - chunk.offsets[rows], ends - starts]
            hashes = [
                parse.values[preceding + 1].view(np.int64),
                context_hashes.view(np.int64),
            ]
            yield [ids.take(rows), digests.take(rows), *spans, *hashes]


def _merge_adjacent_spans(
    parse: pa.RecordBatch, is_resolved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent resolved spans within a text; return the remaining row indices and sizes."""
    ids, digests, starts, sizes = (column.to_numpy() for column in parse.columns[:4])
    deltas = np.diff(starts)
    is_boundary = np.ones(len(parse) + 1, bool)
    is_boundary[1:-1] = (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])
    is_boundary[1:-1] |= (
        (deltas < 0) | (deltas > sizes[:-1]) | ~(is_resolved[1:] & is_resolved[:-1])
    )
    first_rows = np.flatnonzero(is_boundary[:-1])
    return first_rows, (starts + sizes)[is_boundary[1:]] - starts[first_rows]


def _preaggregate_phrases(parse: pa.RecordBatch) -> ColumnArrays:
    """Flag repeated and branching rows within one batch of the parse, before the shuffle.

    One row per phrase keeps the phrase hash as its shuffle key. The others get pseudo-random keys,
    so they spread across partitions and are not grouped with any other row.
    """
    phrases, contexts = parse["phrase"].to_numpy(), parse["context"].to_numpy()
    order = np.lexsort([contexts, phrases])
    phrases, contexts = phrases[order], contexts[order]
    is_new_phrase, is_new_context = np.ones((2, len(order) + 1), bool)
    is_new_phrase[1:-1] = phrases[1:] != phrases[:-1]
    is_new_context[1:-1] = is_new_phrase[1:-1] | (contexts[1:] != contexts[:-1])
    by_phrase = RaggedArray(is_new_context[:-1], np.flatnonzero(is_new_phrase))
    is_branch = is_new_context[:-1] & (by_phrase.reduce(np.add, np.int64) > 1).repeat(
        by_phrase.sizes
    )
    row_ids = (order + (TaskContext.get().partitionId() << 32)).view(np.uint64)
    keys = np.where(
        is_new_phrase[:-1],
        phrases,
        phrases ^ splitmix64(row_ids + np.uint64(1)).view(np.int64),
    )
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    is_repeat = ~(is_new_context[:-1] & is_new_context[1:])
    rows, sizes = _merge_adjacent_spans(parse, ~is_new_context[inverse])
    phrase_columns = [
        column[inverse[rows]] for column in (keys, contexts, is_repeat, is_branch)
    ]
    return [*parse.take(rows).columns[:3], sizes, *phrase_columns]


def _classify_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return context spans flagged as known duplicates (``repeats``) or branching (``branch``)."""
    build_batch = make_batch_builder(_PARSE)
    parse_batches = partial(_parse_phrases, parser=parser, piece_bytes=_PIECE_BYTES)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        return map(
            _preaggregate_phrases,
            coalesce_batches(
                map(build_batch, parse_batches(batches)), _COMBINED_PHRASES
            ),
        )

    def classify_groups(batch: pa.RecordBatch) -> ColumnArrays:
        phrases, contexts, is_repeat, is_branch = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[4:]
        )
        group_starts = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
        group_sizes = np.diff(group_starts, append=len(batch))
        differs = is_branch | (contexts != contexts[group_starts].repeat(group_sizes))
        is_branch = np.logical_or.reduceat(differs, group_starts).repeat(group_sizes)
        is_repeat = is_repeat | (group_sizes > 1).repeat(group_sizes) & ~is_branch
        flagged = np.flatnonzero(is_repeat | is_branch)
        return [
            *batch.take(flagged).columns[:4],
            is_repeat[flagged],
            is_branch[flagged],
        ]

    flags_schema = "repeats boolean, branch boolean"
    preaggregated = map_partitions(
        texts.drop("doc_id"), parse_partition, f"{_PARSE}, {flags_schema}"
    )
    return map_groups(
        preaggregated, "phrase", classify_groups, f"{_SPANS}, {flags_schema}", size=8192
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to an array of its ``spans``, which has no more entries than it has bytes."""
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("size")
    spans_by_text = spans.groupBy(*_TEXT).agg(F.collect_set(packed_span).alias("spans"))
    return texts.join(spans_by_text.hint("merge"), _TEXT, how)


def _locate_spans(spans: pa.Array, text_bytes: RaggedArray) -> tuple[np.ndarray, ...]:
    """Unpack spans into row indices, offsets into the flat byte buffer and sizes, in order."""
    spans = RaggedArray.of_lists(spans).sorted()
    return (
        spans.rows,
        text_bytes.offsets[spans.rows] + (spans.values >> 32),
        spans.values % 2**32,
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[ColumnArrays]:
    """Yield the context bytes for each span, with the hash of the context's first full phrase."""
    batch_size = _CONTEXT_BYTES // parser.depth + 1
    for ids, digests, span_lists, texts in slice_batches(batches):
        text_bytes = RaggedArray.of_texts(texts)
        spans = np.array(_locate_spans(span_lists, text_bytes))
        for batch_start in range(0, spans.shape[1], batch_size):
            rows, starts, sizes = spans[:, batch_start : batch_start + batch_size]
            contexts = RaggedArray.of_ranges(text_bytes.values, starts, sizes)
            phrases = parser.phrases(contexts)
            first_full = np.searchsorted(phrases.starts, contexts.offsets[:-1], "right")
            phrase_hashes = parser.names(
                Spans(contexts, phrases.starts[first_full], phrases.ends[first_full])
            )
            key_columns = [
                ids.take(rows),
                digests.take(rows),
                starts - text_bytes.offsets[rows],
            ]
            yield [*key_columns, phrase_hashes.view(np.int64), contexts.to_binary()]


def _fetch_contexts(
    texts: DataFrame, spans: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    texts_with_spans = _with_spans(texts, spans, "inner").select(
        *_TEXT, "spans", "text"
    )
    return map_partitions(
        texts_with_spans, partial(_extract_contexts, parser=parser), _CONTEXTS
    )


def _salt_contexts(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[ColumnArrays]:
    """Replicate each context to the blocks its windows hash to.

    The ``wanted`` bitmask selects the windows to compare in each block. A window that a task sees
    repeated is emitted only once. Its other occurrences are resolved locally and recorded as the
    offset range from ``first`` to ``last``.
    """
    emitted_hashes = np.zeros(0, np.int64)
    for *key_columns, phrases, block_counts, contexts in slice_batches(
        batches, _CONTEXT_BYTES
    ):
        context_bytes = RaggedArray.of_texts(contexts)
        windows = RaggedArray.counting(context_bytes.sizes - parser.depth + 1)
        starts = context_bytes.offsets[windows.rows] + windows.values
        word_hashes = splitmix64(uint64_windows(context_bytes.values))
        hashes = range_hashes(word_hashes, starts, starts + parser.depth - 7).view(
            np.int64
        )
        unique_hashes, first_indices, inverse, counts = np.unique(
            hashes, True, True, True
        )
        is_emitted = np.isin(unique_hashes, emitted_hashes, assume_unique=True)
        emitted_hashes = np.append(
            emitted_hashes, unique_hashes[(counts > 1) & ~is_emitted]
        )[-_REMEMBERED_WINDOWS:]
        resolved = windows.where((is_emitted | (counts > 1))[inverse])
        first = np.full(len(context_bytes), parser.gap)
        last = np.full(len(context_bytes), -1)
        np.minimum.at(first, resolved.rows, resolved.values)
        np.maximum.at(last, resolved.rows, resolved.values)

        to_emit = first_indices[~is_emitted]
        resolved_rows = np.setdiff1d(
            np.arange(len(context_bytes)), windows.rows[to_emit]
        )
        rows = np.append(windows.rows[to_emit], resolved_rows)
        hashes = np.append(
            hashes[to_emit],
            key_columns[1].to_numpy()[resolved_rows]
            + key_columns[2].to_numpy()[resolved_rows],
        )
        replicas, replica_indices = np.unique(
            rows << 32 | hashes % block_counts.to_numpy()[rows], False, True
        )
        rows, window_masks = replicas >> 32, np.zeros(len(replicas), np.int64)
        np.bitwise_or.at(
            window_masks, replica_indices[: len(to_emit)], 1 << windows.values[to_emit]
        )
        salted_keys = phrases.to_numpy()[rows] ^ replicas % 2**32
        replica_columns = [column.take(rows) for column in key_columns]
        yield [
            *replica_columns,
            salted_keys,
            contexts.take(rows),
            window_masks,
            first[rows],
            last[rows],
        ]


def _assign_blocks(
    contexts: DataFrame, parser: PrefixFreeParser, block_rows: int
) -> DataFrame:
    """Assign each context a ``block`` key by phrase, salting hot phrases across several blocks."""
    block_counts = contexts.groupBy("phrase").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    hot_phrases = materialize(block_counts.where(F.col("blocks") > 1))
    defaults = {"wanted": F.lit(-1), "first": F.lit(parser.gap), "last": F.lit(-1)}
    unsalted = join_lookup(contexts, hot_phrases, ["phrase"], "left_anti").withColumns(
        defaults
    )
    skewed = join_lookup(contexts, hot_phrases, ["phrase"])
    skewed = skewed.select(*_TEXT, "start", "phrase", "blocks", "context")
    schema = f"{_CONTEXTS}, wanted long, first int, last int"
    salted = map_partitions(skewed, partial(_salt_contexts, parser=parser), schema)
    return unsalted.unionByName(salted).withColumnRenamed("phrase", "block")


def _find_repeated_spans(
    block: pa.RecordBatch, parser: PrefixFreeParser
) -> ColumnArrays:
    """For each context, return the span of windows that match an adjacent one in suffix order."""
    contexts = RaggedArray.of_texts(block["context"])
    rows, offsets, matches_next = parser.corpus_order(
        contexts, block["wanted"].to_numpy()
    )
    repeated = (np.flatnonzero(matches_next) + np.array([[0], [1]])).ravel()
    first, last = (
        block[name].to_numpy().astype(np.int64) for name in ("first", "last")
    )
    np.minimum.at(first, rows[repeated], offsets[repeated])
    np.maximum.at(last, rows[repeated], offsets[repeated])
    matched = np.flatnonzero(last >= 0)
    starts = block["start"].to_numpy() + first
    sizes = last - first + parser.depth
    return [
        block["id"].take(matched),
        block["digest"].take(matched),
        starts[matched],
        sizes[matched],
    ]


def _remove_spans(doc_ids: pa.Array, lists: pa.Array, texts: pa.Array) -> ColumnArrays:
    text_bytes = RaggedArray.of_texts(texts)
    rows, starts, sizes = _locate_spans(lists, text_bytes)
    ends = np.maximum.accumulate(starts + sizes)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), text_bytes.offsets[-1:]]
    )
    keep_mask = (np.arange(len(bounds) - 1) % 2 == 0).repeat(np.diff(bounds))
    removed = RaggedArray(
        ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    remaining = RaggedArray(
        text_bytes.values[keep_mask],
        sizes_to_offsets(text_bytes.sizes - removed.reduce(np.add)),
    )
    fields = [starts - text_bytes.offsets[rows], removed.values]
    spans = removed.holding(pa.StructArray.from_arrays(fields, ["start", "length"]))
    return [doc_ids, text_bytes.sizes, spans.to_lists(), remaining.to_binary()]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_rows: int = 8192
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` bytes that occurs elsewhere.

    All occurrences are removed, including the first. Matches may be in the same text and may
    overlap, but never cross text boundaries. Returns one row per input row: ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start`` and ``length``) and the ``kept`` bytes.
    Removal may split a multi-byte character. Null text is treated as empty. Duplicate rows count as
    repeats of each other, whether their IDs are equal, different or null. Other columns are not
    read. Task memory is a fixed overhead plus roughly ten times the size of the task's longest
    text, regardless of how repetitive that text is.

    Args:
        docs: A materialized table. It is scanned three times and must have a stable row order.
        min_bytes: Minimum length of a repeated substring, in bytes.
        block_rows: Approximate number of contexts to sort at a time. Does not affect the result.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"a repeat has at least {MIN_DEPTH} bytes")
    parser = PrefixFreeParser(min_bytes)
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(doc_id, F.coalesce(doc_id, F.lit(0)), F.xxhash64(text), text)
    texts = texts.toDF("doc_id", *_TEXT, "text")
    with freeing_shuffles(docs.sparkSession):
        classified = materialize(_classify_phrases(texts, parser))
        contexts = materialize(
            _fetch_contexts(texts, classified.where("branch"), parser)
        )
        find_spans = partial(_find_repeated_spans, parser=parser)
        blocks = _assign_blocks(contexts, parser, block_rows)
        branch_spans = materialize(
            map_groups(blocks, "block", find_spans, _SPANS, block_rows // 4)
        )
    spans = (
        classified.where("repeats").select(*branch_spans.columns).union(branch_spans)
    )
    texts_with_spans = _with_spans(texts, spans, "left").select(
        "doc_id", "spans", "text"
    )
    return map_slices(texts_with_spans, _remove_spans, _RESULT)
