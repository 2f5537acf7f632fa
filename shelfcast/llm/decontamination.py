"""Benchmark decontamination: find exact and near-duplicate benchmark items in documents.

1. Prefilter. A single pass over the corpus scans every item-length window and keeps the *spans*
   whose windows contain enough benchmark bigrams to be within an item's edit threshold. An edit
   breaks at most two bigrams, so this step has no false negatives.
2. Candidate generation. The remaining windows and the items are embedded with CGK random walks,
   using as many walks as the target recall requires. Sampled positions form locality-sensitive
   hashing (LSH) keys, and a join on those keys yields the candidate pairs.
3. Hot keys. A key shared by many items, e.g. through a template, only yields a candidate when
   combined with one of the item's *anchors*. Anchors are rare, non-overlapping n-grams. There is
   one more anchor than the number of allowed edits, so every copy within the threshold retains at
   least one, while a text that shares only the template contains none.
4. Verification. Candidates are checked by exact edit distance. Spans are deduplicated, so a span
   shared by many documents is hashed and verified only once.

The benchmark can be any size: it is broadcast only if its measured size is small, and the bit
tables sent to tasks are capped. Items longer than 64 words are split evenly into *pieces*, at least
one of which has no more than its proportional share of the edits. The search runs on pieces, and
verification on the full item. Very short items are matched exactly and reported separately,
because they occur in clean text by chance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    classify_characters,
    fold_case,
    is_unspaced,
    is_word_character,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    shingles,
)
from shelfcast.llm.edit_hashing import find_best_matches, compute_lsh_keys, walks_needed
from shelfcast.llm.frames import (
    ColumnArrays,
    join_by_id,
    map_slices,
    sanitized_text,
    with_computed_columns,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

# Each possible piece length uses one bit of a 64-bit table cell.
_MAX_PIECE_WORDS = 64
# Caps a bit table at 32 MB. A fuller table passes more false positives to the join, but never
# causes false negatives.
_MAX_CELLS = 2**22
_CELLS_PER_ENTRY = 32
_GAP, _IN_WORD, _OWN_WORD = range(3)
_MAX_PIECES_PER_KEY = 2
_ANCHOR_WORDS = (1, 2, 3)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items against documents.

    Attributes:
        max_edit_share: Maximum number of word insertions, deletions and substitutions, as a
            fraction of the item's length.
        target_recall: Probability of detecting a copy with that many random edits. Exact copies
            are always detected.
        min_words: Minimum item length for fuzzy matching; must be at least 2. Shorter items are
            handled by ``find_short_items``.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share <= 0.3 or self.min_words < 2:
            raise ValueError(
                "max_edit_share must lie between 0 and 0.3, and min_words above 1"
            )

    def edits(self, words: int) -> int:
        """Return the maximum number of edits allowed for the given word count."""
        return int(self.max_edit_share * words + 1e-9)


@dataclass(frozen=True)
class _SearchParams:
    """Search parameters for one piece length.

    A match of the full item extends at most ``reach`` words beyond either end of a window.
    """

    edits: int
    walks: int
    reach: int


@cache
def _classify_character(character: str) -> int:
    if not is_word_character(character):
        return _GAP
    return _OWN_WORD if is_unspaced(character) else _IN_WORD


def _hash_words(texts: pa.Array) -> RaggedArray:
    """Tokenize texts into case-folded alphanumeric words and return their signed 64-bit hashes."""
    utf8_bytes = RaggedArray.of_texts(fold_case(texts))
    char_classes = classify_characters(utf8_bytes, _classify_character)
    breaks = utf8_bytes.breaks
    is_char_token = char_classes == _OWN_WORD
    breaks[1:-1] |= (is_char_token[1:] | is_char_token[:-1]) & (
        utf8_bytes.values[1:] & 0xC0 != 0x80
    )
    hashes = Spans.of_runs(utf8_bytes, char_classes != _GAP, breaks).hashes()
    return hashes.holding(hashes.values.view(np.int64))


def _hash_bigrams(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each word bigram."""
    starts = np.flatnonzero(~words.breaks[1:])
    return starts, words.values[starts] * 0x1E3779B97F4A7C15 + words.values[starts + 1]


def _hash_ngrams(words: RaggedArray, length: int) -> RaggedArray:
    hashes = shingles(words.holding(words.values.view(np.uint64)), length)
    return hashes.holding(hashes.values.view(np.int64))


def _broadcast_bit_table(entries: DataFrame) -> Broadcast:
    """Build and broadcast a bit table.

    Each row sets its ``bit`` in the cell indexed by the low bits of its ``hash``.
    """
    num_cells = min(1 << (_CELLS_PER_ENTRY * entries.count()).bit_length(), _MAX_CELLS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").cast("int"))
    cell_masks = (
        entries.groupBy(F.col("hash").bitwiseAND(num_cells - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    table = np.zeros(num_cells, np.int64)
    table[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return entries.sparkSession.sparkContext.broadcast(table)


def _lookup_cells(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return table.value[hashes & (len(table.value) - 1)]


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build a Bloom filter from a single-column DataFrame, for use with ``_might_contain``."""
    return _broadcast_bit_table(
        hashes.toDF("hash").withColumn("bit", F.shiftrightunsigned("hash", 58))
    )


def _might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return (_lookup_cells(bloom_filter, hashes) >> ((hashes >> 58) & 63)) & 1 == 1


def _apply_bloom_filter(bloom_filter: Broadcast, hashes: RaggedArray) -> RaggedArray:
    """Return the distinct hashes in each row that pass the Bloom filter."""
    return (
        hashes.where(_might_contain(bloom_filter, hashes.values))
        .sorted()
        .run_lengths()[0]
    )


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(first.view(np.uint64)) + second.view(np.uint64)).view(
        np.int64
    )


def _hash_cross_product(first: RaggedArray, second: RaggedArray) -> RaggedArray:
    """Hash every pair in the row-wise Cartesian product of ``first`` and ``second``."""
    repeated = second.take(first.rows)
    hashes = _combine_hashes(first.values[repeated.rows], repeated.values)
    return RaggedArray(hashes, repeated.offsets[first.offsets])


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` and hashed ``words`` of each benchmark row."""
    items = with_computed_columns(
        benchmark,
        sanitized_text(),
        lambda texts: [_hash_words(texts).to_lists()],
        "words array<long>",
    )
    return items.select("item_id", "words")


def _split_into_pieces(items: DataFrame) -> DataFrame:
    num_words = F.size("words")
    num_pieces = F.ceil(num_words / _MAX_PIECE_WORDS)
    start, end = (
        F.floor((F.col("piece") + step) * num_words / num_pieces).cast("int")
        for step in (0, 1)
    )
    return items.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_pieces - 1))
    ).select(
        "item",
        "piece",
        num_words.alias("item_words"),
        (end - start).alias("length"),
        F.slice("words", start + 1, end - start).alias("words"),
    )


def _build_search_params(
    pieces: DataFrame, settings: MatchSettings
) -> dict[int, _SearchParams]:
    search_params = {}
    for length, max_words in (
        pieces.groupBy("length").agg(F.max("item_words")).collect()
    ):
        edits = settings.edits(length)
        num_walks = walks_needed(length, edits, settings.target_recall)
        search_params[length] = _SearchParams(
            edits, num_walks, max_words - length + settings.edits(max_words)
        )
    return search_params


def _build_bigram_filter(pieces: DataFrame) -> Broadcast:
    """Build a bit table that maps each bigram to the lengths of the pieces containing it."""

    def compute_entries(word_lists: pa.Array) -> ColumnArrays:
        words = RaggedArray.of_lists(word_lists)
        starts, hashes = _hash_bigrams(words)
        return [hashes, words.sizes[words.rows[starts]] - 1]

    return _broadcast_bit_table(
        map_slices(pieces.select("words"), compute_entries, "hash long, bit int")
    )


def _find_window_runs(
    words: RaggedArray, hits: np.ndarray, length: int, edits: int
) -> np.ndarray:
    """Find runs of consecutive windows that contain enough bigram ``hits``.

    Returns each run's row index and the start positions of its first and last windows.
    """
    min_hits = length - 1 - 2 * edits
    last_hits = hits[min_hits - 1 :]
    first_hits = hits[: len(last_hits)]
    is_dense = last_hits - first_hits <= length + edits - 2
    first_hits = first_hits[is_dense]
    last_hits = last_hits[is_dense]
    first_hits = first_hits[words.rows[first_hits] == words.rows[last_hits]]
    rows = words.rows[first_hits]
    min_starts = np.maximum(first_hits - 2 * edits, words.offsets[rows])
    is_boundary = np.ones(len(first_hits) + 1, bool)
    is_boundary[1:-1] = min_starts[1:] > first_hits[:-1] + 1
    return np.array(
        [
            rows[is_boundary[:-1]],
            min_starts[is_boundary[:-1]],
            first_hits[is_boundary[1:]],
        ]
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).dropna(
        subset="doc_id"
    )


def _find_candidate_spans(
    docs: DataFrame, bigram_filter: Broadcast, search_params: dict[int, _SearchParams]
) -> DataFrame:
    """Return the document spans that pass the bigram prefilter.

    Each span begins at word ``offset`` of its document and has ``lead`` words of leading context,
    followed by ``windows`` consecutive window start positions.
    """

    def extract_spans(doc_ids: pa.Array, texts: pa.Array) -> ColumnArrays:
        words = _hash_words(texts)
        starts, hashes = _hash_bigrams(words)
        length_masks = _lookup_cells(bigram_filter, hashes)
        starts = starts[length_masks != 0]
        length_masks = length_masks[length_masks != 0]
        results = [np.zeros((5, 0), np.int64)]
        for length, params in search_params.items():
            hits = starts[(length_masks >> (length - 1)) & 1 == 1]
            runs = _find_window_runs(words, hits, length, params.edits)
            results.append(
                np.vstack([runs, np.tile([[length], [params.reach]], runs.shape[1])])
            )
        rows, first, last, length, padding = np.hstack(results)
        start = np.maximum(first - padding, words.offsets[rows])
        sizes = np.minimum(last + length + padding, words.offsets[rows + 1]) - start
        word_lists = RaggedArray(
            words.values[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
        ).to_lists()
        offsets = start - words.offsets[rows]
        return [
            doc_ids.take(rows),
            offsets,
            length,
            first - start,
            last - first + 1,
            word_lists,
        ]

    schema = (
        "doc_id long, offset long, length int, lead int, windows int, words array<long>"
    )
    digest_parts = [
        F.xxhash64(F.lit(seed), "length", "lead", "windows", "words")
        for seed in range(2)
    ]
    digest = F.concat_ws(" ", *digest_parts)
    return materialize(
        map_slices(_select_texts(docs), extract_spans, schema).withColumn(
            "digest", digest
        )
    )


def _compute_piece_keys(
    pieces: DataFrame, search_params: dict[int, _SearchParams]
) -> DataFrame:
    def compute_keys(
        items: pa.Array, piece_ids: pa.Array, word_lists: pa.Array
    ) -> ColumnArrays:
        words = RaggedArray.of_lists(word_lists)
        source_rows = []
        keys = []
        for length in np.unique(words.sizes).tolist():
            rows = np.flatnonzero(words.sizes == length)
            sequences = words.take(rows).values.view(np.uint64).reshape(-1, length)
            keys.append(
                compute_lsh_keys(sequences, search_params[length].walks).view(np.int64)
            )
            source_rows.append(rows.repeat(keys[-1].shape[1]))
        source_rows = np.concatenate(source_rows)
        return [
            items.take(source_rows),
            piece_ids.take(source_rows),
            np.concatenate(keys, axis=None),
        ]

    schema = "item long, piece long, key long"
    return materialize(
        map_slices(pieces.select("item", "piece", "words"), compute_keys, schema)
    )


def _select_rarest_phrases(ngrams: list[dict], wanted: int, total: int) -> list[int]:
    """Select ``wanted`` non-overlapping n-grams of a piece, minimizing expected matches elsewhere.

    An n-gram's expected match count is its count in other pieces plus the chance occurrences
    implied by its unigram frequencies.
    """
    unigram_freqs = {
        ngram["end"]: ngram["count"] / total for ngram in ngrams if ngram["size"] == 1
    }
    # dp[words consumed][n-grams selected] = (minimum expected matches, selected n-grams)
    dp = [[(0.0, []), *[(math.inf, [])] * wanted]]
    for end, size, anchor, count in map(dict.values, ngrams):
        if end == len(dp):
            dp.append(list(dp[-1]))
        cost = (
            count - 1 + total * math.prod(unigram_freqs[end - i] for i in range(size))
        )
        for num_selected, (prev_cost, anchors) in enumerate(dp[end - size][:-1], 1):
            dp[end][num_selected] = min(
                dp[end][num_selected], (prev_cost + cost, [*anchors, anchor])
            )
    return dp[-1][-1][1]


def _select_anchors(pieces: DataFrame, settings: MatchSettings) -> DataFrame:
    """Select the ``anchors`` of each piece. They do not overlap, so an edit breaks at most one."""
    total_words = pieces.agg(F.sum("length")).first()[0]

    def extract_ngrams(
        items: pa.Array, piece_ids: pa.Array, word_lists: pa.Array
    ) -> ColumnArrays:
        words = RaggedArray.of_lists(word_lists)
        results = []
        for size in _ANCHOR_WORDS:
            hashes = _hash_ngrams(words, size)
            hashes = hashes.where(words.sizes[hashes.rows] >= size)
            ends = hashes.places + size
            results.append([hashes.rows, ends, np.full_like(ends, size), hashes.values])
        rows, *columns = np.hstack(results)
        return [items.take(rows), piece_ids.take(rows), *columns]

    def select_rarest(
        items: pa.Array, piece_ids: pa.Array, ngram_lists: pa.Array
    ) -> ColumnArrays:
        anchors = [
            _select_rarest_phrases(
                piece_ngrams, settings.edits(piece_ngrams[-1]["end"]) + 1, total_words
            )
            for piece_ngrams in ngram_lists.to_pylist()
        ]
        return [items, piece_ids, anchors]

    schema = "item long, piece long, end int, size int, anchor long"
    ngrams = map_slices(pieces.select("item", "piece", "words"), extract_ngrams, schema)
    ngram_counts = join_lookup(ngrams, ngrams.groupBy("anchor").count(), ["anchor"])
    sorted_ngrams = F.sort_array(
        F.collect_list(F.struct("end", "size", "anchor", "count"))
    )
    ngrams_by_piece = ngram_counts.groupBy("item", "piece").agg(
        sorted_ngrams.alias("phrases")
    )
    return materialize(
        map_slices(
            ngrams_by_piece, select_rarest, "item long, piece long, anchors array<long>"
        )
    )


def _index(
    pieces: DataFrame, search_params: dict[int, _SearchParams], settings: MatchSettings
) -> tuple[DataFrame, Broadcast]:
    """Build an inverted index from ``key`` to ``item``, and a Bloom filter of hot keys and anchors."""

    def combine_with_anchors(
        items: pa.Array, keys: pa.Array, anchor_lists: pa.Array
    ) -> ColumnArrays:
        anchors = RaggedArray.of_lists(anchor_lists)
        return [
            items.take(anchors.rows),
            _combine_hashes(keys.to_numpy()[anchors.rows], anchors.values),
        ]

    keys, anchors = _compute_piece_keys(pieces, search_params), _select_anchors(
        pieces, settings
    )
    hot_keys = keys.groupBy("key").count().where(F.col("count") > _MAX_PIECES_PER_KEY)
    keys, is_hot = (
        join_lookup(keys, hot_keys, ["key"], "left"),
        F.col("count").isNotNull(),
    )
    anchored_keys = keys.where(is_hot).join(anchors, ["item", "piece"])
    anchored_keys = map_slices(
        anchored_keys.select("item", "key", "anchors"),
        combine_with_anchors,
        "item long, key long",
    )
    hot_keys_and_anchors = hot_keys.select("key").union(
        anchors.select(F.explode("anchors"))
    )
    index = materialize(keys.where(~is_hot).select("item", "key").union(anchored_keys))
    return index, _build_bloom_filter(hot_keys_and_anchors)


def _compute_window_keys(
    words: RaggedArray,
    counts: np.ndarray,
    length: int,
    num_walks: int,
    index_filter: Broadcast,
    anchor_filter: Broadcast,
) -> list[RaggedArray]:
    """Compute plain and anchored LSH keys for the first ``counts`` windows of each row.

    ``anchor_filter`` contains both the hot keys and the anchors to combine them with. Only keys
    that pass ``index_filter`` are returned.
    """
    starts = concat_ranges(words.offsets[:-1], counts)
    windows = sliding_window_view(
        np.pad(words.values, (0, length)).view(np.uint64), length
    )[starts]
    windows[
        np.arange(length) >= (words.offsets[1:].repeat(counts) - starts)[:, None]
    ] = 0
    key_matrix = compute_lsh_keys(windows, num_walks).view(np.int64)
    keys = RaggedArray(
        key_matrix.ravel(), sizes_to_offsets(counts) * key_matrix.shape[1]
    )
    hot_keys = _apply_bloom_filter(anchor_filter, keys)
    anchored_keys = [
        _hash_cross_product(
            hot_keys, _apply_bloom_filter(anchor_filter, _hash_ngrams(words, n))
        )
        for n in _ANCHOR_WORDS
    ]
    return [
        _apply_bloom_filter(index_filter, key_group)
        for key_group in (keys, *anchored_keys)
    ]


def _find_candidate_pairs(
    spans: DataFrame,
    pieces: DataFrame,
    search_params: dict[int, _SearchParams],
    settings: MatchSettings,
) -> DataFrame:
    """Return the distinct pairs of span ``digest`` and ``item`` that share an LSH key."""
    index, anchor_filter = _index(pieces, search_params, settings)
    index_filter = _build_bloom_filter(index.select("key"))

    def compute_keys(
        digests: pa.Array, lengths: pa.Array, counts: pa.Array, word_lists: pa.Array
    ) -> ColumnArrays:
        words = RaggedArray.of_lists(word_lists)
        lengths = lengths.to_numpy()
        counts = counts.to_numpy()
        source_rows, keys = [], []
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            num_walks = search_params[length].walks
            for key_group in _compute_window_keys(
                words.take(rows),
                counts[rows],
                length,
                num_walks,
                index_filter,
                anchor_filter,
            ):
                source_rows.append(rows[key_group.rows])
                keys.append(key_group.values)
        return [digests.take(np.concatenate(source_rows)), np.concatenate(keys)]

    # Each window produces hundreds of keys, so split long runs into chunks and use small batches.
    chunk_size = 4 * _MAX_PIECE_WORDS
    chunk_start = F.explode(
        F.sequence(F.lit(0), F.col("windows") - 1, F.lit(chunk_size))
    )
    num_windows = F.least(F.col("windows") - F.col("first"), F.lit(chunk_size))
    # Insertions can push an anchor beyond the last window.
    max_match_length = F.ceil(F.col("length") * (1 + settings.max_edit_share))
    words = F.slice(
        "words", F.col("lead") + F.col("first") + 1, num_windows + max_match_length - 1
    )
    chunks = spans.withColumn("first", chunk_start)
    chunks = chunks.select(
        "digest", "length", num_windows.alias("windows"), words.alias("words")
    )
    window_keys = map_slices(
        chunks, compute_keys, "digest string, key long", slice_bytes=2**16
    )
    return window_keys.join(index, "key").select("digest", "item").distinct()


def _verified(pairs: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the best match of each candidate ``pattern`` in its span, if within the edit threshold."""

    def verify(
        digests: pa.Array, item_ids: pa.Array, patterns: pa.Array, texts: pa.Array
    ) -> ColumnArrays:
        patterns = RaggedArray.of_lists(patterns)
        edits, starts, ends = find_best_matches(patterns, RaggedArray.of_lists(texts))
        is_match = edits <= [settings.edits(size) for size in patterns.sizes.tolist()]
        columns = [digests, item_ids, edits, starts, ends - starts]
        return [pa.array(column).filter(is_match) for column in columns]

    item_type = pairs.schema["item_id"].dataType.simpleString()
    schema = f"digest string, item_id {item_type}, edits int, start long, n_words int"
    pairs = pairs.select("digest", "item_id", "pattern", "words")
    return materialize(map_slices(pairs, verify, schema))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best match of each benchmark ``item_id`` in each ``doc_id`` that contains it.

    Each match has an edit distance (``edits``), a zero-based start position (``first_word``) and a
    length (``n_words``). Ties go to the earliest match. Words are case-insensitive runs of letters
    and digits, or single characters in scripts written without spaces.

    Null or empty texts and items never match. Rows with the same ID count as one, documents with a
    null ID are skipped, and other columns are not read. Items shorter than ``min_words`` are
    handled by ``find_short_items``. Each task needs memory on the order of a dozen times the size
    of its longest text.
    """
    items = _tokenize_benchmark(benchmark).where(F.size("words") >= settings.min_words)
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    pieces = _split_into_pieces(items)
    search_params = _build_search_params(pieces, settings)
    spans = _find_candidate_spans(docs, _build_bigram_filter(pieces), search_params)
    distinct_spans = materialize(
        spans.drop("doc_id", "offset").dropDuplicates(["digest"])
    )
    candidates = materialize(
        _find_candidate_pairs(distinct_spans, pieces, search_params, settings)
    )
    patterns = join_lookup(
        candidates, items.withColumnRenamed("words", "pattern"), ["item"]
    )
    # Partition by span digest to spread verification of a frequently leaked item across all tasks.
    verified = _verified(
        patterns.join(distinct_spans.hint("merge"), "digest"), settings
    )

    # Join matches back to every copy of a span, without the word arrays. Passages shared by many
    # documents skew the join key, but Spark splits those partitions.
    doc_matches = spans.select("digest", "doc_id", "offset").join(verified, "digest")
    first_word = (F.col("offset") + F.col("start")).alias("first_word")
    best_match = F.min(F.struct("edits", first_word, "n_words")).alias("best")
    matches = doc_matches.groupBy("doc_id", "item_id").agg(best_match)
    return matches.select("doc_id", "item_id", "best.*")


def find_short_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the first exact match in each ``doc_id`` of each item shorter than ``min_words``.

    ``is_whole`` is true if the text contains no other words; only those matches count as leaks.
    Items with identical words are deduplicated into one row with the smallest ``item_id`` and their
    count, ``n_items``. See ``find_leaks`` for ``first_word``, ``n_words`` and the handling of null,
    empty and duplicate rows.
    """

    def hash_items(word_lists: pa.Array) -> ColumnArrays:
        return [
            _hash_ngrams(RaggedArray.of_lists(word_lists), settings.min_words).values
        ]

    short_items = _tokenize_benchmark(benchmark).where(
        F.size("words").between(1, settings.min_words - 1)
    )
    phrases = materialize(
        with_computed_columns(short_items, F.col("words"), hash_items, "hash long")
        .groupBy("hash", F.size("words").alias("n_words"))
        .agg(F.min("item_id"), F.count_distinct(F.struct("item_id")))
        .toDF("hash", "n_words", "item_id", "n_items")
    )
    phrase_filter = _build_bloom_filter(phrases.select("hash"))

    def find_occurrences(doc_ids: pa.Array, texts: pa.Array) -> ColumnArrays:
        words, results = _hash_words(texts), []
        for length in range(1, settings.min_words):
            hashes = _hash_ngrams(words, length)
            hits = np.flatnonzero(_might_contain(phrase_filter, hashes.values))
            rows = hashes.rows[hits]
            results.append(
                [
                    rows,
                    hashes.values[hits],
                    hits - hashes.offsets[rows],
                    words.sizes[rows],
                ]
            )
        results = np.hstack(results)
        rows, *columns = results[
            :, np.unique(results[:2], return_index=True, axis=1)[1]
        ]
        return [doc_ids.take(rows), *columns]

    texts = _select_texts(docs).where(F.lit(not phrases.isEmpty()))
    occurrences = map_slices(
        texts, find_occurrences, "doc_id long, hash long, first_word long, size long"
    )
    return (
        join_lookup(occurrences, phrases, ["hash"])
        .groupBy("doc_id", "hash", "item_id", "n_items", "n_words")
        .agg(
            F.min("first_word").alias("first_word"),
            F.bool_or(F.col("size") == F.col("n_words")).alias("is_whole"),
        )
        .drop("hash")
    )


def build_leak_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one summary row for each ``doc_id`` that contains a benchmark item.

    Each row has a ``contaminated`` flag, the match counts ``n_items`` and ``n_short_items``, and
    the ``best_match``. The best match excludes short items and is the one with the fewest edits,
    with ties going to the earliest.
    """
    match = F.struct("edits", "first_word", "n_words", "item_id").alias("match")
    leaks = find_leaks(docs, benchmark, settings).select("doc_id", match)
    short_matches = find_short_items(docs, benchmark, settings).select(
        "doc_id", "n_items", "is_whole"
    )
    return (
        leaks.unionByName(short_matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.coalesce("is_whole", F.lit(True))).alias("contaminated"),
            F.count("match").alias("n_items"),
            F.coalesce(F.sum("n_items"), F.lit(0)).alias("n_short_items"),
            F.min("match").alias("best_match"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows with a null ``doc_id`` are kept."""
    contaminated_ids = (
        build_leak_report(docs, benchmark, settings)
        .where("contaminated")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return join_by_id(
        rows, materialize(contaminated_ids), "doc_id", "left_anti"
    ).select("row.*")
