"""Extract collocations from exact phrase (n-gram) counts over a corpus.

1. The first pass counts words. The most frequent ones get ids from a bounded, broadcast vocabulary,
   and the rest use their hash. If the vocabulary covers all frequent words, out-of-vocabulary
   words simply end a phrase.
2. The second pass counts bigrams in one HAT-trie per task. A full trie is spilled as sorted,
   varint-encoded runs, with each subtree assigned to a single *prefix partition*.
3. A phrase cannot be more frequent than any of its bigrams. The third pass therefore splits phrases
   at bigrams missing from a Bloom filter of the frequent ones. It counts only the longest phrase
   starting at each position, in the same way as before but partitioned by three-word prefix.
4. The runs of each partition are merged. A phrase's count is the sum over its subtree, so only
   frequent phrases are materialized as rows.
5. A skewed partition that is too large for one task, such as one with a very frequent prefix, is
   never merged whole. Its runs yield partial prefix counts and are repartitioned by one more word.
6. Frequent phrases are scored by joining them with their own subphrases.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    splitmix64,
    hash_multipliers,
    sizes_to_offsets,
    translate,
)
from shelfcast.llm.frames import (
    ColumnArrays,
    slice_batches,
    map_partitions,
    map_slices,
    sanitized_text,
)
from shelfcast.llm.hat_trie import HatTrie, lexical_argsort
from shelfcast.llm.links import apply_to_groups, freeing_shuffles
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize, create_scratch_folder, scratch_scope

_IN_WORD, _SPACE, _STOP = range(3)
_CLASSES = bytes(
    _STOP if code in b".,;:!?\n\v\f\r" else _SPACE if code in b" \t" else _IN_WORD
    for code in range(256)
)
_COUNTS = "ids array<long>, count long"
_SLICE_BYTES = 2**21
_INSERTED_KEYS = 2**17
# Target a partition size this many times below the limit, since subtrees vary in size.
_HEADROOM = 4
_RANKING_SALTS = 256
# This many bigrams per 64-bit cell gives the Bloom filter a false positive rate of about 1%.
_PAIRS_PER_CELL = 4

_WordEncoder = Callable[[pa.Array, pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps language hashes and texts to word ids and a phrase boundary flag for each word gap."""


@dataclass(frozen=True)
class PhraseSettings:
    """Phrase extraction settings. The last four bound memory use and do not affect results.

    Attributes:
        min_count: Minimum number of occurrences of a phrase in its language.
        max_words: Maximum phrase length in words.
        top: Number of phrases to return per language.
        absorbed_percent: A phrase is dropped if a longer frequent phrase containing it has at
            least this percentage of its count.
        listed_words: Maximum number of words in the broadcast vocabulary, at 8 bytes each.
        filter_cells: Maximum size of the broadcast Bloom filter of bigrams, in 8-byte cells.
        trie_slots: Capacity at which a task spills its trie.
        partition_entries: Maximum number of run entries that a task merges.
    """

    min_count: int = 100
    max_words: int = 5
    top: int = 2000
    absorbed_percent: int = 100
    listed_words: int = 1_000_000
    filter_cells: int = 2**22
    trie_slots: int = 2**21
    partition_entries: int = 1_500_000

    @property
    def run_schema(self) -> str:
        """Schema of a sorted run: varint-encoded word ids for each key position, and counts."""
        word_columns = ", ".join(
            f"word_{position} binary" for position in range(self.max_words)
        )
        return f"partition long, entries long, {word_columns}, counts binary"


def _tokenize(
    language_hashes: pa.Array, texts: pa.Array
) -> tuple[Spans, RaggedArray, np.ndarray]:
    """Return word spans, per-language word hashes, and a phrase boundary flag for each word gap."""
    text_bytes = RaggedArray.of_texts(pc.ascii_lower(texts))
    byte_classes = translate(text_bytes.values, _CLASSES)
    spans = Spans.of_runs(text_bytes, byte_classes == _IN_WORD)
    words = spans.hashes()
    hashes = splitmix64(
        words.values + language_hashes.to_numpy().view(np.uint64).repeat(words.sizes)
    )
    # Keep hashes positive, above the vocabulary ids, and safe to increment without overflow.
    hashes = (hashes >> np.uint64(1)).view(np.int64).clip(2**31, 2**63 - 2)
    is_boundary = words.breaks
    is_boundary[
        np.searchsorted(spans.starts, np.flatnonzero(byte_classes == _STOP))
    ] = True
    return spans, words.holding(hashes), is_boundary


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(
        languages: pa.Array, language_hashes: pa.Array, batch: pa.Array
    ) -> ColumnArrays:
        spans, words, _ = _tokenize(language_hashes, batch)
        encoded = pa.array(words.values).dictionary_encode()
        indices = encoded.indices.to_numpy()
        positions = np.zeros(len(encoded.dictionary), np.int64)
        positions[indices] = np.arange(len(indices))
        starts = spans.starts[positions]
        ends = spans.ends[positions]
        word_bytes = RaggedArray.of_ranges(
            spans.texts.values, starts, ends - starts
        ).to_binary()
        return [
            languages.take(words.rows[positions]),
            word_bytes,
            encoded.dictionary,
            np.bincount(indices),
        ]

    partial_counts = map_slices(
        texts, count_batch, "lang string, word string, hash long, count long", 2**22
    )
    return partial_counts.groupBy("lang", "word", "hash").agg(
        F.sum("count").alias("count")
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode runs of integers as varints: seven data bits and one continuation bit per byte."""
    byte_indices = range(max(1, math.ceil(int(values.max(initial=0)).bit_length() / 7)))
    starts = sizes_to_offsets(
        sum((values >> 7 * i > 0 for i in byte_indices[1:]), values * 0 + 1)
    )
    buffer = np.zeros(starts[-1], np.uint8)
    positions = starts[:-1]
    for _ in byte_indices:
        buffer[positions] = values & 0x7F | (values > 0x7F) << 7
        remaining = np.flatnonzero(values > 0x7F)
        values, positions = values[remaining] >> 7, positions[remaining] + 1
    return RaggedArray(buffer, starts[offsets]).to_binary()


def _decode_varints(runs: pa.Array) -> np.ndarray:
    buffer = RaggedArray.of_texts(runs).values
    positions = np.flatnonzero(buffer < 0x80)
    values = buffer[positions].astype(np.int64)
    rows = np.arange(len(positions))
    while len(remaining := np.flatnonzero(buffer[positions - 1] >= 0x80)):
        rows = rows[remaining]
        positions = positions[remaining] - 1
        values[rows] = values[rows] << 7 | buffer[positions] & 0x7F
    return values


def _hash_rows(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys.astype(np.uint64) @ hash_multipliers(keys.shape[1], seed=6))


def _partition_sorted_runs(
    keys: np.ndarray, counts: np.ndarray, depth: int, num_partitions: int
) -> ColumnArrays:
    """Hash-partition sorted keys by their first ``depth`` words, one sorted run per partition."""
    prefix_hashes = _hash_rows(keys[:, :depth])
    partition_ids = (prefix_hashes % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    run_partitions, run_sizes = RaggedArray(
        partition_ids[order], np.array([0, len(order)])
    ).run_lengths()
    columns = [*keys.take(order, axis=0).T, counts[order]]
    return [
        run_partitions.values,
        run_sizes,
        *(_encode_varints(column, sizes_to_offsets(run_sizes)) for column in columns),
    ]


def _merge_runs(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = _decode_varints(runs["counts"])
    keys = np.empty((runs.num_columns - 3, len(counts)), np.int64)
    for word_ids, column in zip(keys, runs.columns[2:]):
        word_ids[:] = _decode_varints(column)
    order = lexical_argsort(keys.T, kind="stable")
    for word_ids in keys:
        word_ids[:] = word_ids[order]
    return keys.T, counts[order]


def _count_frequent_phrases(
    runs: pa.RecordBatch, lengths: range, min_count: int
) -> ColumnArrays:
    """Merge runs and return the phrases of the given lengths that reach ``min_count``."""
    keys, counts = _merge_runs(runs)
    is_group_start = np.arange(len(keys)) == 0
    phrases = []
    totals = []
    for length, word_ids in enumerate(keys.T[: lengths[-1]], 1):
        is_group_start[1:] |= word_ids[1:] != word_ids[:-1]
        if length in lengths:
            group_starts = np.flatnonzero(is_group_start)
            sums = np.add.reduceat(counts, group_starts)
            is_frequent = (sums >= min_count) & (word_ids[group_starts] > 0)
            ids = keys[group_starts[is_frequent], :length]
            phrases.append(
                RaggedArray(ids.ravel(), np.arange(len(ids) + 1) * length).to_lists()
            )
            totals.append(sums[is_frequent])
    return [pa.concat_arrays(phrases), np.concatenate(totals)]


def _build_word_encoder(
    spark: SparkSession, listed: pa.Array, is_complete: bool
) -> _WordEncoder:
    """Build an encoder that maps words to their 1-based index in the ``listed`` vocabulary.

    If ``is_complete``, all other words are infrequent and get id 0. Otherwise they use their hash.
    """
    broadcast_vocab = spark.sparkContext.broadcast(listed)

    def encode_words(
        language_hashes: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        _, words, is_boundary = _tokenize(language_hashes, texts)
        ids = (
            pc.index_in(words.values, broadcast_vocab.value).fill_null(-1).to_numpy()
            + 1
        )
        return ids if is_complete else np.where(ids > 0, ids, words.values), is_boundary

    return encode_words


def _bloom_filter_positions(
    bigrams: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's Bloom filter cell index and the mask of its three bits in that cell."""
    hashes = _hash_rows(bigrams).view(np.int64)
    bits = [1 << (hashes >> shift & 63) for shift in (46, 52, 58)]
    return hashes % num_cells, reduce(np.bitwise_or, bits)


def _split_at_rare_pairs(
    encoder: _WordEncoder, frequent_bigrams: DataFrame, num_cells: int
) -> _WordEncoder:
    """Wrap an encoder to also split phrases at bigrams that a Bloom filter shows are infrequent."""

    def hash_bigrams(id_lists: pa.Array) -> ColumnArrays:
        return _bloom_filter_positions(
            RaggedArray.of_lists(id_lists).values.reshape(-1, 2), num_cells
        )

    positions = map_slices(
        frequent_bigrams.select("ids"), hash_bigrams, "cell int, bits long"
    )
    occupied_cells = (
        positions.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[occupied_cells["cell"].to_numpy()] = occupied_cells["bits"].to_numpy()
    broadcast_filter = frequent_bigrams.sparkSession.sparkContext.broadcast(
        bloom_filter
    )

    def encode_and_split(
        language_hashes: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, is_boundary = encoder(language_hashes, texts)
        cells, masks = _bloom_filter_positions(
            np.column_stack([ids[:-1], ids[1:]]), num_cells
        )
        is_boundary[1:-1] |= broadcast_filter.value[cells] & masks != masks
        return ids, is_boundary

    return encode_and_split


def _extract_longest_phrases(
    ids: np.ndarray, is_boundary: np.ndarray, min_words: int, most: int
) -> np.ndarray:
    """Return the longest phrase at each position, zero-padded to ``most`` words.

    Phrases stop at a boundary or an id of 0, and those shorter than ``min_words`` are dropped.
    """
    keys = np.zeros((most, len(ids)), ids.dtype)
    keys[0], continuation_ids = ids, ids * ~is_boundary[:-1]
    for offset in range(1, most):
        keys[offset, :-offset] = continuation_ids[offset:] * (
            keys[offset - 1, :-offset] > 0
        )
    return np.ascontiguousarray(keys.compress(keys[min_words - 1] > 0, axis=1).T)


def _spill_sorted_runs(
    texts: DataFrame,
    encoder: _WordEncoder,
    depth: int,
    num_partitions: int,
    settings: PhraseSettings,
) -> DataFrame:
    """Count phrases of at least ``depth`` words in tries, and spill runs partitioned by prefix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        trie = None
        for columns in slice_batches(batches, _SLICE_BYTES):
            keys = _extract_longest_phrases(
                *encoder(*columns), depth, settings.max_words
            )
            for start in range(0, len(keys), _INSERTED_KEYS):
                trie = trie or HatTrie(settings.max_words, keys.dtype)
                trie.add(keys[start : start + _INSERTED_KEYS])
                if trie.capacity >= settings.trie_slots:
                    items, trie = trie.items(), None
                    yield _partition_sorted_runs(*items, depth, num_partitions)
        if trie:
            yield _partition_sorted_runs(*trie.items(), depth, num_partitions)

    return map_partitions(texts.drop("lang"), count_partition, settings.run_schema)


def _estimate_partition_count(num_entries: int, settings: PhraseSettings) -> int:
    return _HEADROOM * num_entries // settings.partition_entries + 1


def _frequent_phrases(
    runs: DataFrame, depth: int, settings: PhraseSettings
) -> DataFrame:
    """Find frequent phrases of at least ``depth`` words in runs partitioned by that prefix length."""
    runs, lengths = materialize(runs), range(depth, settings.max_words + 1)
    merge_and_count = partial(
        _count_frequent_phrases, lengths=lengths, min_count=settings.min_count
    )
    partition_sizes = runs.groupBy("partition").agg(F.sum("entries").alias("size"))
    skewed_partitions = materialize(
        partition_sizes.where(F.col("size") > settings.partition_entries)
    )
    if not (skewed_entries := skewed_partitions.agg(F.sum("size")).first()[0]):
        return apply_to_groups(runs, ["partition"], merge_and_count, _COUNTS)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        return (_count_frequent_phrases(batch, lengths[:1], 1) for batch in batches)

    def repartition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for keys, counts in map(_merge_runs, batches):
            has_next_word = keys[:, depth] > 0
            yield _partition_sorted_runs(
                keys[has_next_word],
                counts[has_next_word],
                depth + 1,
                _estimate_partition_count(skewed_entries, settings),
            )

    regular_runs, skewed_runs = (
        join_lookup(runs, skewed_partitions, ["partition"], how)
        for how in ("anti", "semi")
    )
    prefix_groups = map_partitions(skewed_runs, count_prefixes, _COUNTS).groupBy("ids")
    results = [
        apply_to_groups(regular_runs, ["partition"], merge_and_count, _COUNTS),
        prefix_groups.agg(F.sum("count").alias("count")).where(
            F.col("count") >= settings.min_count
        ),
    ]
    if depth < settings.max_words:
        repartitioned_runs = map_partitions(
            skewed_runs, repartition_runs, settings.run_schema
        )
        results.append(_frequent_phrases(repartitioned_runs, depth + 1, settings))
    return reduce(DataFrame.union, results)


def _run_counting_pass(
    texts: DataFrame,
    encoder: _WordEncoder,
    depth: int,
    estimated_entries: int,
    settings: PhraseSettings,
) -> DataFrame:
    """Count phrases of at least ``depth`` words, starting at about ``estimated_entries`` positions.

    Frequent phrases are written to scratch storage, and intermediate runs are deleted immediately.
    """
    runs = _spill_sorted_runs(
        texts,
        encoder,
        depth,
        _estimate_partition_count(estimated_entries, settings),
        settings,
    )
    path = f"{create_scratch_folder(texts.sparkSession, 'phrases')}/rows"
    with scratch_scope():
        _frequent_phrases(runs, depth, settings).write.parquet(path)
    return texts.sparkSession.read.schema(_COUNTS).parquet(path)


def _find_frequent_phrases(
    texts: DataFrame, encoder: _WordEncoder, words: int, settings: PhraseSettings
) -> DataFrame:
    """Find frequent bigrams and longer phrases, given ``words`` occurrences of frequent words."""
    bigrams = _run_counting_pass(
        texts, encoder, 2, words, replace(settings, max_words=2)
    )
    num_distinct, num_occurrences = bigrams.agg(F.count("*"), F.sum("count")).first()
    if not num_distinct or settings.max_words == 2:
        return bigrams
    num_cells = math.ceil(num_distinct / _PAIRS_PER_CELL)
    # A saturated Bloom filter also passes infrequent bigrams, so fall back to the word count.
    estimated_entries = num_occurrences if num_cells <= settings.filter_cells else words
    filtered_encoder = _split_at_rare_pairs(
        encoder, bigrams, min(num_cells, settings.filter_cells)
    )
    return bigrams.union(
        _run_counting_pass(texts, filtered_encoder, 3, estimated_entries, settings)
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``percent``% of their count.

    Checking one-word extensions is enough: if any longer phrase qualifies, so does one of those.
    """
    ids, length = F.col("ids"), F.size("ids")
    subphrase = F.explode(
        F.array(F.slice(ids, 1, length - 1), F.slice(ids, 2, length))
    ).alias("ids")
    extension_counts = phrases.where(length > 2).select(subphrase, "count")
    extension_counts = extension_counts.groupBy("ids").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = 100 * F.col("longer") >= percent * F.col("count")
    return (
        phrases.join(extension_counts, "ids", "left")
        .where(~is_subsumed.eqNullSafe(True))
        .drop("longer")
    )


def _score_phrases(
    phrases: DataFrame, words: DataFrame, settings: PhraseSettings
) -> DataFrame:
    """Score each phrase at its weakest split by looking up its words, prefixes and suffixes."""
    ids = F.col("ids")
    length = F.size("ids")
    parts = F.col("parts")
    splits = F.sequence(F.lit(1), length - 1)
    lookup_keys = F.concat(
        F.transform(ids, lambda word_id: F.array(word_id)),
        F.transform(splits, lambda split: F.slice(ids, 1, split)),
        F.transform(splits, lambda split: F.slice(ids, split + 1, length)),
    )
    ngram_stats = words.unionByName(phrases, allowMissingColumns=True)
    ngram_stats = ngram_stats.select(
        ids.alias("part"), F.struct(*ngram_stats.drop("ids").columns).alias("facts")
    )
    candidates = _drop_subsumed_phrases(phrases, settings.absorbed_percent)
    candidates = materialize(candidates).select(
        "*", F.posexplode(lookup_keys).alias("place", "part")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "facts")))[
        "facts"
    ].alias("parts")

    def multiply_as_decimal(a: Column, b: Column) -> Column:
        return a.cast("decimal(17)") * b.cast("decimal(17)")

    def score_split(split: Column) -> Column:
        left_count = parts[length + split - 1]["count"]
        right_count = parts[2 * length + split - 2]["count"]
        numerator = multiply_as_decimal(F.col("count"), parts[0]["n_words"]) * 1000
        score = F.call_function(
            "div", numerator, multiply_as_decimal(left_count, right_count)
        ).alias("score")
        return F.struct(
            score,
            split.alias("cut"),
            left_count.alias("left"),
            right_count.alias("right"),
        )

    weakest_split = F.col("weakest")
    return (
        join_lookup(candidates, ngram_stats, ["part"])
        .groupBy("ids", "count")
        .agg(sorted_parts)
        .withColumn("weakest", F.array_min(F.transform(splits, score_split)))
        .select(
            parts[0]["lang"].alias("lang"),
            F.array_join(F.slice(parts, 1, length)["word"], " ").alias("phrase"),
            "count",
            weakest_split["left"].alias("left_count"),
            weakest_split["right"].alias("right_count"),
            parts[0]["n_words"].alias("n_words"),
            weakest_split["score"].alias("score"),
        )
    )


def _select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` phrases per language, salting first so no task sorts a whole language."""
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_SALTS))
    for partition_cols in (["lang", salt], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top
        )
    return scored.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang", "rank").columns
    )


def find_collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return the top-scoring frequent phrases per ``lang``, using the full ``text`` of all rows.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never cross a line
    break or any of ``.,;:!?``. A phrase's ``count`` includes overlapping occurrences. Its ``score``
    is the lift (observed over expected frequency) at its weakest split, in thousandths and rounded
    down: 1000 * count * ``n_words`` / (``left_count`` * ``right_count``). If splits tie, the first
    is used. ``rank`` orders by score and count, both descending, then by the bytes of ``phrase``.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated, and
    other columns are ignored. Words are identified by 63-bit hashes. A task needs memory of a few
    dozen times the size of its longest text.
    """
    if settings.max_words < 2 or settings.min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(
        lang.alias("lang"), F.xxhash64(lang).alias("language"), sanitized_text()
    )
    with freeing_shuffles(spark):
        word_counts = materialize(_count_words(texts))
        frequent_words = word_counts.where(F.col("count") >= settings.min_count)
        num_distinct, num_occurrences = frequent_words.agg(
            F.count("*"), F.sum("count")
        ).first()
        is_complete = num_distinct <= settings.listed_words
        # This bounds the vocabulary: fewer than n words can each exceed 1/n of all occurrences.
        count_threshold = (
            0 if is_complete else num_occurrences // max(settings.listed_words, 1)
        )
        top_words = (
            frequent_words.where(F.col("count") > count_threshold)
            .select("hash", "count")
            .toArrow()
        )
        vocab_hashes = top_words.sort_by(
            [("count", "descending"), ("hash", "ascending")]
        )["hash"]
        encoder = _build_word_encoder(spark, vocab_hashes.combine_chunks(), is_complete)
        phrases = _find_frequent_phrases(texts, encoder, num_occurrences or 0, settings)

    vocab_ids = pa.table(
        {"hash": vocab_hashes, "number": np.arange(1, len(vocab_hashes) + 1)}
    )
    words_with_ids = frequent_words.join(
        F.broadcast(spark.createDataFrame(vocab_ids)), "hash", "left"
    )
    lang_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    frequent_words = join_lookup(words_with_ids, lang_totals, ["lang"]).select(
        F.array(F.coalesce("number", "hash")).alias("ids"),
        "count",
        "lang",
        "word",
        "n_words",
    )
    return _select_top_phrases(
        _score_phrases(phrases, frequent_words, settings), settings.top
    )
