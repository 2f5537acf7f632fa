"""Toxicity scoring with a learned lexicon and fuzzy matching for misspelled terms.

The lexicon contains the words and stems that are strongly overrepresented in documents labelled
toxic. A word within a small edit distance of a term is a *hit*. Hits are weighted by how well they
separate the labels, so a fuzzy match that is an ordinary word gets zero weight. The weight is then
scaled by context: down if the insult is quoted or reported, up if it addresses the reader. A text
is scored by its highest-scoring passage, so length neither dilutes abuse nor accumulates false
positives.

Scripts without spaces are tokenized into overlapping character n-grams, one starting at each
character. Their terms are all stems, so they match anywhere within a clause, and only the best of
any overlapping hits is counted.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    RaggedArray,
    Spans,
    classify_characters,
    decode_code_points,
    fold_case,
    is_unspaced,
    is_word_character,
    hash_multipliers,
    sizes_to_offsets,
    shingles,
    translate,
)
from shelfcast.llm.frames import (
    ColumnArrays,
    sample_labelled_docs,
    map_slices,
    sanitized_text,
    with_computed_columns,
)
from shelfcast.llm.lexicon import MAX_EDITS, STEM_WILDCARD, Lexicon
from shelfcast.llm.trees import sigmoid
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_OTHER, _IN_WORD, _UNSPACED, _STAND_IN, _QUOTE = range(5)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

_STEM_LENGTHS = (4, 5, 6, 7)
_UNSPACED_STEM_LENGTHS = (2, 3, 4, 5, 6, 7)
# A term must have enough normalized lift over the base rate and be statistically significant.
_MIN_LIFT, _MIN_LOG_LIKELIHOOD_RATIO = 0.55, 7.0
# Prior for fuzzy matches: each edit multiplies a term's weight by this factor.
_EDIT_DISCOUNT = 0.85
_PRIOR_DOCUMENTS = 1.0
_DEDUP_MINHASH_COUNT = 3
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ContextSettings:
    """Window sizes and multipliers for scaling a hit by its context.

    A hit is quoted if quotation marks open and close within ``quote_window`` words of it. Otherwise
    it is reported or addressed, in that order of precedence, if a matching cue is within
    ``cue_window`` words. Hit scores are summed over a sliding window of ``passage_words`` words.
    """

    passage_words: int = 400
    quote_window: int = 16
    cue_window: int = 4
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 2.0
    # Reported-speech cues and second-person pronouns in English, German, French and Spanish.
    report_cues: tuple[str, ...] = tuple(
        "said wrote called quoted word term slur insult sagte schrieb nannte wort beleidigung "
        "écrit traité mot insulte dijo escribió llamó palabra insulto".split()
    )
    address_cues: tuple[str, ...] = tuple(
        "you your yourself dich dein euch toi vous tú usted eres".split()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon with its hit weights and calibration parameters.

    Attributes:
        lexicon: The toxic terms.
        weights: Weight of a hit, from 0 to 1, indexed by term and edit distance.
        chances: Per-word false positive rate on clean text, indexed like ``weights``.
        context: Settings for scaling a hit by its context.
        intercept: Log odds of a text with no evidence.
        slope: Coefficient of ``log1p(evidence)`` in the log odds.
        is_complete: False if the lexicon was truncated to ``max_terms``.
    """

    lexicon: Lexicon
    weights: np.ndarray
    chances: np.ndarray
    context: ContextSettings
    intercept: float = 0.0
    slope: float = 0.0
    is_complete: bool = True


@cache
def _classify_character(character: str) -> int:
    if is_word_character(character):
        return _UNSPACED if is_unspaced(character) else _IN_WORD
    if character in "@$!*":
        return _STAND_IN
    return _QUOTE if character in "\"'‘’‚“”„«»‹›「」" else _OTHER


def _extend_single_letters(
    spans: Spans, unspaced_mask: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode spans, extending each unspaced letter to fit the longest stem plus a typo."""
    is_unspaced_span = unspaced_mask[spans.starts]
    continues_run = (
        is_unspaced_span[:-1]
        & is_unspaced_span[1:]
        & (spans.ends[:-1] == spans.starts[1:])
    )
    positions = np.arange(len(is_unspaced_span))
    run_ends = np.flatnonzero(np.append(~continues_run, True))
    ngram_ends = np.minimum(
        run_ends[np.searchsorted(run_ends, positions)],
        positions + max(_UNSPACED_STEM_LENGTHS),
    )
    words = RaggedArray.of_ranges(
        spans.texts.values, spans.starts, spans.ends[ngram_ends] - spans.starts
    )
    encoded = words.to_binary().dictionary_encode()
    return encoded.dictionary, spans.by_text(encoded.indices.to_numpy())


class _TokenizedBatch:
    """A batch of texts tokenized into case-folded words, with quotation mark positions."""

    def __init__(self, texts: pa.Array):
        # Pad each text with spaces so that neighbouring-byte lookups stay in bounds.
        text_bytes = RaggedArray.of_texts(
            pc.binary_join_element_wise("", fold_case(texts), "", " ")
        )
        char_classes = classify_characters(text_bytes, _classify_character)
        in_word = char_classes == _IN_WORD
        in_word[1:-1] |= (char_classes[1:-1] == _STAND_IN) & in_word[:-2] & in_word[2:]
        normalized = text_bytes.holding(translate(text_bytes.values, _LEETSPEAK_TABLE))
        if (unspaced_mask := char_classes == _UNSPACED).any():
            in_word = in_word | unspaced_mask
            breaks = text_bytes.breaks
            breaks[1:-1] |= (unspaced_mask[1:] | unspaced_mask[:-1]) & (
                text_bytes.values[1:] & 0xC0 != 0x80
            )
            self.spans = Spans.of_runs(normalized, in_word, breaks)
            self.distinct, self.indexes = _extend_single_letters(
                self.spans, unspaced_mask
            )
        else:
            self.spans = Spans.of_runs(normalized, in_word)
            self.distinct, self.indexes = self.spans.dictionary()
        self.are_unspaced = np.zeros(len(self.distinct), bool)
        self.are_unspaced[self.indexes.values[unspaced_mask[self.spans.starts]]] = True

        quote_offsets = np.flatnonzero(
            (char_classes == _QUOTE) & (text_bytes.values & 0xC0 != 0x80)
        )
        quote_widths = (
            1
            + (text_bytes.values[quote_offsets] >= 0xC0)
            + (text_bytes.values[quote_offsets] >= 0xE0)
        )
        follows_word = in_word[quote_offsets - 1]
        precedes_word = in_word[quote_offsets + quote_widths]
        is_apostrophe = follows_word & precedes_word
        self._marks = quote_offsets[~is_apostrophe]
        self._opens = precedes_word[~is_apostrophe]

    def matches(self, lexicon: Lexicon) -> np.ndarray:
        """Return the distinct-word index, term index and edit distance of each lexicon match."""
        word_bytes = RaggedArray.of_texts(self.distinct)
        lead_bytes = word_bytes.where(word_bytes.values & 0xC0 != 0x80)
        return lexicon.match(lead_bytes.holding(decode_code_points(word_bytes.values)))

    def are_quoted(self, hits: np.ndarray, window: int) -> np.ndarray:
        """Return whether each hit is in a quotation that opens and closes within ``window`` words."""
        next_quote = np.searchsorted(self._marks, self.spans.starts[hits])
        quote_rows = np.append(
            np.searchsorted(self.spans.texts.offsets, self._marks, "right") - 1, -1
        )
        quote_positions = np.append(np.searchsorted(self.spans.starts, self._marks), 0)
        in_window = [
            (quote_rows[quote] == self.indexes.rows[hits])
            & (np.abs(quote_positions[quote] - hits) <= window)
            for quote in (next_quote - 1, next_quote)
        ]
        return (
            in_window[0] & in_window[1] & np.append(self._opens, False)[next_quote - 1]
        )

    def are_near(
        self, hits: np.ndarray, cues: tuple[str, ...], window: int
    ) -> np.ndarray:
        """Return whether each hit has a cue within ``window`` words in the same text."""
        is_cue = pc.is_in(self.distinct, pa.array(cues, self.distinct.type))
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[self.indexes.values]
        )
        rows = self.indexes.rows[hits]
        offsets = self.indexes.offsets
        start = np.searchsorted(cue_positions, np.maximum(hits - window, offsets[rows]))
        return start < np.searchsorted(
            cue_positions, np.minimum(hits + window + 1, offsets[rows + 1])
        )


def _suppress_overlapping_hits(
    hits: np.ndarray, ends: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Drop hits that overlap a higher-priority hit, breaking ties in favour of the earlier one."""
    is_suppressed = np.zeros(len(hits), bool)
    for lag in range(1, max(_UNSPACED_STEM_LENGTHS)):
        overlaps = hits[lag:] < ends[:-lag]
        is_later_better = priorities[lag:] > priorities[:-lag]
        is_suppressed[:-lag] |= overlaps & is_later_better
        is_suppressed[lag:] |= overlaps & ~is_later_better
    return hits[~is_suppressed]


def _max_passage_scores(
    scores: np.ndarray,
    hits: np.ndarray,
    word_ids: np.ndarray,
    words: RaggedArray,
    window: int,
) -> np.ndarray:
    """Return each text's maximum sum of hit scores over a sliding window of ``window`` words.

    Within a window, a word's second occurrence gets half weight and later occurrences get none.
    """
    rows = words.rows[hits]
    window_starts = np.maximum(hits - window + 1, words.offsets[rows])
    word_order = np.argsort(word_ids, kind="stable")
    repeat_weights = np.ones(len(hits))
    for lag in (1, 2):
        earlier = word_order[:-lag]
        later = word_order[lag:]
        repeat_weights[later] -= 0.5 * (
            (word_ids[earlier] == word_ids[later])
            & (hits[earlier] >= window_starts[later])
        )
    # Use integer prefix sums so that rounding error does not depend on earlier texts in the batch.
    prefix_sums = sizes_to_offsets(
        np.round(1000 * scores * repeat_weights).astype(np.int64)
    )
    max_scores = np.zeros(len(words))
    np.maximum.at(
        max_scores,
        rows,
        (prefix_sums[1:] - prefix_sums[np.searchsorted(hits, window_starts)]) / 1000,
    )
    return max_scores


def _compute_evidence(texts: pa.Array, model: ToxicityModel) -> list[np.ndarray]:
    """Return each text's evidence score, hit count, and count of quoted or reported hits."""
    batch = _TokenizedBatch(texts)
    context = model.context
    word_ids, term_ids, edits = batch.matches(model.lexicon)
    weight_order = np.lexsort(
        [model.chances[term_ids, edits], -model.weights[term_ids, edits]]
    )
    best_matches = weight_order[np.unique(word_ids[weight_order], return_index=True)[1]]
    best_matches = best_matches[
        model.weights[term_ids[best_matches], edits[best_matches]] > 0
    ]
    match_ids = np.full(len(batch.distinct), -1)
    match_ids[word_ids[best_matches]] = best_matches
    match_ids = match_ids[batch.indexes.values]
    weights = model.weights[term_ids, edits]
    false_positive_rates = model.chances[term_ids, edits]
    spans = model.lexicon.spans[term_ids]

    hits = np.flatnonzero(match_ids >= 0)
    text_ends = batch.indexes.offsets[batch.indexes.rows[hits] + 1]
    ends = np.minimum(hits + spans[match_ids[hits]], text_ends)
    hits = _suppress_overlapping_hits(hits, ends, (weights - edits)[match_ids[hits]])
    rows = batch.indexes.rows[hits]
    hit_matches = match_ids[hits]
    context_masks = [
        batch.are_quoted(hits, context.quote_window),
        batch.are_near(hits, context.report_cues, context.cue_window),
        batch.are_near(hits, context.address_cues, context.cue_window),
    ]
    multipliers = np.select(
        context_masks, [context.quoted, context.reported, context.addressed], 1.0
    )
    # Discount by passage length, since longer passages are more likely to contain a false positive.
    lengths = np.minimum(batch.indexes.sizes[rows], context.passage_words)
    scores = (
        weights[hit_matches]
        * multipliers
        * np.exp(-false_positive_rates[hit_matches] * lengths)
    )
    # In unspaced scripts, identify repeats by term: trailing characters do not make a new word.
    word_ids = np.where(spans > 1, ~term_ids, word_ids)[hit_matches]
    return [
        _max_passage_scores(
            scores, hits, word_ids, batch.indexes, context.passage_words
        ),
        np.bincount(rows, minlength=len(texts)),
        np.bincount(rows[context_masks[0] | context_masks[1]], minlength=len(texts)),
    ]


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash value so that near-duplicates are not overweighted."""
    minhash_cols = [f"key_{i}" for i in range(_DEDUP_MINHASH_COUNT)]

    def compute_minhashes(
        doc_ids: pa.Array, labels: pa.Array, digests: pa.Array, texts: pa.Array
    ) -> ColumnArrays:
        text_bytes = RaggedArray.of_texts(texts)
        trigrams = shingles(
            Spans.of_runs(text_bytes, text_bytes.values > 0x20).hashes(), 3
        )
        permuted = [
            trigrams.holding(trigrams.values * multiplier)
            for multiplier in hash_multipliers(_DEDUP_MINHASH_COUNT, 4)
        ]
        return [
            doc_ids,
            labels,
            digests,
            *(x.reduce(np.minimum).view(np.int64) for x in permuted),
        ]

    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "label", "digest", *minhash_cols]
    )
    deduped_df = map_slices(
        sample_df.select("doc_id", "label", F.xxhash64("text"), "text"),
        compute_minhashes,
        schema,
    )
    for name in minhash_cols:
        first_row = F.min_by(F.struct("*"), F.struct("digest", "doc_id")).alias("first")
        deduped_df = deduped_df.groupBy("label", name).agg(first_row).select("first.*")
    return sample_df.join(
        F.broadcast(materialize(deduped_df.select("doc_id"))), "doc_id", "left_semi"
    )


def _lift(
    toxic_count: Column | np.ndarray, doc_count: Column | np.ndarray, base_rate: float
):
    """Return the normalized lift: 0 at the base rate and 1 if every document is toxic."""
    return (toxic_count / doc_count - base_rate) / (1 - base_rate)


def _learn_terms(
    sample_df: DataFrame, base_rate: float, max_terms: int
) -> tuple[list[str], bool]:
    """Return the significantly toxic words and stems, and whether all fit within ``max_terms``."""

    def extract_distinct_words(labels: pa.Array, texts: pa.Array) -> ColumnArrays:
        batch = _TokenizedBatch(texts)
        doc_words, _ = batch.indexes.sorted().run_lengths()
        by_script = [
            doc_words.where(batch.are_unspaced[doc_words.values] == unspaced)
            for unspaced in (False, True)
        ]
        return [
            labels,
            *(x.holding(batch.distinct.take(x.values)).to_lists() for x in by_script),
        ]

    def extract_stems(words_col: str, length: int) -> Column:
        eligible_words = F.filter(words_col, lambda word: F.length(word) >= length)
        stems = F.transform(
            eligible_words,
            lambda x: F.concat(x.substr(1, length), F.lit(STEM_WILDCARD)),
        )
        return F.array_distinct(stems)

    schema = "label int, words array<string>, unspaced array<string>"
    words_df = map_slices(
        sample_df.select("label", "text"), extract_distinct_words, schema
    )
    terms = F.concat(
        "words",
        *[extract_stems("words", length) for length in _STEM_LENGTHS],
        *[extract_stems("unspaced", length) for length in _UNSPACED_STEM_LENGTHS],
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("documents")
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / doc_count / rate), F.lit(0))
        for count, rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    # Correct for multiple comparisons: each word has several stems that could pass by chance.
    stem_penalty = F.when(
        F.col("term").endswith(STEM_WILDCARD), math.log(len(_STEM_LENGTHS))
    ).otherwise(0)
    top_terms = (
        words_df.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))
        .where(_lift(toxic_count, doc_count, base_rate) >= _MIN_LIFT)
        .where(log_likelihood_ratio - stem_penalty >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", "toxic")
        .take(max_terms + 1)
    )
    return (
        _prune_redundant_stems(dict(top_terms[:max_terms])),
        len(top_terms) <= max_terms,
    )


def _prune_redundant_stems(toxic_doc_counts: dict[str, int]) -> list[str]:
    """Drop stems with barely more coverage than a longer term, as they only add false positives."""
    redundant = set()
    for term, count in toxic_doc_counts.items():
        bare_term = term.removesuffix(STEM_WILDCARD)
        starts = range(len(bare_term)) if is_unspaced(term[0]) else [0]
        substrings = {
            bare_term[start : start + length]
            for start in starts
            for length in _UNSPACED_STEM_LENGTHS
        }
        stems = {stem + STEM_WILDCARD for stem in substrings} - {term}
        redundant |= {
            stem for stem in stems if toxic_doc_counts.get(stem, 0) <= 1.1 * count
        }
    return sorted(toxic_doc_counts.keys() - redundant)


def _count_documents_with_hits(sample_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Count the documents with a hit, indexed by label, term and edit distance."""

    def find_distinct_hits(labels: pa.Array, texts: pa.Array) -> ColumnArrays:
        batch = _TokenizedBatch(texts)
        word_ids, term_ids, edits = batch.matches(lexicon)
        order = np.argsort(word_ids)
        offsets = np.searchsorted(word_ids[order], np.arange(len(batch.distinct) + 1))
        hit_keys = RaggedArray(
            (term_ids * (MAX_EDITS + 1) + edits)[order], offsets
        ).take(batch.indexes.values)
        doc_keys, _ = (
            RaggedArray(hit_keys.values, hit_keys.offsets[batch.indexes.offsets])
            .sorted()
            .run_lengths()
        )
        return [labels.take(doc_keys.rows), doc_keys.values]

    hits_df = map_slices(
        sample_df.select("label", "text"), find_distinct_hits, "label int, kind long"
    )
    label, hit_key, count = (
        x.to_numpy() for x in hits_df.groupBy(*hits_df.columns).count().toArrow()
    )
    doc_counts = np.zeros((2, len(lexicon.terms), MAX_EDITS + 1))
    doc_counts[(label, *np.divmod(hit_key, MAX_EDITS + 1))] = count
    return doc_counts


def _calibrate_model(model: ToxicityModel, sample_df: DataFrame) -> ToxicityModel:
    """Fit the intercept and slope by logistic regression (Newton's method) on binned evidence."""
    evidence_df = with_computed_columns(
        sample_df,
        sanitized_text(),
        lambda texts: _compute_evidence(texts, model)[:1],
        "evidence double",
    )
    counts = evidence_df.groupBy(
        "label", F.round(F.log1p("evidence"), 2).alias("level")
    ).count()
    table = counts.toArrow().sort_by([("label", "ascending"), ("level", "ascending")])
    labels, levels, counts = (column.to_numpy() for column in table)
    features = np.array([np.ones(len(levels)), levels])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(coefficients @ features)
        gradient = (
            features @ (counts * (predicted - labels)) + _RIDGE_PENALTY * coefficients
        )
        hessian = (
            features * counts * predicted * (1 - predicted)
        ) @ features.T + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 20_000,
    max_terms: int = 5_000,
    context: ContextSettings = ContextSettings(),
) -> ToxicityModel:
    """Learn a lexicon of at most ``max_terms`` from at most ``max_training_rows`` labelled texts.

    Near-duplicates are counted once. Null labels and labels without a matching document are
    ignored. Without training data, every score is 0.5. Terms may have any length. If there are too
    many, the least significant are dropped, the model is marked incomplete, and a warning is logged.
    """
    sample_df = _deduplicate_sample(
        materialize(sample_labelled_docs(docs, labels, label_col, max_training_rows))
    )
    # Long texts contain more terms, so the base rate is computed over words rather than documents.
    word_counts_df = with_computed_columns(
        sample_df,
        sanitized_text(),
        lambda x: [_TokenizedBatch(x).indexes.sizes],
        "words long",
    )
    words_per_label = {0: 1, 1: 1} | dict(
        word_counts_df.groupBy("label").agg(F.sum("words") + 1).collect()
    )
    base_rate = words_per_label[1] / (words_per_label[0] + words_per_label[1])
    terms, is_complete = _learn_terms(sample_df, base_rate, max_terms)
    if not is_complete:
        log.warning(
            "The labels show more than %d toxic terms; raise max_terms", max_terms
        )
    lexicon = Lexicon(terms)

    clean_counts, toxic_counts = _count_documents_with_hits(sample_df, lexicon)
    doc_counts = clean_counts + toxic_counts + _PRIOR_DOCUMENTS
    exact_match_lift = _lift(
        toxic_counts[:, :1] + _PRIOR_DOCUMENTS * base_rate, doc_counts[:, :1], base_rate
    )
    prior_rates = base_rate + (
        1 - base_rate
    ) * exact_match_lift * _EDIT_DISCOUNT ** np.arange(MAX_EDITS + 1)
    weights = _lift(
        toxic_counts + _PRIOR_DOCUMENTS * prior_rates, doc_counts, base_rate
    )
    weights[weights < _MIN_LIFT / 2] = 0
    model = ToxicityModel(
        lexicon,
        weights,
        clean_counts / words_per_label[0],
        context,
        is_complete=is_complete,
    )
    return _calibrate_model(model, sample_df)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score``, ``n_hits`` and ``n_cited``, computed from each full ``text``.

    ``score`` is the probability of label 1, and ``n_cited`` counts the quoted or reported hits.
    Results depend only on the text. Null and empty texts score the same as any text without a hit.
    Each input row produces one output row, including duplicates. No shuffle is required. Peak
    memory per task is on the order of a dozen times the size of its longest text.
    """

    def score_batch(texts: pa.Array) -> ColumnArrays:
        evidence, *counts = _compute_evidence(texts, model)
        return [sigmoid(model.intercept + model.slope * np.log1p(evidence)), *counts]

    return with_computed_columns(
        docs, sanitized_text(), score_batch, "score double, n_hits long, n_cited long"
    )
