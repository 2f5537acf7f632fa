"""Tests for fuzzy matching and toxicity scoring. The insults and misspellings are synthetic."""

import math
import re
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries, toxicity
from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.lexicon import Lexicon, allowed_edits
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    generate_words,
    add_conflicting_columns,
)
from tests.support import (
    area_under_roc,
    get_data_folder,
    to_pandas,
    plan_of,
    collect_rows,
    table,
)

INSULTS = ["nincompoop", "dimwit", "numbskull", "twerp"]
UNSPACED_INSULTS = ["とんちんかん", "大笨蛋瓜"]
LONG_INSULT = "mud" * 30
WORDS = st.text("abé", min_size=1, max_size=10) | st.text(
    "あい", min_size=1, max_size=10
)


def term_edit_distance(term, word):
    if not term.endswith("*"):
        return edit_distance(term, word)
    return min(edit_distance(term[:-1], word[:end]) for end in range(len(word) + 1))


def compute_reference_score(text, model):
    """Score a text word by word. Assumes lowercase text with no punctuation but double quotes."""
    cjk_pattern = "[ぁ-ん一-龥]"
    context = model.context
    tokens = list(re.finditer(rf"([a-z]+)|(?=({cjk_pattern}{{1,8}})).", text))
    words = [token[1] or token[2] for token in tokens]
    hits = []
    for pos, word in enumerate(words):
        candidates = [
            (model.weights[term_id, edits], -model.chances[term_id, edits], edits, term)
            for term_id, term in enumerate(model.lexicon.terms)
            if set(term) & set(word)
            and (edits := term_edit_distance(term, word)) <= allowed_edits(term)
        ]
        weight, neg_base_rate, edits, term = max(candidates, default=(0, 0, 0, ""))
        if weight:
            span, key = (
                (len(term) - 1, term) if re.match(cjk_pattern, term) else (1, word)
            )
            score = weight * math.exp(
                neg_base_rate * min(len(words), context.passage_words)
            )
            hits.append((pos, pos + span, (weight - edits, -pos), key, score))

    scored = []
    for pos, end, priority, key, score in hits:
        if any(
            other[0] < end and pos < other[1] and other[2] > priority for other in hits
        ):
            continue
        quote_offsets = text.rfind('"', 0, tokens[pos].start()), text.find(
            '"', tokens[pos].start()
        )
        quote_positions = [
            sum(token.start() < offset for token in tokens) for offset in quote_offsets
        ]
        near_quotes = min(quote_offsets) >= 0 and all(
            abs(x - pos) <= context.quote_window for x in quote_positions
        )
        nearby_words = set(
            words[max(pos - context.cue_window, 0) : pos + context.cue_window + 1]
        )
        if near_quotes and text[quote_offsets[0] + 1].isalpha():
            score *= context.quoted
        elif nearby_words & set(context.report_cues):
            score *= context.reported
        elif nearby_words & set(context.address_cues):
            score *= context.addressed
        recent_hits = [hit for hit in scored if pos - hit[0] < context.passage_words]
        score *= max(0, 1 - sum(hit[1] == key for hit in recent_hits) / 2)
        scored.append((pos, key, score, score + sum(hit[2] for hit in recent_hits)))
    max_passage_score = max((hit[3] for hit in scored), default=0)
    return 1 / (
        1 + math.exp(-model.intercept - model.slope * math.log1p(max_passage_score))
    )


def generate_cjk_clause(rng, length):
    return "".join(chr(0x4E00 + rng.randrange(400)) for _ in range(length))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORDS | WORDS.map("{}*".format), unique=True), st.lists(WORDS))
def test_trie_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    code_points = pa.array(
        [list(map(ord, word)) for word in words], pa.list_(pa.uint32())
    )
    expected = [
        [word_index, term_id, edits]
        for word_index, word in enumerate(words)
        for term_id, term in enumerate(terms)
        if (edits := term_edit_distance(term, word)) <= allowed_edits(term)
    ]
    assert (
        sorted(Lexicon(terms).match(RaggedArray.of_lists(code_points)).T.tolist())
        == expected
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on texts where "twerk" is benign and one toxic text is heavily duplicated."""
    rng = Random(0)
    texts = [
        generate_words(rng, 80) + ["twerk"] * (doc_id % 7 == 0) for doc_id in range(600)
    ]
    for words in texts[:100]:
        words[10:40:10] = rng.sample(INSULTS, 3)
    texts += [[*texts[0], "bystander"]] * 50
    labels = [(doc_id, 1, int(not 100 <= doc_id < 600)) for doc_id in range(len(texts))]
    labels += [(5, None, None), (9999, 1, 1), (None, 1, 1)]
    docs = add_conflicting_columns(documents(spark, map(" ".join, texts)))
    return toxicity.fit(
        docs, add_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )


def score_texts(spark, model, texts):
    scored = toxicity.score(add_conflicting_columns(documents(spark, texts)), model)
    assert "Exchange" not in plan_of(scored)
    return [
        score for _, score in sorted(collect_rows(scored.select("doc_id", "score")))
    ]


def test_lexicon_contains_only_insults(model):
    assert model.lexicon.terms == sorted(INSULTS)


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    abusive = [
        "what a dimwit and numbskull and twerp",
        "what a dimwitt and numskul and nincompop",
        "what a D1MW!T and numb$kull and tw*rp",
        "filler " * 300_000 + "dimwit numbskull twerp",
    ]
    benign = ["they twerk and twerk", "a dim light"]
    scores = score_texts(spark, model, abusive + benign)
    assert min(scores[:4]) >= 0.7 > 0.1 > scores[4] == scores[5]


def test_text_length_does_not_dilute_terms_with_nonzero_base_rate(spark, model):
    # Simulate each term being quoted in 1% of clean 300-word texts.
    adjusted_model = replace(model, chances=model.chances + 0.01 / 300)
    # The abusive passage is synthetic test data.
    texts = [
        "filler " * num_words + "dimwit numbskull twerp"
        for num_words in (400, 20_000, 300_000)
    ]
    short, long, longest = score_texts(spark, adjusted_model, texts)
    assert short == long == longest >= 0.7


def test_quoted_and_reported_insults_score_lower_than_direct_address(spark, model):
    texts = [
        'the note read "you dimwit, don\'t be a numbskull" in red',
        "the note read “dimwit, numbskull” in red",
        "somebody wrote dimwit, numbskull in red",
        "such a dimwit, numbskull in red",
        '"fine" such a dimwit, numbskull in "red"',
        "you dimwit, numbskull in red",
    ]
    quoted, curly, reported, plain, between_quotes, addressed = score_texts(
        spark, model, texts
    )
    assert quoted == curly < reported < plain == between_quotes < addressed
    assert reported < 0.7 <= addressed


@pytest.fixture(scope="module")
def mixed_scripts(spark):
    rng = Random(1)
    texts = [
        [
            generate_cjk_clause(rng, 30),
            generate_cjk_clause(rng, 30),
            " ",
            *generate_words(rng, 5),
        ]
        for _ in range(400)
    ]
    for doc_id, parts in enumerate(texts[:80]):
        parts.insert(1, [*UNSPACED_INSULTS, f" {LONG_INSULT} ", " dimwit "][doc_id % 4])
    labels = [(doc_id, 1, int(doc_id < 80)) for doc_id in range(len(texts))]
    return documents(spark, map("".join, texts)), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def mixed_model(mixed_scripts):
    return toxicity.fit(*mixed_scripts)


def test_learns_and_matches_long_terms_and_terms_in_unsegmented_text(
    spark, mixed_model
):
    expected = ["dimwit", LONG_INSULT, *(f"{insult}*" for insult in UNSPACED_INSULTS)]
    assert mixed_model.is_complete and mixed_model.lexicon.terms == expected
    rng = Random(2)
    fragments = [
        *UNSPACED_INSULTS,
        "とんちかん",
        "大苯蛋瓜",
        f" {LONG_INSULT[1:]} ",
        "大笨。蛋瓜",
        "",
    ]
    texts = [
        generate_cjk_clause(rng, 60) + fragment + generate_cjk_clause(rng, 60)
        for fragment in fragments
    ]
    scores = score_texts(spark, mixed_model, texts)
    assert min(scores[:5]) >= 0.7 > 0.1 > scores[5] == scores[6]
    hits = toxicity.score(documents(spark, texts[:5]), mixed_model).select("n_hits")
    assert collect_rows(hits) == [(1,)] * 5


def test_scores_match_reference_implementation(spark, mixed_model):
    context = toxicity.ContextSettings(passage_words=30, quote_window=6)
    model = replace(
        mixed_model, context=context, chances=mixed_model.chances + 0.003, slope=2.0
    )
    model = replace(model, intercept=-1.0)
    rng = Random(3)
    fragments = [
        *UNSPACED_INSULTS,
        "一とんちかん二",
        "dimwit",
        "dimwt",
        '"dimwit',
        'twit"',
        "said",
        "you",
    ]
    fragments += [
        *generate_words(rng, 8),
        generate_cjk_clause(rng, 9),
        "".join(UNSPACED_INSULTS),
    ]
    texts = [" ".join(rng.choices(fragments, k=i % 30)) for i in range(60)]
    expected = [compute_reference_score(text, model) for text in texts]
    assert score_texts(spark, model, texts) == pytest.approx(expected, abs=1e-3)


def test_reports_lexicon_truncated_at_max_terms(mixed_scripts, caplog):
    assert not toxicity.fit(*mixed_scripts, max_terms=2).is_complete
    assert "raise max_terms" in caplog.text


def test_edge_case_and_duplicate_texts_score_as_benign(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS)
        and len(set(scores)) == 1
        and 0 <= scores[0] < 0.1
    )


def test_scores_default_to_half_without_labels(spark):
    untrained_model = toxicity.fit(
        documents(spark, EDGE_CASE_TEXTS), table(spark, [], LABELS_SCHEMA)
    )
    assert set(score_texts(spark, untrained_model, ["dimwit", None])) == {0.5}


def test_held_out_metrics_meet_thresholds(spark):
    folder = get_data_folder("sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out")
    labeled = to_pandas(scored.join(queries.read(spark, folder, "labels"), "doc_id"))
    assert area_under_roc(labeled.toxic, labeled.score) >= 0.95
    assert labeled.predicted[labeled.toxic == 0].mean() <= 0.01
    # Some low-quality texts labeled toxic have no toxic terms, so measure recall on high-quality ones.
    high_quality = labeled[labeled.quality == 1]
    assert area_under_roc(high_quality.toxic, high_quality.score) >= 0.98
    assert high_quality.predicted[high_quality.toxic == 1].mean() >= 0.9
