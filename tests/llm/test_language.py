"""Test rank-order language profiles against brute-force n-gram counts."""

import re
from collections import Counter

import pytest

from shelfcast.llm import language, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_folder,
    to_pandas,
    collect_rows,
    table,
)

SCHEMA = "lang string, text string"
SAMPLES = [
    (
        "en",
        "The weather is fine and the children are playing in the garden with their friends.",
    ),
    ("en", "There is nothing that they would rather do."),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду со своими друзьями."),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        encoded = re.sub(r"[\W\d]+", " ", f" {text.lower()} ").encode()
        counts.update(
            encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)
        )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def brute_force_detect_language(text, size, document_size):
    doc_profile = build_ngram_profile([text], document_size)
    distances = []
    for lang in {lang for lang, _ in SAMPLES}:
        lang_profile = build_ngram_profile(
            [sample for label, sample in SAMPLES if label == lang], size
        )
        penalties = [
            abs(lang_profile[ngram] - rank) if ngram in lang_profile else size
            for ngram, rank in doc_profile.items()
        ]
        distances.append((sum(penalties), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (len(doc_profile) * size)


def test_predictions_and_scores_match_brute_force(spark):
    texts = [
        "their garden",
        "DIE KINDER 12 sind schön",
        "дети в саду",
        "q",
        "the " * 5000 + "und",
    ]
    profiles = language.fit(table(spark, SAMPLES, SCHEMA).repartition(3), size=150)
    result_df = language.identify_language(
        documents(spark, texts).coalesce(1), profiles, document_size=30
    )
    expected = [
        (doc_id, *brute_force_detect_language(text, 150, 30))
        for doc_id, text in enumerate(texts)
    ]
    assert [lang for _, lang, _ in expected[:3]] == ["en", "de", "ru"]
    assert_same_rows(result_df.select("doc_id", "lang_pred", "score"), expected)


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "no name"),
        ("c", None),
        ("d", "12"),
    ]
    profiles = language.fit(
        add_conflicting_columns(table(spark, training_rows, SCHEMA))
    )
    assert profiles.languages == ["a", "b"]
    texts = [*EDGE_CASE_TEXTS, "́ ½"] * 2
    result_df = language.identify_language(
        add_conflicting_columns(documents(spark, texts)), profiles
    )
    rows = sorted(collect_rows(result_df.select("doc_id", "lang_pred", "score")))
    assert [row[1] for row in rows] == [
        "a" if any(map(str.isalpha, text or "")) else "und" for text in texts
    ]
    assert all(0 <= score <= (lang != "und") for _, lang, score in rows)


def test_language_is_undetermined_without_profiles(spark):
    result_df = language.identify_language(
        documents(spark, ["words"]), language.fit(table(spark, [], SCHEMA))
    )
    assert collect_rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.fit(table(spark, SAMPLES, SCHEMA), max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = get_data_folder("sf0.01")
    predictions_df = queries.predicted_languages(spark, data_dir).where("held_out")
    eval_pdf = to_pandas(
        predictions_df.join(
            queries.read(spark, data_dir, "documents").drop("text"), "doc_id"
        )
    )
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.98
