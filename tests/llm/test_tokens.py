"""Tests for BPE encoding, decoding and token counts against the tokenizers library."""

import hashlib
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import bpe, queries, token_counts
from shelfcast.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    plan_of,
    collect_rows,
    table,
)

VOCABULARY = queries.load_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    bpe.get_tokenizer_path(queries.TOKENIZER_FILENAME)
)
EDGE_CASE_FRAGMENTS = [*"'stmd aB1!=\n\té  ", "re", "ll", "ve", "<|", "<|endoftext|>"]


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(texts):
    ids = VOCABULARY.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert VOCABULARY.decode(ids).to_pylist() == texts


def test_encoding_concatenated_tokens_matches_reference():
    rng = Random(0)
    pieces = [piece.decode() for piece in VOCABULARY.pieces if piece.isalpha()]
    words = ["".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(20_000)]
    assert VOCABULARY.encode(pa.array(words)).to_pylist() == [
        encode_with_reference(word) for word in words
    ]


def test_edge_case_and_duplicate_rows_round_trip_without_shuffle(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    expected = [
        (doc_id, encode_with_reference(text), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    decoded = bpe.decode(bpe.encode(docs.union(docs), VOCABULARY), VOCABULARY)
    assert "Exchange" not in plan_of(decoded)
    assert_same_rows(decoded.select("doc_id", "ids", "decoded"), expected * 2)
    assert_same_rows(
        bpe.round_trip(docs, VOCABULARY).select("doc_id", "ids", "decoded"), expected
    )


def test_decoding_malformed_id_lists_matches_reference(spark):
    id_lists = [
        [],
        encode_with_reference("😀")[:1],
        [50256, 99_999, 64],
        encode_with_reference("日本語")[1:],
    ]
    df = table(spark, [(None,), ([None, 64, -5],), *zip(id_lists)], "ids array<int>")
    expected = [
        "",
        "a",
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
    ]
    assert_same_rows(bpe.decode(df, VOCABULARY).select("decoded"), list(zip(expected)))


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert bpe.round_trip(docs, VOCABULARY).select("decoded").first()[0] == "a�b"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(bpe.get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("max_common", "max_sample"), [(0, 100), (50, 100), (10**5, 100), (50, 0)]
)
def test_counts_are_independent_of_broadcast_limits(spark, max_common, max_sample):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [" ".join(generate_words(rng, 200)) for _ in range(50)]
    rows = [*enumerate(texts), (3, texts[-1]), (20, texts[20]), (None, "no id")]
    docs = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(docs, VOCABULARY, max_common, max_sample), expected)


def test_long_separators_in_every_document_do_not_cause_skew(
    spark, as_if_large, monkeypatch
):
    partition_sizes = []
    frequencies = token_counts._frequencies

    def frequencies_spy(*args):
        result = frequencies(*args)
        shuffled = result.dropna(subset="pre_token").repartition(8, "pre_token")
        partition_sizes.extend(
            size
            for _, size in collect_rows(
                shuffled.groupBy(F.spark_partition_id()).count()
            )
        )
        return result

    monkeypatch.setattr(token_counts, "_frequencies", frequencies_spy)
    texts = [f"{'-' * 40}\n{doc_id}\n{'=' * 300}" for doc_id in range(2000)]
    expected = [
        (doc_id, len(text), len(encode_with_reference(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(count_tokens(documents(spark, texts), VOCABULARY), expected)
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_queries_match_reference_on_sample_documents(spark):
    folder = get_data_folder("sf0.01")
    texts = dict(
        collect_rows(queries.read(spark, folder, "documents").select("doc_id", "text"))
    )
    encoded = [
        (doc_id, text, encode_with_reference(text)) for doc_id, text in texts.items()
    ]
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_counts(spark, folder), counts)
    digests = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_digests(spark, folder), digests)
