"""Tests for the corpus pipeline and for every query on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import bpe, queries
from shelfcast.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_data_folder,
    collect_rows,
    table,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
QUERIES = [
    queries.repaired_conversations,
    queries.near_duplicate_vectors,
    queries.token_counts,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.token_digests,
    queries.near_duplicate_documents,
    queries.predicted_languages,
    queries.document_shards,
    queries.repeated_passages,
    queries.top_collocations,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_output_is_filtered_deduplicated_decontaminated_and_round_trips(spark):
    folder = get_data_folder("sf0.01")
    docs, labels = (
        queries.read(spark, folder, name) for name in ("documents", "labels")
    )
    tokens = corpus_pipeline.run(spark, folder)
    retained_docs = docs.join(tokens, "doc_id", "left_semi")
    decoded = bpe.decode(tokens, queries.load_vocabulary()).select("doc_id", "decoded")
    assert_same_rows(decoded, retained_docs.select("doc_id", "text"))

    texts = [text for (text,) in collect_rows(retained_docs.select("text"))]
    assert len(set(texts)) == len(texts)
    benchmark_items = collect_rows(queries.read(spark, folder, "benchmark"))
    assert not any(item in text for _, item in benchmark_items for text in texts)

    def retention_rate(condition):
        subset = labels.where(condition)
        return subset.join(tokens, "doc_id").count() / subset.count()

    assert retention_rate("quality = 0") <= 0.05 and retention_rate("toxic = 1") <= 0.2
    assert retention_rate("quality = 1 AND toxic = 0") >= 0.85


def test_stages_handle_edge_case_rows_without_modifying_them(spark):
    folder = get_data_folder("sf0.01")
    sample = queries.read(spark, folder, "documents")
    edge_rows = [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_docs = sample.withColumn("doc_id", F.lit(None).cast("long")).limit(3)
    docs = sample.union(table(spark, edge_rows * 2, DOCUMENTS_SCHEMA)).union(
        null_id_docs
    )
    docs = materialize(add_conflicting_columns(docs))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    retained_counts = {}
    for name, stage in filters:
        filtered = materialize(stage(spark, docs, folder))
        assert filtered.dtypes == docs.dtypes, name
        assert (
            filtered.exceptAll(docs).isEmpty() and 800 < filtered.count() < docs.count()
        ), name
        id_counts = Counter(
            doc_id for (doc_id,) in collect_rows(filtered.select("doc_id"))
        )
        retained_counts[name] = [id_counts[row[0]] for row in edge_rows], id_counts[
            None
        ]
    assert tokenize(spark, docs, folder).count() == docs.count()

    (null_count, empty_count, *other_counts), _ = retained_counts["quality"]
    assert (
        null_count == empty_count
        and set(other_counts) <= {0, 2}
        and other_counts[-1] == 0
    )
    assert retained_counts["toxicity"][0] == [2] * len(edge_rows)
    assert retained_counts["near_duplicates"] == ([1] * len(edge_rows), 3)
    assert retained_counts["decontamination"] == ([2] * len(edge_rows), 3)


@pytest.mark.parametrize(
    ("query", "name", "column", "wrong"),
    [
        (queries.toxicity_scores, "labels", "toxic", "1 - toxic"),
        (queries.quality_scores, "labels", "quality", "1 - quality"),
        (queries.predicted_languages, "documents", "lang", "'xx'"),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, name, column, wrong
):
    folder = get_data_folder("sf0.01")
    scored = materialize(query(spark, folder))
    held_out_ids = [
        doc_id for (doc_id,) in collect_rows(scored.where("held_out").select("doc_id"))
    ]
    flipped = F.when(F.col("doc_id").isin(held_out_ids), F.expr(wrong)).otherwise(
        F.col(column)
    )
    for table_name in ("documents", "labels"):
        df = queries.read(spark, folder, table_name)
        df = df.withColumn(column, flipped) if table_name == name else df
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert held_out_ids
    assert_same_rows(query(spark, str(tmp_path)), scored)
