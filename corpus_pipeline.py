"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. The
classifiers are trained on the labelled documents in that directory. Every stage except the last
only filters rows and preserves all input columns, regardless of their names. Empty input produces
empty output. Texts are never truncated, so a task needs memory of roughly a dozen or more times
the size of its longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, quality, queries, toxicity
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.near_duplicates import LshForestSettings, drop_near_duplicates
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the text and pack each row into a struct so scoring cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    A score equal to the threshold is kept. Null text is scored as an empty string. Rows with
    identical text are kept or dropped together, regardless of ID.
    """
    scored_df = quality.score(
        _pack_rows(docs), queries.train_quality_model(spark, sf_dir)
    )
    return scored_df.where(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic.

    A score equal to the threshold is dropped. Null and empty texts are scored like any text with
    no matches. Rows with identical text are kept or dropped together, regardless of ID.
    """
    scored_df = toxicity.score(
        _pack_rows(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.where(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    The similarity threshold is inclusive. Texts without words are not clustered. At most one row
    is kept per ID, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs, LshForestSettings(threshold=0.8, shingle_words=5))


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or consist solely of a very short one.

    The edit distance limit is inclusive. Null and empty texts never match. Rows with the same ID
    are kept or dropped together, and rows with a null ID are always kept.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text.

    Null and empty texts have no tokens. Each input row produces one output row, including
    duplicates and rows with a null ID.
    """
    return queries.with_digests(
        bpe.round_trip(docs.select("doc_id", "text"), queries.load_vocabulary())
    )


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_unseen),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, writing each result to shared scratch as Parquet.

    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
