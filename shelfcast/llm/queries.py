"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, chat, language, quality, toxicity
from shelfcast.llm.collocations import PhraseSettings, find_collocations
from shelfcast.llm.decontamination import build_leak_report
from shelfcast.llm.embeddings import PassSettings, find_near_duplicate_vectors
from shelfcast.llm.near_duplicates import LshForestSettings, find_near_duplicates
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.trees import Forest
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import get_table_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 16

# (number of folds, held-out fold) for each trained model.
_QUALITY_FOLD = (5, 0)
_TOXICITY_FOLD = (3, 1)
_LANGUAGE_FOLD = (5, 0)


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``sf_dir``."""
    return spark.read.parquet(get_table_path(sf_dir, table_name))


def load_vocabulary() -> bpe.Vocabulary:
    """Load the production tokenizer vocabulary from the TOKENIZER_DIR directory."""
    return bpe.Vocabulary.load(bpe.get_tokenizer_path(TOKENIZER_FILENAME))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def train_quality_model(spark: SparkSession, sf_dir: str) -> Forest:
    """Train the quality classifier, excluding the held-out labels."""
    labels = read(spark, sf_dir, "labels").where(~_is_held_out(*_QUALITY_FOLD))
    return quality.fit(read(spark, sf_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity lexicon, excluding the held-out labels."""
    labels = read(spark, sf_dir, "labels").where(~_is_held_out(*_TOXICITY_FOLD))
    return toxicity.fit(read(spark, sf_dir, "documents"), labels)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Return the token count and SHA-256 digests of ``ids`` and ``decoded``, keeping ``ids``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost; return its messages and training text."""
    return chat.format_conversations(read(spark, sf_dir, "conversations"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its component and a keep flag."""
    return find_near_duplicate_vectors(
        read(spark, sf_dir, "embeddings"), PassSettings(threshold=0.9)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    counts = count_tokens(read(spark, sf_dir, "documents"), load_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and closest match."""
    docs = read(spark, sf_dir, "documents")
    report = build_leak_report(docs, read(spark, sf_dir, "benchmark"))
    defaults = {"contaminated": False, "n_items": 0, "n_short_items": 0}
    return docs.select("doc_id").join(report, "doc_id", "left").fillna(defaults)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    scored = toxicity.score(
        read(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    held_out = _is_held_out(*_TOXICITY_FOLD)
    predicted = _predicted_label(TOXICITY_THRESHOLD)
    return scored.select("doc_id", held_out, "score", predicted, "n_hits", "n_cited")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    scored = quality.score(
        read(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    held_out = _is_held_out(*_QUALITY_FOLD)
    predicted = _predicted_label(QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out, "score", predicted)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded text."""
    return with_digests(
        bpe.round_trip(read(spark, sf_dir, "documents"), load_vocabulary())
    ).drop("ids")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at similarity >= 0.85 and a keep flag."""
    docs = read(spark, sf_dir, "documents")
    return find_near_duplicates(docs, LshForestSettings(threshold=0.85)).drop("n_rows")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read(spark, sf_dir, "documents")
    held_out = _is_held_out(*_LANGUAGE_FOLD)
    predictions = language.identify_language(docs, language.fit(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size.

    Null text is treated as empty, with a size of 1 and a checksum of 0. Every row gets its own
    slot. Balancing row counts takes priority, so identical texts may land in different shards.
    """
    text = F.coalesce("text", F.lit(""))
    metadata = read(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), ["lang", "source", "size"], NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeats(read(spark, sf_dir, "documents"), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language with 2 to 5 words and 100+ occurrences."""
    settings = PhraseSettings(min_count=100, max_words=5, top=2000)
    return find_collocations(
        read(spark, sf_dir, "documents"), settings
    ).withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )
