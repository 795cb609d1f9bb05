"""Queries that run the operators on full tables in a data directory, with the project's settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from wavetally.llm.decontamination import find_overlaps
from wavetally.llm.ftrl import LinearScorer
from wavetally.llm.jaccard.join import link_similar
from wavetally.llm.mixing import Margin, Mixture, fit_mixture, keyword_topic, word_count
from wavetally.llm.quality import fit_quality, score_quality
from wavetally.llm.sharding import assign_shards
from wavetally.llm.toxicity import fit_toxicity, score_toxicity
from wavetally.sources.tables import read_table, read_tables

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

NUM_TOPICS = 8
TOKEN_SAMPLE_FRACTION = 0.6


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LinearScorer:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the held-out test set."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def fit_balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture that downsamples dominant sources and, less strongly, languages and topics."""
    margins = [
        Margin(col("source"), exponent=0.5),
        Margin(col("lang"), exponent=0.7),
        Margin(keyword_topic(col("text"), NUM_TOPICS), exponent=0.8),
    ]
    return fit_mixture(docs, margins, word_count(col("text")), TOKEN_SAMPLE_FRACTION)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, DOCUMENTS), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text, learnt with weak supervision."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return score_quality(docs, fit_quality(docs)).select(
        "doc_id", "weak_label", "score", "keep"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its number of matches."""
    return link_similar(read_table(spark, data_dir, DOCUMENTS))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passage that a document shares with a benchmark item."""
    return find_overlaps(*read_tables(spark, data_dir, DOCUMENTS, BENCHMARK))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it is in the balanced sample."""
    mixture = fit_balanced_mixture(read_table(spark, data_dir, DOCUMENTS))
    return mixture.weighted().select(
        "doc_id",
        *(
            col("cell")[index].alias(name)
            for index, name in enumerate(("source", "lang", "topic"))
        ),
        word_count(col("text")).alias("tokens"),
        "probability",
        "sampled",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and text checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, DOCUMENTS), NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
