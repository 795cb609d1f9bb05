"""Helpers for keying, sampling, filtering and deduplicating corpus rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wavetally.workspace import materialize

# Narrow tables with at most this many rows (tens of megabytes) are broadcast.
MAX_BROADCAST_ROWS = 1_000_000

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap and in the Python worker, and neither releases
    that memory. At Spark's default batch size, this adds up to hundreds of megabytes per task.
    A text that exceeds the limit is still passed intact.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def deterministic_rand(seed: int, *columns: str | Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_bottom_k(
    df: DataFrame, row_count: int, sample_size: int, rand_col: Column
) -> DataFrame:
    """Sample up to `sample_size` of `row_count` rows, prefiltering to keep the final sort small."""
    return (
        df.filter(rand_col * row_count < 1.2 * sample_size + 100)
        .orderBy(rand_col)
        .limit(sample_size)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow materialized table and broadcast it if small, avoiding a corpus shuffle."""
    return broadcast(df) if df.count() <= max_rows else df


def filter_by_ids(
    docs_df: DataFrame, lookup_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep documents whose `doc_id` is in a materialized table, or drop them with `how="anti"`."""
    ids_df = broadcast_if_small(lookup_df.select(col("doc_id").alias("listed_id")))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["listed_id"], how)


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping a row whose text sorts last. All null-ID rows are kept."""
    id_counts_df = docs_df.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids_df = materialize(
        id_counts_df.filter(col("count") > 1), "repeated-ids"
    )
    if duplicate_ids_df.isEmpty():
        return docs_df
    max_text_row = max_by(struct("*"), coalesce("text", lit(""))).alias("doc")
    deduped_df = (
        filter_by_ids(docs_df, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("doc.*")
    )
    return filter_by_ids(docs_df, duplicate_ids_df, "anti").union(deduped_df)
