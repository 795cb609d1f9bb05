"""Compact fingerprints of daily snapshots, used to detect which payer ID ranges changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    col,
    count,
    format_string,
    lag,
    lit,
    xxhash64,
)

from wavetally.functions.values import named
from wavetally.operators.columns import drop_ignored
from wavetally.plans.daily import filter_dated_rows, daily_window
from wavetally.sources.stored import StoredTable

PAYERS_PER_BUCKET = 100


def fingerprints(
    services: DataFrame, payers_per_bucket: int = PAYERS_PER_BUCKET
) -> DataFrame:
    """Compute the count and 128-bit digest of distinct row contents per payer bucket and day.

    Rows are hashed map-side, so only hashes are shuffled. The distinct hashes are combined with
    XOR, which is order-independent and avoids collecting a bucket's rows.
    """
    content_cols = sorted(drop_ignored(services).columns)
    hashed_df = filter_dated_rows(services, "platce_id").select(
        _floor_divide(col("platce_id"), payers_per_bucket).alias("bucket"),
        "report_day",
        _content_hash(content_cols, seed=1).alias("upper_half"),
        _content_hash(content_cols, seed=2).alias("lower_half"),
    )
    digest = format_string("%016x%016x", bit_xor("upper_half"), bit_xor("lower_half"))
    return (
        hashed_df.distinct()
        .groupBy("bucket", "report_day")
        .agg(count("*").alias("contents"), digest.alias("fingerprint"))
    )


def fingerprint_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the fingerprint table, partitioned by report day."""
    return StoredTable(spark, path, col("report_day"))


def mark_changed(fingerprints_df: DataFrame) -> DataFrame:
    """Flag fingerprints that differ from the bucket's previous one (null for the first)."""
    previous = lag("fingerprint").over(daily_window("bucket"))
    return fingerprints_df.withColumn("changed", col("fingerprint") != previous)


def _content_hash(columns: list[str], seed: int) -> Column:
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = (named(name).isNull() for name in columns)
    return xxhash64(lit(seed), *null_flags, *map(named, columns))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide with integer arithmetic, since floating point is inexact for large bigints."""
    truncated_quotient = call_function("div", dividend, lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("bigint")
