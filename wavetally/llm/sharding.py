"""Deterministically shuffle a corpus into shards with equal row counts.

Documents are indexed in id order, and a keyed Feistel network permutes the indices. A row's position
can be recomputed from the seed and row count, without a lookup table. See Black and Rogaway,
"Ciphers with Arbitrary Finite Domains" (2002). Only native Spark expressions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wavetally.functions.values import named
from wavetally.llm.documents import broadcast_if_small
from wavetally.operators.sequences import number_rows, number_saved_rows
from wavetally.workspace import materialize

FEISTEL_ROUNDS = 6

# Maximum number of duplicates of a row to number in a single task.
HOT_KEY_THRESHOLD = 1_000

_MIN_ID = -(1 << 63)
_KEY_COLUMNS = ["id", "row_hash"]


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map an index to its position in a seeded permutation of 0 to `count - 1`.

    The Feistel domain size is the smallest perfect square that is at least `count`. Cycle walking
    re-encrypts out-of-range results, taking at most one step per padding value.
    """
    domain_sqrt = math.isqrt(max(count, 1) - 1) + 1
    radix = lit(domain_sqrt).cast("bigint")

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        high = call_function("div", value, radix)
        low = value % radix
        return (
            low * radix
            + (high + pmod(xxhash64(lit(seed), round_number, low), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    encrypted = encrypt(index.cast("bigint"))
    walk_steps = array_repeat(lit(True), domain_sqrt * domain_sqrt - count)
    return when(encrypted < count, encrypted).otherwise(
        aggregate(walk_steps, encrypted, cycle_walk)
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    hot_repeats: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The result depends on the rows and seed, not on the
    input's physical layout. Null ids sort first, rows with the same id are ordered by a hash of
    their columns, and each duplicate row gets its own slot. Identical texts are distributed like any
    others. Only keys are sorted; texts are shuffled once, to join them to their row numbers.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    metadata = struct(*map(named, docs.drop("text").columns)).cast("string")
    # Use plain, non-null key columns so that the join and the window share one shuffle.
    key_exprs = coalesce("doc_id", lit(_MIN_ID)), xxhash64("text", metadata)
    rows = docs.select(*key_exprs, struct("*")).toDF(*_KEY_COLUMNS, "doc")
    keys = materialize(rows.select(*_KEY_COLUMNS), "keys")
    numbered = _assign_row_numbers(rows, keys, hot_repeats)
    permuted = numbered.withColumn(
        "place", permute_index(col("number"), keys.count(), seed)
    )
    return permuted.select(
        "doc.*",
        (col("place") % num_shards).cast("int").alias("shard"),
        call_function("div", col("place"), lit(num_shards)).alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with slots sorted in file name order.

    The number of tasks writing a shard scales with its size.
    """
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_row_numbers(
    rows: DataFrame, keys: DataFrame, hot_repeats: int
) -> DataFrame:
    """Add a zero-based row `number`. Rows with hot keys are numbered in their existing partitions."""
    numbered_keys = number_saved_rows(
        materialize(keys.orderBy(*_KEY_COLUMNS), "sorted-keys")
    )
    key_ranges = numbered_keys.groupBy(*_KEY_COLUMNS).agg(
        (F.min("row_no") - 1).alias("first"), F.count("*").alias("repeats")
    )
    hot_keys = materialize(key_ranges.filter(col("repeats") > hot_repeats), "hot-rows")
    duplicate_rank = row_number().over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy(lit(0))
    )
    if hot_keys.isEmpty():
        ranked_rows = rows.join(key_ranges, _KEY_COLUMNS).withColumn(
            "repeat", duplicate_rank
        )
    else:
        hot_keys = broadcast_if_small(hot_keys)
        regular_rows = (
            rows.join(hot_keys, _KEY_COLUMNS, "anti")
            .join(key_ranges, _KEY_COLUMNS)
            .withColumn("repeat", duplicate_rank)
        )
        hot_rows = number_rows(
            rows.join(hot_keys, _KEY_COLUMNS), within=_KEY_COLUMNS, name="repeat"
        )
        ranked_rows = regular_rows.unionByName(hot_rows)
    return ranked_rows.withColumn("number", col("first") + col("repeat") - 1)
