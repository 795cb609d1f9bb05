"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wavetally.functions.values import all_of, filled, named
from wavetally.operators.grouping import distinct_keys
from wavetally.session import task_count
from wavetally.workspace import materialize

ROWS_PER_SALT = 1_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` that is already aggregated by key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A plain equi-join would reuse the partitioning of the lookup's
    aggregation and leave the hot key in one task. Null-safe equality hashes the keys differently,
    which forces a separate shuffle of the lookup so that skew handling still applies. No broadcast
    hint is used: Spark broadcasts the lookup if runtime statistics show it is small enough.

    Null keys never match unless `nulls_match` is set. `also` is an additional join condition.
    """
    if not nulls_match:
        lookup = lookup.filter(filled(*keys))
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    keys_match = all_of(
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    condition = keys_match if also is None else keys_match & also
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting to handle skew on both sides. `left` must have no duplicate rows.

    AQE detects skew from a join's input size, which does not reflect many-to-many fan-out. Each
    key's left rows are therefore salted into buckets of about `rows_per_salt` rows, and its right
    rows are replicated to every bucket. Non-skewed keys have one bucket and are not replicated.
    """
    bucket_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_lots")
    )
    left_salt = pmod(xxhash64(*map(named, left.columns)), col("_lots"))
    right_salts = explode(sequence(lit(0), col("_lots") - 1))
    left, right = (
        join_lookup(df, bucket_counts, keys)
        .withColumn("_salt", salt)
        .drop("_lots")
        .repartition(task_count(df.sparkSession), *keys, "_salt")
        for df, salt in ((left, left_salt), (right, right_salts))
    )
    return left.join(right, [*keys, "_salt"]).drop("_salt")


def exclude_not_in(
    df: DataFrame,
    other: DataFrame,
    key: str,
    other_key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that satisfy SQL's `key NOT IN (SELECT other_key FROM other)`.

    A null in the subquery rejects every row, and a null `key` passes only if the subquery is empty.
    If `within` is given, the subquery is correlated on those columns.

    Spark's native NOT IN always broadcasts the subquery. This uses a regular anti join instead,
    and handles both null rules with a single flag per group.
    """
    excluded_keys = other.select(*within, col(other_key).alias(key))
    is_null_key = col(key).isNull()
    null_flags = excluded_keys.groupBy(*within).agg(
        bool_or(is_null_key).alias("_lists_null")
    )
    if within:
        # Materialize so Spark knows the size and avoids shuffling `df` to join a tiny table.
        null_flags = materialize(null_flags, "list-flags")
        candidates = join_lookup(
            df, null_flags, within, "anti", also=col("_lists_null") | is_null_key
        )
    else:
        other_has_null = null_flags.scalar()
        other_is_empty = other_has_null.isNull()
        candidates = df.filter(other_is_empty | ~(other_has_null | is_null_key))
    return join_lookup(candidates, excluded_keys.distinct(), [key, *within], "anti")


def only_in(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with no null-safe key match in `right`, preserving duplicates."""
    return join_lookup(left, distinct_keys(right, keys), keys, "anti", nulls_match=True)


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys present in both tables."""
    return distinct_keys(left, keys).join(
        distinct_keys(right, keys), list(keys), "semi"
    )
