"""Summaries for reviewing export diffs with millions of changed cells."""

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    pandas_udf,
    pmod,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from wavetally.functions.aggregates import sum_counts
from wavetally.functions.values import filled, named
from wavetally.operators.columns import explode_records
from wavetally.operators.diff import (
    CellPair,
    cell_pairs,
    prepare_for_diff,
    align_unique_keys,
)
from wavetally.plans.exports import PAYER_KEY

ROUNDING_TOLERANCE = Decimal("0.01")

_SAMPLING_BUCKETS = 1_000_000


def column_agreement(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = PAYER_KEY
) -> DataFrame:
    """Count, per column, the value pairs that are both null, equal, filled, cleared or changed."""
    aligned = align_unique_keys(old, new, keys)
    counts = array(*map(_agreement_counts, cell_pairs(aligned)))
    return aligned.agg(counts.alias("tallies")).select(inline("tallies"))


def _agreement_counts(pair: CellPair) -> Column:
    has_old = pair.old.isNotNull()
    has_new = pair.new.isNotNull()
    return struct(
        lit(pair.name).alias("sloupec"),
        count_if(~has_old & ~has_new).alias("both_null"),
        count_if(has_old & ~pair.differs).alias("same"),
        count_if(~has_old & has_new).alias("filled"),
        count_if(has_old & ~has_new).alias("cleared"),
        count_if(has_old & has_new & pair.differs).alias("changed"),
        try_divide(count_if(pair.differs), count("*")).alias("change_rate"),
    )


def sampled_change_rate(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = PAYER_KEY,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each column's change rate from a random `fraction` of the row pairs.

    Sampling is by key hash, so both sides keep the same keys before the shuffle and the sample is
    independent of row order and partitioning.
    """
    key_hash = xxhash64(lit(seed), *(named(key).cast("string") for key in keys))
    in_sample = pmod(key_hash, lit(_SAMPLING_BUCKETS)) < fraction * _SAMPLING_BUCKETS
    pair_count = expr("both_null + same + filled + cleared + changed")
    return column_agreement(old.where(in_sample), new.where(in_sample), keys).select(
        "sloupec", pair_count.alias("sampled_pairs"), "change_rate"
    )


def change_patterns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count payers by their set of changed columns, with an example payer for each set."""
    aligned = align_unique_keys(old, new, PAYER_KEY)
    pairs = sorted(cell_pairs(aligned), key=lambda pair: pair.name)
    pattern = concat_ws(",", *(when(pair.differs, pair.name) for pair in pairs))
    change_count = sum(
        (pair.differs.cast("bigint") for pair in pairs), lit(0).cast("bigint")
    )
    return aligned.groupBy(
        pattern.alias("pattern"), change_count.alias("columns_changed")
    ).agg(count("*").alias("payers"), F.min("platce_id").alias("example_payer"))


def tolerant_diff(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = PAYER_KEY,
    tolerance: Decimal = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Classify each changed cell in `columns` as 'cosmetic' or 'real'.

    A change is cosmetic if the numbers are within `tolerance`, or if the strings differ only in
    case, whitespace or Unicode normalisation.
    """
    aligned = align_unique_keys(
        old.select(*keys, *columns), new.select(*keys, *columns), keys
    )
    records = [
        when(pair.differs, _difference(pair, tolerance)) for pair in cell_pairs(aligned)
    ]
    same_text = _normalise_text(col("old_text")) == _normalise_text(col("new_text"))
    change_type = when(coalesce("close_numbers", same_text), "cosmetic").otherwise(
        "real"
    )
    return explode_records(aligned, keys, records).select(
        *keys, "sloupec", change_type.alias("verdict")
    )


def _difference(pair: CellPair, tolerance: Decimal) -> Column:
    """Build a struct with both values for string columns, or a within-tolerance flag otherwise."""

    def both_have_type(data_type: type) -> bool:
        return isinstance(pair.old_type, data_type) and isinstance(
            pair.new_type, data_type
        )

    is_close = lit(False)
    texts = (lit(None), lit(None))
    if both_have_type(StringType):
        is_close = lit(None)
        texts = (pair.old, pair.new)
    elif both_have_type(NumericType):
        # Compare as decimals: in floating point, 100.01 - 100 is slightly greater than 0.01.
        old, new = (value.try_cast("decimal(37,18)") for value in (pair.old, pair.new))
        is_close = coalesce(F.abs(old - new) <= tolerance, lit(False))
    return struct(
        lit(pair.name).alias("sloupec"),
        is_close.cast("boolean").alias("close_numbers"),
        coalesce(texts[0], lit("")).alias("old_text"),
        coalesce(texts[1], lit("")).alias("new_text"),
    )


def _normalise_text(text: Column) -> Column:
    # Spark has no built-in Unicode normalisation. Only cells that differ are sent to the UDF.
    @pandas_udf("string")
    def normalise_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return trim(regexp_replace(lower(normalise_nfc(text)), r"[ \t\r\n]+", " "))


def repeated_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = PAYER_KEY
) -> DataFrame:
    """Return null and duplicate keys, with their total and distinct row counts on each side.

    A key with one distinct row only needs deduplication. `blocks_diff` flags the keys that a
    comparison would have to exclude as ambiguous.
    """

    def count_duplicates(df: DataFrame, is_old: bool) -> DataFrame:
        prepared = prepare_for_diff(df, keys)
        row_counts = prepared.groupBy(*map(named, prepared.columns)).agg(
            count("*").alias("_copies")
        )
        return row_counts.select(*keys, lit(is_old).alias("_is_old"), "_copies")

    is_old = col("_is_old")
    key_counts = (
        count_duplicates(old, True)
        .union(count_duplicates(new, False))
        .groupBy(*keys)
        .agg(
            sum_counts(when(is_old, col("_copies"))).alias("old_rows"),
            sum_counts(when(~is_old, col("_copies"))).alias("new_rows"),
            count_if(is_old).alias("old_variants"),
            count_if(~is_old).alias("new_variants"),
        )
    )
    invalid_keys = key_counts.where(
        ~filled(*keys) | (greatest("old_rows", "new_rows") > 1)
    )
    return invalid_keys.withColumn(
        "blocks_diff", filled(*keys) & (least("old_rows", "new_rows") > 0)
    )
