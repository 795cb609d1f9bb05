"""Fuzzy matching of strings within an edit distance of 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from wavetally.functions.values import filled


def within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the distinct value pairs from two string columns with an edit distance of 0 or 1.

    Such strings become equal after deleting at most one character from each, so candidates come
    from an equi-join on hashed deletion variants. Inputs are deduplicated first, and only strings
    within two edits of each other can share a variant, which keeps every block small.
    """
    candidates = _deletion_variants(left, left_col).join(
        _deletion_variants(right, right_col), "form"
    )
    is_match = levenshtein(left_col, right_col, threshold=1) >= 0
    return candidates.select(left_col, right_col).distinct().filter(is_match)


def _deletion_variants(df: DataFrame, column: str) -> DataFrame:
    text = col(column)
    # The last index is past the end of the string, so the original is included as a variant.
    variant_hashes = transform(
        sequence(lit(0), length(text)),
        lambda index: xxhash64(concat(F.left(text, index), substr(text, index + 2))),
    )
    distinct_values = df.filter(filled(column)).select(column).distinct()
    return distinct_values.select(
        column, explode(array_distinct(variant_hashes)).alias("form")
    )
