"""Grouped aggregations. Each reduces its input before the shuffle, so hot keys cause no skew."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wavetally.functions.aggregates import REPORT_ORDER
from wavetally.functions.values import named
from wavetally.operators.filters import filter_since


def count_since(rows: DataFrame, cutoff: date) -> DataFrame:
    """Count the rows dated on or after `cutoff`, returning a single row with `row_count`."""
    return filter_since(rows, cutoff).agg(count("*").alias("row_count"))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, including those with nulls."""
    return rows.select(*map(named, keys)).distinct()


def earliest_by(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Return the minimum of `column` per group as `name`, or null if all its values are null."""
    return rows.groupBy(*keys).agg(F.min(column).alias(name))


def latest_by(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of the latest reported row in each group."""
    latest = top_n_per_group(rows, keys, [desc(name) for name in REPORT_ORDER], size=1)
    return latest.select(*keys, *map(named, columns))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], size: int
) -> DataFrame:
    """Return the top `size` rows per group, with a 1-based row number in `place`.

    Spark also applies the row number limit in each map task, so only each task's top rows are
    shuffled, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= size)
    return top_rows.withColumn("place", col("place").cast("bigint"))
