"""Row numbering, lag/lead and as-of joins for sequences that are too large for one task.

A window function processes each partition in a single task. Here, large sequences are globally
sorted and materialized instead. Each output file is one slice, and a summary with one row per
slice propagates row offsets and lag/lead values across slice boundaries. Because the slices are
files, row positions stay deterministic when a task is recomputed.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    rank,
    regexp_extract,
    row_number,
    struct,
    when,
)

from wavetally.functions.values import filled, named
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

# A single task can sort and scan this many rows of a key in well under a second.
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 10_000

AddNeighbours = Callable[[DataFrame, Column], DataFrame]

_SLICE = "_slice"
_INDEX = "_index"

# Spark names its output files part-<task>-<job id>-c<file index within the task>.
_PART_FILE_PATTERN = r"part-(\d+)-.*[-.]c(\d+)\."


def ascending(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last, matching the source database's ordering."""
    return [named(name).asc_nulls_last() for name in names]


def sort_ascending(rows: DataFrame, *names: str) -> DataFrame:
    """Sort the rows globally in ascending order, nulls last."""
    return rows.orderBy(*ascending(*names))


def number_rows(
    rows: DataFrame,
    order: Sequence[str] = (),
    within: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add 1-based row numbers per `within` group, by `order` or in arbitrary order if omitted."""
    if order:
        sorted_df = sort_ascending(rows, *within, *order)
    else:
        sorted_df = rows.sortWithinPartitions(*within) if within else rows
    return number_saved_rows(materialize(sorted_df, "slices"), within, name)


def number_saved_rows(
    parquet_df: DataFrame, within: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Number the rows of a DataFrame read directly from Parquet, in the order Spark wrote them.

    The rows of each `within` group must be contiguous in each file.
    """
    sliced = _with_slice_metadata(parquet_df)
    slice_stats = sliced.groupBy(*within, _SLICE).agg(
        count("*").alias("_rows"), F.min(_INDEX).alias("_first_index")
    )
    offset = _slice_row_offset(_cross_slice_window(within)) - col("_first_index") + 1
    offsets = slice_stats.select(*within, _SLICE, offset.alias("_offset"))
    if not within:
        # Safe to broadcast: one row per file is smaller than the scan's own file listing.
        offsets = broadcast(offsets)
    return join_lookup(sliced, offsets, [_SLICE, *within], nulls_match=True).select(
        (col("_offset") + col(_INDEX)).alias(name), *map(named, parquet_df.columns)
    )


def find_hot_keys(
    rows: DataFrame, key: str, hot_key_threshold: int = HOT_KEY_ROWS
) -> list:
    """Return the values of `key` with more than `hot_key_threshold` rows, most frequent first.

    The list only selects between two exact methods and is capped at `MAX_HOT_KEYS`. Any key beyond
    the cap holds at most 1 / `MAX_HOT_KEYS` of the rows and uses a regular window.
    """
    key_counts = (
        rows.filter(filled(key))
        .groupBy(key)
        .count()
        .filter(col("count") > hot_key_threshold)
    )
    return [row[0] for row in key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    hot_keys: Sequence = (),
) -> DataFrame:
    """Add the row number (`position`), lag (`before`) and lead (`after`) within each key.

    Lag and lead are the previous and next non-null `value` in `order`. Rows that tie on `order`
    must be exact duplicates and are deduplicated. Rows of `hot_keys` are distributed across tasks;
    the choice of hot keys does not affect the result.
    """
    return apply_with_neighbours(
        rows, key, order, hot_keys, lambda df, add_neighbours: add_neighbours(df, value)
    )


def apply_with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    hot_keys: Sequence,
    transform: Callable[[DataFrame, AddNeighbours], DataFrame],
) -> DataFrame:
    """Apply a `transform` that needs lag/lead several times, splitting off hot keys only once.

    `transform` receives the rows for a subset of keys and a `with_neighbours` equivalent for them.
    """
    add_windowed, add_sliced = (
        partial(fn, key, order)
        for fn in (_add_neighbours_windowed, _add_neighbours_sliced)
    )
    if not hot_keys:
        return transform(rows, add_windowed)
    is_hot = filled(key) & col(key).isin(list(hot_keys))
    regular_rows = rows.filter(~is_hot)
    hot_rows = rows.filter(is_hot).distinct()
    return transform(regular_rows, add_windowed).unionByName(
        transform(hot_rows, add_sliced)
    )


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tie_breaker: str,
    name: str,
    hot_keys: Sequence = (),
) -> DataFrame:
    """Join each row to its key's latest event at or before its time, as the struct `name`.

    Both tables must have the `key`, `time` and `tie_breaker` columns; rows equal in all three must
    be exact duplicates and are deduplicated. The tables are unioned into one timeline per key, so
    each row matches at most one event. A null key or time never matches.
    """
    has_key_and_time = filled(key, time)
    timeline = (
        rows.filter(has_key_and_time)
        .withColumn("_is_row", lit(True))
        .unionByName(
            events.filter(has_key_and_time).select(
                key,
                time,
                tie_breaker,
                lit(False).alias("_is_row"),
                struct("*").alias("_event"),
            ),
            allowMissingColumns=True,
        )
    )
    order = [time, "_is_row", tie_breaker]
    matched = with_neighbours(timeline, key, order, col("_event"), hot_keys).filter(
        "_is_row"
    )
    return matched.select(*rows.columns, col("before").alias(name)).unionByName(
        rows.filter(~has_key_and_time).distinct(), allowMissingColumns=True
    )


def _neighbour_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "position": row_number().over(window).cast("bigint"),
        "before": expr("lag(_value) IGNORE NULLS").over(window),
        "after": expr("lead(_value) IGNORE NULLS").over(window),
    }


def _add_neighbours_windowed(
    key: str, order: Sequence[str], rows: DataFrame, value: Column
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*ascending(*order))
    is_first_occurrence = row_number().over(window) == rank().over(window)
    deduped = (
        rows.withColumn("_original", is_first_occurrence)
        .filter("_original")
        .drop("_original")
    )
    return (
        deduped.withColumn("_value", value)
        .withColumns(_neighbour_columns(window))
        .drop("_value")
    )


def _add_neighbours_sliced(
    key: str, order: Sequence[str], rows: DataFrame, value: Column
) -> DataFrame:
    sorted_df = materialize(sort_ascending(rows, key, *order), "slices")
    sliced = _with_slice_metadata(sorted_df).withColumn("_value", value)
    non_null_index = when(filled("_value"), col(_INDEX))
    slice_stats = sliced.groupBy(key, _SLICE).agg(
        count("*").alias("_rows"),
        min_by("_value", non_null_index).alias("_first"),
        max_by("_value", non_null_index).alias("_last"),
    )
    cross_slice_window = _cross_slice_window([key])
    boundaries = slice_stats.select(
        key,
        _SLICE,
        _slice_row_offset(cross_slice_window).alias("_offset"),
        expr("lag(_last) IGNORE NULLS").over(cross_slice_window).alias("_before_slice"),
        expr("lead(_first) IGNORE NULLS")
        .over(cross_slice_window)
        .alias("_after_slice"),
    )
    local_neighbours = sliced.withColumns(
        _neighbour_columns(Window.partitionBy(key, _SLICE).orderBy(_INDEX))
    )
    # Slices are sorted by key, so `boundaries` has at most one row per file plus one per hot key.
    return local_neighbours.join(broadcast(boundaries), [key, _SLICE]).select(
        *map(named, rows.columns),
        (col("position") + col("_offset")).alias("position"),
        coalesce("before", "_before_slice").alias("before"),
        coalesce("after", "_after_slice").alias("after"),
    )


def _with_slice_metadata(parquet_df: DataFrame) -> DataFrame:
    return parquet_df.select(
        "*",
        col("_metadata.file_name").alias(_SLICE),
        col("_metadata.row_index").alias(_INDEX),
    )


def _cross_slice_window(within: Sequence[str]) -> WindowSpec:
    """Return a window over each group's files, in write order."""
    task_id, file_index = (
        regexp_extract(_SLICE, _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    return Window.partitionBy(*within).orderBy(task_id, file_index)


def _slice_row_offset(window: WindowSpec) -> Column:
    preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum("_rows").over(preceding_slices), lit(0))
