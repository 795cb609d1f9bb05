"""Column profiling for service snapshots: nulls, cardinality, drift and candidate keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from wavetally.functions.aggregates import sum_counts
from wavetally.functions.dates import report_day
from wavetally.functions.values import any_of, named
from wavetally.operators.columns import columns_except
from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import HOT_KEY_ROWS
from wavetally.plans.daily import filter_dated_rows, daily_window
from wavetally.session import task_count
from wavetally.sources.tables import literal_table
from wavetally.workspace import materialize

CATEGORICAL_COLUMNS = (
    "service_type",
    "service_state",
    "status_reason",
    "tariff",
    "fee",
)
ID_COLUMNS = ("report_id", "service_id", "platce_id", "cu_ref_no", "ca_ref_no")
KEY_CANDIDATES = ("ca_ref_no", "cu_ref_no", "platce_id", "service_id", "service_type")

# Without skew, a bucket holds a small fraction of a task's rows, so hot keys are easy to detect.
BUCKETS_PER_TASK = 100


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count `rows` per group, column name (`sloupec`) and value in a single scan.

    Values are stored in one `value_<type>` column per data type to avoid casting them to strings.
    Each row counts once, or is weighted by `weight_col` if given.
    """
    types = {name: df.schema[name].dataType.simpleString() for name in columns}
    distinct_types = dict.fromkeys(types.values())
    stack_args = []
    # Tasks hold a grouping key per value, so keep it small: a column index and only the types used.
    for index, name in enumerate(columns):
        stack_args.append(lit(index))
        stack_args.extend(
            named(name) if types[name] == t else lit(None).cast(t)
            for t in distinct_types
        )
    stacked_cols = ["sloupec", *(f"value_{dtype}" for dtype in distinct_types)]
    base_cols, count_expr = (
        ([*group_cols, weight_col], F.sum(weight_col))
        if weight_col
        else (group_cols, count("*"))
    )
    stacked = df.select(
        *base_cols, stack(lit(len(columns)), *stack_args).alias(*stacked_cols)
    )
    counts = stacked.groupBy(*group_cols, *map(named, stacked_cols)).agg(
        count_expr.alias("rows")
    )
    return counts.withColumn("sloupec", get(lit(list(columns)), "sloupec"))


def _value_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name.startswith("value_")]


def column_profile(
    services: DataFrame, id_cols: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per day and column.

    The `id_cols` are nearly unique within a day. Each is scanned and aggregated separately so that
    no task holds the values of several high-cardinality columns. All other columns share one scan.
    """
    columns = columns_except(services, ["report_day"])
    df = services.withColumn("report_day", report_day())
    batches = [[name] for name in columns if name in id_cols]
    batches.append([name for name in columns if name not in id_cols])
    return reduce(
        DataFrame.union, (_profile_columns(df, batch) for batch in batches if batch)
    )


def _profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = value_counts(df, ["report_day"], columns)
    has_value = any_of(named(name).isNotNull() for name in _value_columns(counts))
    length = F.length("value_string") if "value_string" in counts.columns else lit(None)
    return counts.groupBy("report_day", "sloupec").agg(
        F.sum("rows").alias("row_count"),
        sum_counts(when(~has_value, col("rows"))).alias("null_rows"),
        count_if(has_value).alias("distinct_values"),
        F.max(length.cast("bigint")).alias("max_length"),
    )


def distribution_drift(
    services: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift (0 to 1) between a wave's consecutive snapshots.

    Drift is the total variation distance. Increases and decreases in share cancel out, so it is
    enough to sum the increases for current values; values that disappeared need no row.
    """
    snapshot_keys = ["wave_id", "report_day"]
    deduplicated = (
        filter_dated_rows(services, "wave_id")
        .select("report_id", *snapshot_keys, *columns)
        .distinct()
    )
    counts = materialize(
        value_counts(deduplicated, snapshot_keys, columns), "value-counts"
    )
    snapshot_totals = (
        counts.filter(col("sloupec") == columns[0])
        .groupBy(*snapshot_keys)
        .agg(F.sum("rows").alias("snapshot_rows"))
        .withColumn("previous_day", lag("report_day").over(daily_window("wave_id")))
    )
    value_window = daily_window(
        "wave_id", "sloupec", *map(named, _value_columns(counts))
    )
    share = col("rows") / col("snapshot_rows")
    in_previous_snapshot = lag("report_day").over(value_window) == col("previous_day")
    shares = join_lookup(counts, snapshot_totals, snapshot_keys).withColumn(
        "previous_share", when(in_previous_snapshot, lag(share).over(value_window))
    )
    share_increase = greatest(share - coalesce("previous_share", lit(0.0)), lit(0.0))
    return (
        shares.filter("previous_day IS NOT NULL")
        .groupBy(*snapshot_keys, "sloupec", "previous_day")
        .agg(
            least(F.sum(share_increase), lit(1.0)).alias("drift"),
            count_if(col("previous_share").isNull()).alias("unseen_values"),
        )
    )


def key_discovery(
    services: DataFrame,
    columns: Sequence[str] = KEY_CANDIDATES,
    grain_col: str = "service_id",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Measure the uniqueness of each one- and two-column candidate key per report timestamp.

    A candidate with few `null_rows` and no `clashing_rows` is a reliable key for comparisons.
    Candidates without `grain_col`, the finest-grained column, are counted from rows pre-aggregated
    on the other columns. `hot_key_rows` only affects skew handling; the counts are always exact.
    """
    candidates = [*combinations(columns, 1), *combinations(columns, 2)]
    deduplicated = (
        filter_dated_rows(services)
        .select("report_id", "report_date", *columns)
        .distinct()
    )
    coarse_cols = [name for name in columns if name != grain_col]
    coarse_counts = deduplicated.groupBy("report_date", *coarse_cols).count()
    batches = [
        (coarse_counts, lead_col, coarse_cols[i + 1 :])
        for i, lead_col in enumerate(coarse_cols)
    ]
    if grain_col in columns:
        batches.append(
            (deduplicated.withColumn("count", lit(1)), grain_col, coarse_cols)
        )
    hot_buckets = _find_hot_buckets(
        deduplicated,
        [lead_col for _, lead_col, pair_cols in batches if pair_cols],
        hot_key_rows,
    )
    key_counts = reduce(
        DataFrame.union,
        (
            _count_candidate_key_values(*batch, columns, hot_buckets)
            for batch in batches
        ),
    )
    group_size = when(~col("has_null"), col("rows"))
    key_stats = key_counts.groupBy("candidate").agg(
        F.sum(when(col("has_null"), col("rows"))).alias("null_rows"),
        count(group_size).alias("key_values"),
        F.sum(when(group_size > 1, group_size)).alias("clashing_rows"),
        F.max(group_size).alias("largest_group"),
    )
    candidate_names = literal_table(
        services.sparkSession, zip(map(",".join, candidates)), "candidate string"
    )
    return candidate_names.join(key_stats, "candidate", "left").fillna(0)


def _count_candidate_key_values(
    df: DataFrame,
    lead_col: str,
    pair_cols: Sequence[str],
    columns: Sequence[str],
    hot_buckets: DataFrame,
) -> DataFrame:
    """Count `rows` per `candidate`, key value and report timestamp.

    The candidates are `lead_col` alone and paired with each of `pair_cols`. Repartitioning by the
    lead column co-locates all their groups, so aggregation needs no further shuffle. Rows in
    `hot_buckets`, too many for one task, are instead partially aggregated and then shuffled.
    """
    keys, candidate_cols, subsets = (
        ["report_date", lead_col],
        [lead_col, *pair_cols],
        [df],
    )
    if pair_cols:
        bucketed = df.withColumn("_bucket", _bucket(df, lead_col))
        # Safe to broadcast: at most one row per bucket, regardless of table size.
        flagged = join_lookup(
            bucketed, broadcast(hot_buckets), ["_bucket"], "left", nulls_match=True
        )
        # Each candidate can produce a group per row, so scale partitions with the candidate count.
        num_partitions = task_count(df.sparkSession) * ceil(len(candidate_cols) / 2)
        is_hot = col("_bucket_rows").isNotNull()
        subsets = [
            flagged.filter(~is_hot).repartition(num_partitions, *keys),
            flagged.filter(is_hot),
        ]
    counts = reduce(
        DataFrame.union,
        (value_counts(subset, keys, candidate_cols, "count") for subset in subsets),
    )
    name_parts = (
        when(lit(name).isin(lead_col, col("sloupec")), name) for name in columns
    )
    has_pair_value = any_of(
        named(name).isNotNull() for name in _value_columns(counts.drop(lead_col))
    )
    return counts.select(
        concat_ws(",", *name_parts).alias("candidate"),
        (col(lead_col).isNull() | ~has_pair_value).alias("has_null"),
        "rows",
    )


def _bucket(df: DataFrame, column: str) -> Column:
    num_buckets = task_count(df.sparkSession) * BUCKETS_PER_TASK
    return pmod(xxhash64("report_date", column), lit(num_buckets))


def _find_hot_buckets(
    df: DataFrame, columns: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Find hash buckets where a value may exceed `hot_key_rows` rows for one report timestamp.

    Counting per bucket catches every hot key without keeping a counter per value.
    """
    buckets = explode(array(*(_bucket(df, name) for name in columns))).alias("_bucket")
    bucket_counts = (
        df.select(buckets).groupBy("_bucket").agg(count("*").alias("_bucket_rows"))
    )
    return bucket_counts.filter(col("_bucket_rows") > hot_key_rows)
