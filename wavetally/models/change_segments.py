"""Find a short rule list describing the segments where snapshot differences are concentrated."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    log,
    quote,
    struct,
    try_divide,
    when,
)

from wavetally.functions.aggregates import sum_counts
from wavetally.functions.values import filled
from wavetally.plans.daily import daily_services, align_consecutive_days, snapshot_days
from wavetally.plans.snapshots.changes import content_columns
from wavetally.workspace import materialize

_SERVICE_ATTRIBUTES = ("wave_id", "service_type", "tariff", "service_state")
ATTRIBUTES = ("report_day", *_SERVICE_ATTRIBUTES)
CHANGE_TYPES = ("new_services", "missing_services", "changed_services")

_CATCH_ALL_LABEL = "all others"

# Minimum log-likelihood gain per condition, high enough that noise almost never reaches it.
_GAIN_PER_CONDITION = 12


def change_segments(
    services: DataFrame, max_rules: int = 6, max_conditions: int = 3
) -> DataFrame:
    """Rules such as `report_day = '2026-03-01' and service_type = 'TV'`, strongest first.

    Every service is compared with itself in the previous snapshot. Each rule is the segment whose
    rate of differences stands out most among the comparisons that no earlier rule covers, and a
    last row holds the rest, so the rows add up. The search runs on counts per attribute values.
    """
    counts = _count_comparisons_by_attributes(services).withColumn(
        "rules", _matching_rules(max_conditions)
    )
    counts = materialize(counts, "segments")
    total_compared, total_differing = counts.agg(
        sum_counts("compared"), sum_counts("differing")
    ).first()

    rules: list[str] = []
    remaining_compared = total_compared
    remaining_differing = total_differing
    while len(rules) < max_rules and remaining_differing:
        remaining = counts.filter(
            ~arrays_overlap("rules.rule", lit(rules).cast("array<string>"))
        )
        best = _find_best_segment(remaining, remaining_compared, remaining_differing)
        if best is None:
            break
        rules.append(best["rule"])
        remaining_compared -= best["compared"]
        remaining_differing -= best["differing"]

    ordered_rules = lit([*rules, _CATCH_ALL_LABEL])
    first_rule = array_intersect(
        ordered_rules, array_append("rules.rule", _CATCH_ALL_LABEL)
    )[0]
    rate = col("differing") / col("compared")
    return (
        counts.withColumn("rule", first_rule)
        .groupBy(array_position(ordered_rules, col("rule")).alias("rule_no"), "rule")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("compared", "differing", *CHANGE_TYPES)
            )
        )
        .withColumn("difference_rate", rate)
        .withColumn("lift", try_divide(rate * total_compared, lit(total_differing)))
        .withColumn(
            "share_of_differences", try_divide("differing", lit(total_differing))
        )
    )


def _count_comparisons_by_attributes(services: DataFrame) -> DataFrame:
    """Count comparisons and changes per attribute combination, preferring pre-change values."""
    daily = daily_services(services, content_columns(services))
    reference_row = coalesce("old_row", "new_row")
    change_flags = (
        ~filled("old_row"),
        ~filled("new_row"),
        col("old_row") != col("new_row"),
    )
    return (
        align_consecutive_days(daily, snapshot_days(services))
        .groupBy(
            "report_day",
            *(reference_row[name].alias(name) for name in _SERVICE_ATTRIBUTES),
        )
        .agg(
            count("*").alias("compared"),
            *(
                count_if(flag).alias(name)
                for name, flag in zip(CHANGE_TYPES, change_flags, strict=True)
            ),
        )
        .withColumn("differing", sum(map(col, CHANGE_TYPES)))
    )


def _matching_rules(max_conditions: int) -> Column:
    """Build an array of all rules matching a row's attributes, each with its `conditions` count."""
    conditions = [
        coalesce(
            concat(lit(f"{name} = "), quote(col(name).cast("string"))),
            lit(f"{name} is null"),
        )
        for name in ATTRIBUTES
    ]
    return array(
        *(
            struct(
                concat_ws(" and ", *subset).alias("rule"), lit(size).alias("conditions")
            )
            for size in range(1, max_conditions + 1)
            for subset in combinations(conditions, size)
        )
    )


def _find_best_segment(
    counts: DataFrame, total_compared: int, total_differing: int
) -> Row | None:
    """Return the above-average segment with the best penalized log-likelihood gain, if positive."""
    segments = (
        counts.select(inline("rules"), "compared", "differing")
        .groupBy("rule", "conditions")
        .agg(F.sum("compared").alias("compared"), F.sum("differing").alias("differing"))
    )
    compared = col("compared")
    differing = col("differing")
    gain = (
        _log_likelihood(differing, compared)
        + _log_likelihood(total_differing - differing, total_compared - compared)
        - _log_likelihood(lit(total_differing), lit(total_compared))
        - col("conditions") * _GAIN_PER_CONDITION
    )
    above_average = segments.filter(
        differing / compared > total_differing / total_compared
    ).withColumn("gain", gain)
    best = above_average.orderBy(desc("gain"), "rule").first()
    return best if best and best["gain"] > 0 else None


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
