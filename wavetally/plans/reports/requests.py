"""Validation, auditing and report row counts for user-entered report requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    lit,
    size,
    to_date,
    when,
)

from wavetally.functions.aggregates import sum_counts
from wavetally.functions.dates import (
    format_report_date,
    parse_report_date,
    previous_day,
    run_stamp,
)
from wavetally.functions.text import flatten_text, is_id, split_id_list
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_state
from wavetally.operators.joins import join_lookup
from wavetally.plans.daily import filter_dated_rows
from wavetally.workspace import materialize


def query_audit(requests: DataFrame) -> DataFrame:
    """Return each run's timestamp, sheet name and single-line SQL, with bind markers intact."""
    return requests.select(
        "request_id",
        run_stamp(col("requested_at")).alias("run_stamp"),
        col("query_name").alias("dotaz"),
        flatten_text(col("query_text")).alias("sql_text"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into `wave_items`, `as_of`, the first error (`fault`) and `waves` if valid."""
    raw_date = col("as_of_text")
    as_of = when(raw_date.isNull(), to_date("requested_at")).otherwise(
        parse_report_date(raw_date)
    )
    validation_error = (
        when(size("wave_items") == 0, "no_waves")
        .when(~forall("wave_items", is_id), "bad_wave")
        .when(col("as_of").isNull(), "bad_date")
    )
    wave_ids = array_distinct(col("wave_items").try_cast("array<bigint>"))
    return (
        requests.select(
            "request_id",
            split_id_list(col("wave_list")).alias("wave_items"),
            as_of.alias("as_of"),
        )
        .withColumn("fault", validation_error)
        .withColumn("waves", when(col("fault").isNull(), wave_ids))
    )


def check_requests(requests: DataFrame, waves: DataFrame) -> DataFrame:
    """Validate each request and return its parsed values, with `status` 'ok' if it can run."""
    parsed = parse_requests(requests)
    unknown_wave_requests = (
        parsed.select("request_id", explode("waves").alias("id"))
        .join(waves, "id", "anti")
        .select("request_id", lit("unknown_wave").alias("unknown"))
        .distinct()
    )
    return parsed.join(unknown_wave_requests, "request_id", "left").select(
        "request_id",
        "wave_items",
        "as_of",
        format_report_date(previous_day(col("as_of"))).alias("fallback_text"),
        coalesce("fault", "unknown", lit("ok")).alias("status"),
    )


def size_requested_reports(
    requests: DataFrame, services: DataFrame, journal: DataFrame
) -> DataFrame:
    """Compute the cutoff and the Souhrn and Detail row counts for each well-formed request.

    Requests are joined to aggregates, never to individual service rows. Souhrn sums the counts per
    wave and day, and Detail subtracts the rows of the small set of cancelled payers.
    """
    services = filter_dated_rows(services)
    daily_counts = materialize(
        services.groupBy("wave_id", "report_day").agg(
            count("*").alias("rows"), count("platce_id").alias("rows_with_payer")
        ),
        "volumes",
    )
    last_day = daily_counts.agg(F.max("report_day")).scalar()
    as_of = col("as_of")
    cutoff = when(last_day >= as_of, as_of).otherwise(previous_day(as_of))
    request_waves = materialize(
        parse_requests(requests).select(
            "request_id",
            cutoff.alias("cutoff"),
            "waves",
            explode("waves").alias("wave_id"),
        ),
        "requests",
    )
    summary_counts = (
        join_lookup(
            request_waves,
            daily_counts,
            ["wave_id"],
            "left",
            also=expr("report_day >= cutoff"),
        )
        .groupBy("request_id", "cutoff")
        .agg(
            sum_counts("rows").alias("summary_rows"),
            sum_counts("rows_with_payer").alias("rows_with_payer"),
        )
    )
    detail_rows = (
        when(col("blocked").isNull(), col("summary_rows"))
        .when(col("blocked"), 0)
        .otherwise(col("rows_with_payer") - col("cancelled_rows"))
    )
    return summary_counts.join(
        _count_cancelled_rows(request_waves, services, journal), "request_id", "left"
    ).select("request_id", "cutoff", "summary_rows", detail_rows.alias("detail_rows"))


def _count_cancelled_rows(
    request_waves: DataFrame, services: DataFrame, journal: DataFrame
) -> DataFrame:
    """For each request with cancellations, count cancelled payers' rows and flag any null payer."""
    cancellations = materialize(
        filter_dated_rows(filter_state(journal), "wave_id")
        .groupBy("wave_id", col("id_platce").alias("platce_id"))
        .agg(F.max("report_day").alias("last_cancelled")),
        "cancelled",
    )
    cancelled_payers = (
        join_lookup(
            cancellations,
            request_waves,
            ["wave_id"],
            also=expr("last_cancelled >= cutoff"),
        )
        .select("request_id", "cutoff", "waves", "platce_id")
        .distinct()
        .withColumn("wave_id", explode("waves"))
    )
    # Spark pushes this semi join below the aggregation whenever it can broadcast the payers.
    payer_counts = services.groupBy("platce_id", "wave_id", "report_day").count()
    cancelled_counts = join_lookup(payer_counts, cancellations, ["platce_id"], "semi")
    is_current = expr("report_day >= cutoff")
    return (
        join_lookup(
            cancelled_payers,
            cancelled_counts,
            ["platce_id", "wave_id"],
            "left",
            also=is_current,
        )
        .groupBy("request_id")
        .agg(
            sum_counts("count").alias("cancelled_rows"),
            bool_or(~filled("platce_id")).alias("blocked"),
        )
    )
