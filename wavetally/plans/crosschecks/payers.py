"""Payer reconciliation between the service snapshots and the journal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from wavetally.functions.text import clean_reference
from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup
from wavetally.plans.crosschecks.states import rename_payer_key
from wavetally.plans.daily import filter_dated_rows
from wavetally.vocabulary import REFERENCE_COLUMNS
from wavetally.workspace import materialize


def _union_payer_rows(
    services: DataFrame, journal: DataFrame, *columns: str
) -> DataFrame:
    """Union the rows with a payer ID from both sources, flagging the source with `in_journal`."""
    service_rows, journal_rows = (
        df.filter(filled("platce_id")).select("platce_id", *columns)
        for df in (services, rename_payer_key(journal))
    )
    return service_rows.withColumn("in_journal", lit(False)).union(
        journal_rows.withColumn("in_journal", lit(True))
    )


def source_mismatches(services: DataFrame, journal: DataFrame) -> DataFrame:
    """Return, per day, payers that appear in only one source or have no wave common to both.

    Days on which an entire source is missing are excluded, as they say nothing about any one payer.
    """
    payer_rows = filter_dated_rows(
        _union_payer_rows(services, journal, "wave_id", "report_date")
    )
    in_journal = col("in_journal")
    wave = col("wave_id")
    complete_days = (
        payer_rows.groupBy("report_day")
        .agg((bool_or(in_journal) & bool_or(~in_journal)).alias("in_both"))
        .filter("in_both")
    )
    wave_counts = payer_rows.groupBy("report_day", "platce_id", "wave_id").agg(
        count_if(~in_journal).alias("service_rows"),
        count_if(in_journal).alias("journal_rows"),
    )
    has_services = col("service_rows") > 0
    has_entries = col("journal_rows") > 0
    payers = wave_counts.groupBy("report_day", "platce_id").agg(
        F.sum("service_rows").alias("service_rows"),
        F.sum("journal_rows").alias("journal_rows"),
        F.min(when(has_services, wave)).alias("service_wave"),
        F.min(when(has_entries, wave)).alias("journal_wave"),
        bool_or(has_services & has_entries & wave.isNotNull()).alias("common_wave"),
    )
    mismatch_type = (
        when(~has_entries, "no_journal")
        .when(~has_services, "no_services")
        .otherwise("other_wave")
    )
    # Safe to broadcast: at most one row per calendar day.
    mismatched = payers.filter("NOT common_wave").join(
        broadcast(complete_days), "report_day"
    )
    return mismatched.select(
        "report_day",
        "platce_id",
        mismatch_type.alias("problem"),
        "service_rows",
        "journal_rows",
        "service_wave",
        "journal_wave",
    )


def reference_conflicts(services: DataFrame, journal: DataFrame) -> DataFrame:
    """Return payers with inconsistent customer references or an account shared with another payer.

    The reports take a payer's references from an arbitrary row and group cancellations by them,
    which is correct only for payers that are not listed here.
    """
    raw_references = (
        _union_payer_rows(services, journal, *REFERENCE_COLUMNS)
        .drop("in_journal")
        .distinct()
    )
    customer = clean_reference(col("cu_ref_no"))
    references = materialize(
        raw_references.select(
            "platce_id",
            when(customer.isNotNull(), col("cu_ref_no")).alias("spelling"),
            customer.alias("customer"),
            clean_reference(col("ca_ref_no")).alias("account"),
        ),
        "references",
    )
    shared_accounts = (
        references.groupBy("account")
        .agg((F.min("platce_id") != F.max("platce_id")).alias("shared"))
        .filter("shared")
    )
    return (
        join_lookup(references, shared_accounts, ["account"], "left")
        .groupBy("platce_id")
        .agg(
            count_distinct("spelling").alias("spellings"),
            count_distinct("customer").alias("customers"),
            count_distinct("account").alias("accounts"),
            count_distinct(when(col("shared"), col("account"))).alias(
                "shared_accounts"
            ),
        )
        .filter("spellings > 1 OR shared_accounts > 0")
    )
