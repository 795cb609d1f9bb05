"""The migration sign-off report: the outcome of every planned and unplanned payer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wavetally.functions.values import filled
from wavetally.operators.grouping import latest_by
from wavetally.operators.sequences import sort_ascending
from wavetally.plans.crosschecks.states import rename_payer_key
from wavetally.sources.reports import write_report
from wavetally.vocabulary import CANCELLED, DONE
from wavetally.workspace import materialize

PAYERS_TABLE = "payers"
TOTALS_TABLE = "totals"


def payer_outcomes(
    plan: DataFrame, journal: DataFrame, services: DataFrame
) -> DataFrame:
    """Return one row per payer in the last pre-migration export, the journal or the snapshots.

    The `outcome` is the first match among 'unplanned', 'lost' (in neither source), 'untracked'
    (not in the journal), 'done', 'cancelled' and 'unfinished'. Undated rows are ignored. Each
    table is aggregated to one row per payer before the join.
    """
    is_valid = filled("platce_id", "report_date")
    plan_by_payer = plan.filter(filled("platce_id")).groupBy("platce_id")
    latest_entries = latest_by(
        rename_payer_key(journal).filter(is_valid), ["platce_id"], ["wave_id", "stav"]
    )
    services_by_payer = services.filter(is_valid).groupBy("platce_id")
    payers = (
        plan_by_payer.agg(
            F.min("wave_id").alias("planned_wave"), lit(True).alias("planned")
        )
        .join(latest_entries.withColumn("tracked", lit(True)), "platce_id", "full")
        .join(
            services_by_payer.agg(F.max("report_date").alias("last_service")),
            "platce_id",
            "full",
        )
    )
    outcome = (
        when(~filled("planned"), "unplanned")
        .when(~filled("tracked") & ~filled("last_service"), "lost")
        .when(~filled("tracked"), "untracked")
        .when(col("stav") == DONE, "done")
        .when(col("stav") == CANCELLED, "cancelled")
        .otherwise("unfinished")
    )
    final_wave = col("wave_id").alias("final_wave")
    return payers.select(
        "platce_id",
        "planned_wave",
        final_wave,
        "stav",
        "last_service",
        outcome.alias("outcome"),
    )


def save_signoff(
    plan: DataFrame,
    journal: DataFrame,
    services: DataFrame,
    out_dir: str,
    run_at: datetime | None = None,
    file_format: str = "parquet",
) -> str:
    """Write payer outcomes and counts per planned wave and outcome, and return the report path."""
    payers = materialize(payer_outcomes(plan, journal, services), "outcomes")
    group_keys = ("planned_wave", "outcome")
    totals = sort_ascending(
        payers.groupBy(*group_keys).agg(count("*").alias("payers")), *group_keys
    )
    tables = {PAYERS_TABLE: payers, TOTALS_TABLE: totals}
    return write_report(tables, out_dir, "migration_signoff", run_at, file_format)
