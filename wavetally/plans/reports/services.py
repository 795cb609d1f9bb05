"""The service report: current rows for selected waves, with and without cancelled payers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wavetally.operators.filters import (
    Waves,
    filter_since,
    filter_state,
    filter_waves,
    parse_waves,
)
from wavetally.operators.joins import exclude_not_in
from wavetally.sources.reports import ReportWriter, query_sheet, read_report
from wavetally.vocabulary import DETAIL_SHEET, QUERIES_SHEET, SUMMARY_SHEET
from wavetally.workspace import materialize

# SQL equivalents of the sheets. They are included in reports, and `bound_query` can run them as is.
SUMMARY_SQL = """
select s.*
from service_snapshots s
where s.wave_id in (:waves) and s.report_date >= :cutoff
"""
DETAIL_SQL = f"""{SUMMARY_SQL}and s.platce_id not in (
select j.id_platce
from payer_journal j
where j.stav = 'storno' and j.wave_id in (:waves) and j.report_date >= :cutoff
)
"""
SHEET_QUERIES = {DETAIL_SHEET: DETAIL_SQL, SUMMARY_SHEET: SUMMARY_SQL}


def effective_cutoff(services: DataFrame, as_of: date) -> date:
    """Return the cutoff for current rows: `as_of`, or the previous day if its load is missing.

    Rows from any wave mark the load as present. The fallback is limited to one day.
    """
    return cutoff_for(as_of, is_loaded=not filter_since(services, as_of).isEmpty())


def cutoff_for(as_of: date, is_loaded: bool) -> date:
    """Return `as_of` if its load has started, otherwise the previous day."""
    return as_of if is_loaded else as_of - timedelta(days=1)


def current_rows(df: DataFrame, waves: Waves, cutoff: date) -> DataFrame:
    """Filter snapshot or journal rows to `waves` on or after `cutoff`, keeping duplicates."""
    return filter_since(filter_waves(df, waves), cutoff)


def exclude_cancelled_payers(
    services: DataFrame, journal: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Exclude service rows whose payer is cancelled in `journal`, using SQL NOT IN semantics.

    A later state does not reverse a cancellation. A cancellation with a null payer could match any
    payer, so it excludes every row; a row with a null payer is kept only if there are no
    cancellations. With `within`, these rules apply separately to each group of those columns.
    """
    cancelled_payers = filter_state(journal).select(*within, "id_platce").distinct()
    # Materialize so Spark knows the size and broadcasts a short list instead of shuffling wide rows.
    cancelled_payers = materialize(cancelled_payers, "cancelled")
    return exclude_not_in(services, cancelled_payers, "platce_id", "id_platce", within)


def service_summary(services: DataFrame, waves: Waves, as_of: date) -> DataFrame:
    """Build the Souhrn (summary) sheet: all current service rows for `waves`, not aggregated."""
    waves = parse_waves(waves)
    return current_rows(services, waves, effective_cutoff(services, as_of))


def service_detail(
    services: DataFrame, journal: DataFrame, waves: Waves, as_of: date
) -> DataFrame:
    """Build the Detail sheet: Souhrn minus payers cancelled since the cutoff in any of `waves`."""
    waves = parse_waves(waves)
    cutoff = effective_cutoff(services, as_of)
    return exclude_cancelled_payers(
        current_rows(services, waves, cutoff), current_rows(journal, waves, cutoff)
    )


def build_report_sheets(
    current_services: DataFrame,
    current_journal: DataFrame,
    within: Sequence[str] = (),
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> dict[str, DataFrame]:
    """Build the three sheets from one source read, so they stay consistent during a load."""
    summary = keep(current_services, SUMMARY_SHEET)
    return {
        DETAIL_SHEET: exclude_cancelled_payers(summary, current_journal, within),
        SUMMARY_SHEET: summary,
        QUERIES_SHEET: query_sheet(summary.sparkSession, SHEET_QUERIES),
    }


@dataclass(frozen=True)
class ServiceReport:
    """The output path and cutoff date of a saved service report."""

    path: str
    cutoff: date

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read and union both data sheets, prepending `sheet` and `cutoff` columns."""
        detail, summary = (
            read_report(spark, self.path, sheet).select(
                lit(sheet).alias("sheet"), lit(self.cutoff).alias("cutoff"), "*"
            )
            for sheet in (DETAIL_SHEET, SUMMARY_SHEET)
        )
        return detail.unionByName(summary)


def save_service_report(
    services: DataFrame,
    journal: DataFrame,
    waves: Waves,
    as_of: date,
    out_dir: str,
    run_at: datetime | None = None,
    file_format: str = "parquet",
) -> ServiceReport:
    """Build the report with a single cutoff and save it alongside earlier runs in `out_dir`."""
    waves = parse_waves(waves)
    cutoff = effective_cutoff(services, as_of)
    current_tables = (current_rows(df, waves, cutoff) for df in (services, journal))
    return save_current_rows(*current_tables, cutoff, out_dir, run_at, file_format)


def save_current_rows(
    current_services: DataFrame,
    current_journal: DataFrame,
    cutoff: date,
    out_dir: str,
    run_at: datetime | None = None,
    file_format: str = "parquet",
) -> ServiceReport:
    """Save a report from rows already filtered by wave and cutoff."""
    writer = ReportWriter(
        current_services.sparkSession, out_dir, "service_report", run_at, file_format
    )
    sheets = build_report_sheets(current_services, current_journal, keep=writer.keep)
    return ServiceReport(writer.finish(sheets), cutoff)
