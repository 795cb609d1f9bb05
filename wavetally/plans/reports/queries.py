"""Entry points that run report jobs on a data directory. Output goes to a new working directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from wavetally.operators.filters import filter_before
from wavetally.operators.sequences import number_saved_rows
from wavetally.plans.exports.comparison import compare_exports
from wavetally.plans.reports import backfill, coverage, handover, requests, services
from wavetally.plans.reports.morning_runs import MorningRuns
from wavetally.plans.snapshots.changes import SERVICE_KEY
from wavetally.presets import REPORT_DAY, REPORT_WAVES, SPLIT_DAY
from wavetally.sources.tables import (
    JOURNAL,
    REQUESTS,
    SERVICES,
    WAVES,
    literal_table,
    read_table,
    read_tables,
)
from wavetally.sources.text_files import read_lines
from wavetally.vocabulary import CANCELLATIONS_SHEET, QUERIES_SHEET
from wavetally.workspace import generate_unique_path

FIRST_MORNING = date(2026, 2, 16)
LAST_MORNING = date(2026, 3, 16)
DETAIL_WAVES = f"{REPORT_WAVES},202603090001"


def effective_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff date for current service rows as of `LAST_MORNING`."""
    cutoff = services.effective_cutoff(
        read_table(spark, data_dir, SERVICES), LAST_MORNING
    )
    return literal_table(spark, [(LAST_MORNING, cutoff)], "as_of date, cutoff date")


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current service rows for `DETAIL_WAVES`, including cancelled payers."""
    snapshots = read_table(spark, data_dir, SERVICES)
    return services.service_summary(snapshots, DETAIL_WAVES, LAST_MORNING)


def service_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current service rows for `DETAIL_WAVES`, excluding cancelled payers."""
    snapshots, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    return services.service_detail(snapshots, journal, DETAIL_WAVES, LAST_MORNING)


def service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the service report and read back the rows of its two data sheets."""
    snapshots, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    out_dir = generate_unique_path(spark, "reports")
    report = services.save_service_report(
        snapshots, journal, REPORT_WAVES, REPORT_DAY, out_dir
    )
    return report.rows(spark)


def compare_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save end-of-day service reports for two dates and compare them."""
    tables = read_tables(spark, data_dir, SERVICES, JOURNAL)
    out_dir = generate_unique_path(spark, "reports")

    def save_end_of_day_report(day: date) -> str:
        tables_as_of = (
            filter_before(df, day + timedelta(days=1), "loaded_at") for df in tables
        )
        return services.save_service_report(
            *tables_as_of, REPORT_WAVES, day, out_dir
        ).path

    old_path, new_path = map(save_end_of_day_report, (SPLIT_DAY, REPORT_DAY))
    return compare_exports(
        spark, old_path, new_path, out_dir, keys=SERVICE_KEY
    ).findings(spark)


def wave_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wave ids and descriptions, sorted by id."""
    return handover.wave_catalog(read_table(spark, data_dir, WAVES))


def wave_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wave catalog as a text file and read back its lines."""
    waves = read_table(spark, data_dir, WAVES)
    path = handover.export_wave_catalog(waves, generate_unique_path(spark, "catalog"))
    wave_id = regexp_extract("line_text", r"\A\((-?\d+),", 1).cast("bigint")
    return read_lines(spark, path).select("line_no", wave_id.alias("id"), "line_text")


def wave_workbooks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each wave's service report as workbooks and return their control totals."""
    snapshots, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    out_dir = generate_unique_path(spark, "handover")
    export_dir = handover.export_wave_workbooks(snapshots, journal, REPORT_DAY, out_dir)
    return handover.wave_workbook_totals(spark, export_dir)


def excluded_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payers excluded from each wave's Detail sheet, with the reason."""
    return coverage.excluded_services(
        *read_tables(spark, data_dir, SERVICES, JOURNAL), REPORT_DAY
    )


def wave_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each wave's report as fresh, fallback, stale or empty."""
    return coverage.wave_freshness(
        *read_tables(spark, data_dir, SERVICES, WAVES), REPORT_DAY
    )


def detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the Detail sheet for every wave and day, and return totals for each."""
    store = backfill.detail_store(spark, generate_unique_path(spark, "detail"))
    return backfill.backfill_detail(
        *read_tables(spark, data_dir, SERVICES, JOURNAL), store
    )


def report_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed wave list, date and validation status."""
    return requests.check_requests(*read_tables(spark, data_dir, REQUESTS, WAVES))


def report_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff and sheet row counts for each requested report."""
    tables = read_tables(spark, data_dir, REQUESTS, SERVICES, JOURNAL)
    return requests.size_requested_reports(*tables)


def scheduled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute a month of morning runs and return their ledger entries."""
    snapshots, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    runs = MorningRuns(spark, generate_unique_path(spark, "mornings"), REPORT_WAVES)
    return runs.catch_up(snapshots, journal, FIRST_MORNING, LAST_MORNING)
