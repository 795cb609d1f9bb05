"""File exports for consumers outside Spark: wave catalog, per-wave workbooks and CSV history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_distinct, count_if, length, lit
from pyspark.sql.types import DataType, DecimalType, LongType, StringType

from wavetally.functions.aggregates import sum_counts, sum_money
from wavetally.functions.text import tuple_text
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_since
from wavetally.operators.sequences import sort_ascending
from wavetally.plans.reports.services import effective_cutoff, build_report_sheets
from wavetally.sources.csv_files import write_csv
from wavetally.sources.reports import mark_complete, run_name
from wavetally.sources.stored import partition_name
from wavetally.sources.text_files import write_text_file
from wavetally.sources.trees import list_tree
from wavetally.sources.workbook_sink import DATA_ROWS_PER_SHEET, write_workbooks
from wavetally.sources.workbooks import (
    get_cell_by_header,
    cell_value,
    decode_sheets,
    header_pattern,
    is_data_row,
    assert_readable,
)
from wavetally.vocabulary import DETAIL_SHEET, SUMMARY_SHEET


def wave_catalog(waves: DataFrame) -> DataFrame:
    """Return wave ids and descriptions, sorted by id."""
    return sort_ascending(waves.select("id", "description"), "id")


def export_wave_catalog(waves: DataFrame, out_dir: str) -> str:
    """Overwrite `waves.txt` with one (id, description) line per wave and return its path."""
    path = f"{out_dir}/waves.txt"
    write_text_file(
        waves, tuple_text(col("id"), col("description")), path, order_by=["id"]
    )
    return path


def export_wave_workbooks(
    services: DataFrame,
    journal: DataFrame,
    as_of: date,
    out_dir: str,
    run_at: datetime | None = None,
    rows_per_sheet: int = DATA_ROWS_PER_SHEET,
) -> str:
    """Write a separate service report per wave as workbooks and return the run directory."""
    spark = services.sparkSession
    cutoff = effective_cutoff(services, as_of)
    sheets = build_report_sheets(
        filter_since(services, cutoff).filter(filled("wave_id")),
        filter_since(journal, cutoff),
        within=["wave_id"],
    )
    name = run_name(spark, out_dir, "wave_report", run_at)
    export_dir = f"{out_dir}/{name}"
    write_workbooks(
        sheets, export_dir, name, by="wave_id", rows_per_sheet=rows_per_sheet
    )
    mark_complete(spark, export_dir)
    return export_dir


def wave_workbook_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute control totals per wave and sheet by reading back the exported workbooks."""
    files = list_tree(spark, export_dir)

    def read_cell(header: str, data_type: DataType):
        return cell_value(get_cell_by_header(col("cells"), header), data_type)

    metric_headers = header_pattern("platce_id", "fee", "note")
    sheet_rows = decode_sheets(
        files, [DETAIL_SHEET, SUMMARY_SHEET], metric_headers
    ).filter(assert_readable())
    totals = sheet_rows.groupBy("folder", "sheet").agg(
        count_if(is_data_row()).alias("data_rows"),
        count_distinct(read_cell("platce_id", LongType())).alias("payers"),
        sum_money(read_cell("fee", DecimalType(12, 2))).alias("fee_total"),
        sum_counts(length(read_cell("note", StringType()))).alias("note_chars"),
    )
    return totals.select(
        col("folder").cast("bigint").alias("wave_id"),
        *totals.columns[1:],
        concat(lit(f"{export_dir}/"), "folder").alias("location"),
    )


def export_service_history(
    services: DataFrame, out_dir: str, run_at: datetime | None = None
) -> str:
    """Write all service rows as CSV, partitioned by wave, and return the run directory.

    The files keep the `wave_id` column, so each is self-contained. No shuffle is needed.
    """
    export_dir = f"{out_dir}/{run_name(services.sparkSession, out_dir, 'service_history', run_at)}"
    write_csv(
        services.withColumn("wave", partition_name(col("wave_id"))), export_dir, "wave"
    )
    return export_dir
