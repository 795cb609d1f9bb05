"""Standalone queries that apply each column function to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode, split

from wavetally.functions import dates, text
from wavetally.sources.tables import (
    JOURNAL,
    JOURNAL_LINES,
    NEW_EXPORT,
    SERVICES,
    WORKBOOK_FILES,
    read_table,
)
from wavetally.sources.workbooks import WORKBOOK_EXTENSIONS


def parse_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each journal line's date field as both a date and a timestamp."""
    raw_date = get(split("line_text", ";"), 4)
    return read_table(spark, data_dir, JOURNAL_LINES).select(
        "file_name",
        "line_no",
        dates.parse_report_date(raw_date).alias("day"),
        dates.parse_report_time(raw_date).alias("moment"),
    )


def format_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each journal row's report date as dd-MM-yyyy."""
    formatted_date = dates.format_report_date(col("report_date"))
    return read_table(spark, data_dir, JOURNAL).select(
        "report_id", formatted_date.alias("day_text")
    )


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each service row's load timestamp for use in a file name."""
    stamp = dates.run_stamp(col("loaded_at"))
    return read_table(spark, data_dir, SERVICES).select(
        "report_id", stamp.alias("run_stamp")
    )


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service row's fallback date, used when its report date has no data."""
    fallback_date = dates.previous_day(col("report_date"))
    return read_table(spark, data_dir, SERVICES).select(
        "report_id", fallback_date.alias("fallback_day")
    )


def split_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each exported payer's comma-separated list of additional service types."""
    items = posexplode(text.split_id_list(col("typy_dalsich")))
    return read_table(spark, data_dir, NEW_EXPORT).select(
        "platce_id", items.alias("place", "item")
    )


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each service note to a single line."""
    single_line = text.flatten_text(col("note"))
    return read_table(spark, data_dir, SERVICES).select(
        "report_id", single_line.alias("note")
    )


def name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived files as workbooks or spreadsheet lock files based on their names."""
    file_name = col("file_name")
    return read_table(spark, data_dir, WORKBOOK_FILES).select(
        "folder",
        file_name,
        text.name_matches(file_name, suffixes=WORKBOOK_EXTENSIONS).alias("is_workbook"),
        text.name_matches(file_name, contains=["~$"]).alias("is_lock_file"),
    )


def tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each service row's report ID, payer ID and note as a Python tuple literal."""
    line = text.tuple_text(col("report_id"), col("platce_id"), col("note"))
    return read_table(spark, data_dir, SERVICES).select(line.alias("line_text"))
