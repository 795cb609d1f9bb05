"""Run each source and sink on full tables in a data directory. Sinks read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavetally.functions.text import tuple_text
from wavetally.sources import bound_sql, text_files, workbooks
from wavetally.sources.tables import (
    JOURNAL,
    OLD_EXPORT,
    SERVICES,
    WORKBOOK_FILES,
    read_table,
)
from wavetally.sources.trees import list_tree
from wavetally.vocabulary import DETAIL_SHEET, FAILED
from wavetally.workspace import generate_unique_path

SERVICES_BY_PAYER_STATE_SQL = """
select s.wave_id, s.platce_id, s.service_rows
from (
    select wave_id, platce_id, count(*) as service_rows
    from service_snapshots
    where wave_id in (:waves) and report_date >= to_date(:since, 'dd-MM-yyyy')
    group by wave_id, platce_id
) s
join (
    select distinct id_platce
    from payer_journal
    where wave_id in (:waves) and report_date >= to_date(:since, 'dd-MM-yyyy') and stav = :state
) j on j.id_platce = s.platce_id
"""
FAILED_MARCH_WAVES_PARAMS = {
    "since": "09-03-2026",
    "state": FAILED,
    "waves": ["202603090001", "202603020002", "202603090001"],
}


def bound_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service rows per failed payer in the selected waves using parameterized SQL."""
    for table in (SERVICES, JOURNAL):
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return bound_sql.bound_query(
        spark, SERVICES_BY_PAYER_STATE_SQL, FAILED_MARCH_WAVES_PARAMS
    )


def list_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive files that have a workbook extension."""
    return workbooks.list_workbooks(read_table(spark, data_dir, WORKBOOK_FILES))


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of every Detail sheet in the archive."""
    return workbooks.read_sheets(read_table(spark, data_dir, WORKBOOK_FILES))


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the journal's report IDs, payers and states as sorted lines and read them back."""
    columns = ["report_id", "id_platce", "stav"]
    output_dir = generate_unique_path(spark, "lines")
    journal = read_table(spark, data_dir, JOURNAL)
    text_files.write_lines(journal, tuple_text(*map(col, columns)), output_dir, columns)
    return spark.read.text(output_dir).toDF("line_text")
