"""Entry points that run the workbook jobs on the archive table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.workbooks import folders
from wavetally.plans.workbooks.manifest import ArchiveManifest
from wavetally.sources.tables import WORKBOOK_FILES, read_table
from wavetally.vocabulary import DETAIL_SHEET
from wavetally.workspace import generate_unique_path


def compare_workbook_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two workbooks in every folder, save the reports and return all findings."""
    comparison = folders.FolderComparison(read_table(spark, data_dir, WORKBOOK_FILES))
    comparison.save(generate_unique_path(spark, "comparisons"))
    return comparison.findings()


def export_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest with each file's checksum and copy count."""
    manifest = ArchiveManifest(spark, generate_unique_path(spark, "manifest"))
    manifest.scan(read_table(spark, data_dir, WORKBOOK_FILES))
    return manifest.files.read()
