"""Helpers for running a built-in query on handwritten rows and formatting the result as text."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wavetally.catalog import get_builtin_queries
from wavetally.sources import tables

TABLES = {
    "services": tables.SERVICES,
    "journal": tables.JOURNAL,
    "old": tables.OLD_EXPORT,
    "new": tables.NEW_EXPORT,
    "waves": tables.WAVES,
    "requests": tables.REQUESTS,
    "files": tables.WORKBOOK_FILES,
}


def query_lines(
    spark: SparkSession, sample_dir: Path, folder: Path, query: str, **rows
) -> list[str]:
    """Run a query on rows given as dicts and return formatted lines. Omitted tables are empty."""
    for alias, table_name in TABLES.items():
        schema = pq.read_schema(sample_dir / f"{table_name}.parquet")
        arrow_table = pa.Table.from_pylist(rows.get(alias, []), schema)
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return format_rows(get_builtin_queries()[query](spark, str(folder)))


def format_rows(df: DataFrame) -> list[str]:
    """Format rows as sorted lines of space-separated values.

    Nulls become "-", years and midnight times are omitted, and floats and decimals are rounded to
    four significant digits.
    """
    return sorted(" ".join(map(_format_value, row)) for row in df.collect())


def _format_value(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%m-%dT%H:%M}".removesuffix("T00:00")
    if isinstance(value, date):
        return f"{value:%m-%d}"
    if isinstance(value, float | Decimal):
        return f"{float(value):.4g}"
    return "-" if value is None else str(value)
