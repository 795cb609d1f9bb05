"""Row filters shared by all reports. Each compares against literals to allow predicate pushdown."""

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wavetally.functions.dates import start_of_day
from wavetally.functions.text import ID_PATTERN
from wavetally.vocabulary import CANCELLED

Waves = str | Iterable[int | str]


def parse_waves(waves: Waves) -> list[int]:
    """Parse a comma-separated string or a collection into sorted, distinct wave IDs.

    Surrounding whitespace and blank items are ignored. An empty selection raises ValueError,
    because the resulting empty report would look like a finished migration.
    """
    items = waves.split(",") if isinstance(waves, str) else waves
    ids = {str(item).strip() for item in items} - {""}
    if not ids:
        raise ValueError("the wave list is empty")
    malformed = sorted(item for item in ids if not re.fullmatch(ID_PATTERN, item))
    if malformed:
        raise ValueError(f"not wave ids: {malformed}")
    return sorted({int(item) for item in ids})


def filter_waves(rows: DataFrame, waves: Waves, column: str = "wave_id") -> DataFrame:
    """Return the rows in the selected waves."""
    return rows.filter(col(column).isin(parse_waves(waves)))


def filter_since(
    rows: DataFrame, cutoff: date, column: str = "report_date"
) -> DataFrame:
    """Return the rows dated on or after `cutoff`, including future-dated rows."""
    if _has_day_column(rows, column):
        rows = rows.filter(col("report_day") >= cutoff)
    return rows.filter(col(column) >= start_of_day(cutoff))


def filter_before(rows: DataFrame, day: date, column: str = "report_date") -> DataFrame:
    """Return the rows dated before the start of `day`."""
    if _has_day_column(rows, column):
        rows = rows.filter(col("report_day") < day)
    return rows.filter(col(column) < start_of_day(day))


def filter_days(
    rows: DataFrame, start: date, end: date, column: str = "report_date"
) -> DataFrame:
    """Return the rows dated from `start` through `end`, including both days in full."""
    return filter_before(
        filter_since(rows, start, column), end + timedelta(days=1), column
    )


def _has_day_column(rows: DataFrame, column: str) -> bool:
    """Return whether a `report_day` predicate can be added to enable partition pruning."""
    return column == "report_date" and "report_day" in rows.columns


def filter_state(
    rows: DataFrame, state: str = CANCELLED, column: str = "stav"
) -> DataFrame:
    """Return the rows that match `state` exactly, including case and whitespace."""
    return rows.filter(col(column) == state)
