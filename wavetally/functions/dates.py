"""Date and timestamp expressions.

Source timestamps are timezone-naive. None of these expressions converts through the session time
zone, so timestamps that fall in a daylight-saving gap are preserved.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_format,
    date_sub,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    regexp_replace,
    substring_index,
    to_date,
    translate,
    when,
)

# Formats for date input and output, and for run timestamps in file names.
DAY_FORMAT = "dd-MM-yyyy"
STRFTIME_DAY = "%d-%m-%Y"
STRFTIME_RUN_STAMP = "%Y%m%d_%H%M%S"

_DATE_PATTERN = r"(\d\d)-(\d\d)-((?!0000)\d{4})"
_TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_report_date(text: Column) -> Column:
    """Strictly parse dd-MM-yyyy, returning null for other formats or invalid dates."""
    return _to_iso_format(text, rf"\A{_DATE_PATTERN}\z").try_cast("date")


def parse_report_time(text: Column) -> Column:
    """Strictly parse dd-MM-yyyy HH:mm:ss, treating a date without a time as midnight."""
    return _to_iso_format(text, rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z").try_cast(
        "timestamp_ntz"
    )


def _to_iso_format(text: Column, pattern: str) -> Column:
    return when(
        text.rlike(pattern), regexp_replace(text, rf"\A{_DATE_PATTERN}", "$3-$2-$1")
    )


def format_report_date(day: Column) -> Column:
    """Format a date or timestamp as dd-MM-yyyy."""
    return date_format(to_date(day), DAY_FORMAT)


def run_stamp(timestamp: Column | None = None) -> Column:
    """Format a timestamp (default: now) as a sortable yyyyMMdd_HHmmss string."""
    timestamp = localtimestamp() if timestamp is None else timestamp
    truncated = substring_index(timestamp.cast("timestamp_ntz").cast("string"), ".", 1)
    return translate(truncated, " -:", "_")


def previous_day(day: Column | None = None) -> Column:
    """Return the calendar day before `day`, or yesterday if it is omitted."""
    return date_sub(current_date() if day is None else day, 1)


def start_of_day(day: date | Column) -> Column:
    """Return the timestamp at the start of the given day."""
    return lit(day).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(20,6)")


def report_day() -> Column:
    """Derive `report_day` from the `report_date` of a snapshot or journal row."""
    return to_date("report_date").alias("report_day")
