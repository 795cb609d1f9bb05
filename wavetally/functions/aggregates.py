"""Shared aggregate expressions. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

# Sort key for report order; the source row number breaks timestamp ties.
REPORT_ORDER = ("report_date", "report_id")

MONEY_TOTAL_TYPE = "decimal(22,2)"


def report_order_struct(*columns: str) -> Column:
    """Build a struct of the given columns that sorts in report order."""
    return struct(*dict.fromkeys((*REPORT_ORDER, *columns)))


def latest_record(*columns: str) -> Column:
    """Return the given columns of each group's latest record as a struct, preserving nulls."""
    return F.max(report_order_struct(*columns))


def earliest_record(*columns: str) -> Column:
    """Return the given columns of each group's earliest record as a struct."""
    return F.min(report_order_struct(*columns))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts to two decimal places, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))
