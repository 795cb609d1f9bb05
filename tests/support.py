"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from wavetally.sources.tables import JOURNAL_SCHEMA, SERVICE_SCHEMA

_row_numbers = count(1)


class Interrupted(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def interrupt(*args, **kwargs):
    raise Interrupted


def at(text: str | None) -> datetime | None:
    """Parse a string such as '03-15' or '03-15 06:30' as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}") if text else None


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns default to null."""
    struct_type = DataType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def service(payer, wave, reported_at, **values) -> dict:
    return _reported(reported_at, platce_id=payer, wave_id=wave) | values


def entry(payer, wave, reported_at, stav="storno", **values) -> dict:
    return _reported(reported_at, id_platce=payer, wave_id=wave, stav=stav) | values


def _reported(reported_at: str | None, **values) -> dict:
    timestamps = {
        "report_date": at(reported_at),
        "loaded_at": at(reported_at or "03-01"),
    }
    return {"report_id": next(_row_numbers), **timestamps, **values}


def create_services_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, SERVICE_SCHEMA, rows)


def create_journal_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, JOURNAL_SCHEMA, rows)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, with floats rounded."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    column_values = [row[0] for row in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is None, value))


def collect_plan_metrics(
    df: DataFrame, operator_name: str, metric_name: str
) -> list[int]:
    """Run the query and return the metric for each matching operator. Requires a non-AQE plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while nodes:
        node = nodes.pop()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == operator_name:
            metric_values.append(node.metrics().apply(metric_name).value())
    return metric_values


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def force_small_partitions(spark: SparkSession):
    """Temporarily make Spark split even tiny tables into multiple partitions and files."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "17",
        },
    )


def enable_codegen(spark: SparkSession):
    """Temporarily enable code generation to match how Spark runs outside the tests."""
    return settings(
        spark,
        {
            "spark.sql.codegen.factoryMode": "FALLBACK",
            "spark.sql.codegen.wholeStage": "true",
        },
    )
