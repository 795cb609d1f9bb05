"""Tests that each query with a SQL definition returns the same columns and rows as that SQL."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.types import DataType

from tests.support import to_multiset
from wavetally.catalog import get_builtin_queries, get_sql_definition

EXACT_QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if get_sql_definition(query)
}
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text("utf-8")
)
MOST_USED = (
    "service_report cancellation_report compare_exports diff_rows daily_change_log "
    "payer_state_as_of wave_progress stream_first_cancellation"
).split()


@pytest.mark.parametrize("query", EXACT_QUERIES.values(), ids=EXACT_QUERIES)
def test_query_matches_sql_definition(spark, duck, data_dir, query):
    result = query(spark, data_dir)
    expected = duck.sql(get_sql_definition(query))
    expected_rows = to_multiset(expected.fetchall())

    assert expected_rows, "the sample tables do not exercise this query"
    assert result.columns == expected.columns
    assert to_multiset(result) == expected_rows
    if schema_ddl := RESULT_COLUMNS.get(query.__name__):
        assert (
            result.schema.simpleString() == DataType.fromDDL(schema_ddl).simpleString()
        )
