"""Tests for parameterized SQL, and for the JDBC source against Spark's bundled embedded Derby."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import at, table, values
from wavetally.operators.filters import filter_since
from wavetally.sources.bound_sql import bound_query

ROWS = [(key, " Ž ", at("03-08 02:30:00.000001")) for key in (None, -5, 1, 1, 2, 900)]


def test_list_parameter_can_be_bound_twice(spark):
    sql = "select id from range(9) where id in (:ids) or id - 5 in (:ids) or id = :id"
    result_df = bound_query(spark, sql, {"ids": ["1", "2", "1"], "id": 0})
    assert values(result_df, "id") == [0, 1, 2, 6, 7]


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payloads.
    payloads = ["' or 1=1 --", "x\\", "a''b", ":texts", "${env:HOME}", "{0}"]
    result_df = bound_query(
        spark, "select array(:texts), :text", {"texts": payloads, "text": payloads[0]}
    )
    assert result_df.first() == (payloads, payloads[0])


def test_ignores_parameter_markers_in_literals_comments_and_casts(spark):
    sql = "select ':int', 'it\\'s :int' /* ' */, '1'::int as `:int` -- '\n, array(:int)"
    assert bound_query(spark, sql, {"int": [3, 4]}).first() == (
        ":int",
        "it's :int",
        1,
        [3, 4],
    )


@pytest.mark.parametrize(
    ("parameters", "complaint"),
    [({}, "missing"), ({"b": 1}, "missing"), ({"a": []}, "empty")],
)
def test_rejects_missing_parameters_and_empty_lists(spark, parameters, complaint):
    with pytest.raises(ValueError, match=f"'a' is {complaint}"):
        bound_query(spark, "select 1 in (:a)", parameters)
