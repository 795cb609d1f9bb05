"""Run user-supplied SQL with named parameters, including list parameters."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Matches `:name` parameter markers. Also consumes string literals, quoted identifiers, comments
# and `::` casts so that colons in them are not mistaken for markers.
_SQL_TOKEN_PATTERN = re.compile(
    r"""
      \b[rR]'[^']*' | \b[rR]"[^"]*"
    | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
    | --[^\n]* | /\*.*?\*/
    | ::
    | :(?P<name>\w+)
    """,
    re.VERBOSE | re.DOTALL,
)


def bound_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run SQL over the session's tables and views, binding each `:name` to its parameter.

    A list parameter is written `IN (:name)` and may be reused. It expands to one marker per value,
    which allows predicate pushdown. Values are passed to Spark separately from the query text,
    preventing SQL injection. A missing parameter or an empty list raises ValueError.
    """
    bind_values: dict[str, Any] = {}
    list_markers: dict[str, str] = {}
    for name, value in parameters.items():
        if not isinstance(value, list | tuple | set | frozenset):
            bind_values[name] = value
            continue
        if not value:
            raise ValueError(f"list parameter {name!r} is empty")
        item_params = {f"{name}__item{index}": item for index, item in enumerate(value)}
        if item_params.keys() & parameters.keys():
            raise ValueError(f"parameter names starting with {name}__item are reserved")
        bind_values.update(item_params)
        list_markers[name] = ", ".join(f":{marker}" for marker in item_params)

    expanded_sql = _SQL_TOKEN_PATTERN.sub(
        lambda match: list_markers.get(match["name"], match[0]), sql
    )
    try:
        return spark.sql(expanded_sql, args=bind_values)
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            missing = error.getMessageParameters()["name"]
            raise ValueError(f"parameter {missing!r} is missing") from error
        raise
