"""Catalog of built-in queries and their reference SQL definitions.

Each definition is named after its query and stored in the adjacent `sql` folder. It is written for
DuckDB, reads views named after the source tables, and favours clarity over performance.
The tests validate the Spark jobs against these definitions.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wavetally import functions, models, operators, plans, sources, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return the reconciliation queries keyed by name. Each takes `(spark, data_dir)`."""
    return {
        name: function
        for package in (functions, models, operators, plans, sources, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
