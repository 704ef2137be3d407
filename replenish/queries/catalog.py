"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from replenish.queries import (
    accuracy,
    exploration,
    forecasting,
    history,
    learning,
    planning,
    streams,
)

_QUERY_MODULES = (
    history,
    exploration,
    learning,
    forecasting,
    accuracy,
    planning,
    streams,
)
_SHARED_SQL_FILE = "shared_tables.sql"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Return DuckDB SQL over the named tables for each query that has an exact SQL equivalent."""
    sql_by_file = {
        file.name: file.read_text(encoding="utf-8")
        for file in (resources.files(__package__) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
    shared_sql = sql_by_file.pop(_SHARED_SQL_FILE)
    return {
        name.removesuffix(".sql"): f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_file.items())
    }
