"""Deliberately naive DuckDB SQL reference implementations of the built-in queries.

The statements expect each input table to be registered as a view of the same name. They use the
common table expressions in this package's ``views.sql`` and, if present, the one in the query's
own directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

VIEWS_FILE = "views.sql"


def _get_source_dir(owner: Callable | ModuleType) -> Path:
    return Path(inspect.getfile(owner)).parent


def with_views(statement: str, owner: Callable | ModuleType) -> str:
    """Make a statement self-contained with the shared CTEs and those in ``owner``'s directory."""
    view_files = [
        Path(__file__).with_name(VIEWS_FILE),
        _get_source_dir(owner) / VIEWS_FILE,
    ]
    ctes = ",\n".join(
        path.read_text("utf-8").strip() for path in view_files if path.exists()
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement})"


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL statement equivalent to the query, or ``None`` if it has no SQL equivalent."""
    sql_path = _get_source_dir(query) / f"{query.__name__}.sql"
    return with_views(sql_path.read_text("utf-8"), query) if sql_path.exists() else None
