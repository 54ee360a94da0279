"""Reference SQL used to validate query results independently.

Each statement is named after its query and stored in the ``sql`` folder next to the query's module. The statements run
on DuckDB against the source tables, and may use the definitions in ``model/sql/shared_definitions.sql``.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def prepend_definitions(statement: str) -> str:
    """Prepend the shared definitions to a SQL statement."""
    definitions_path = files("tillhouse.model") / "sql" / "shared_definitions.sql"
    return (
        f"{definitions_path.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def get_statement(query: Callable) -> str | None:
    """Return the query's complete reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
