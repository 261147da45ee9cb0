"""Reference DuckDB SQL statements for validating Spark query results.

Each statement is a ``.sql`` file next to the code it validates. A ``${name}`` placeholder expands
to the statement of that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including shared SQL fragments."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Return the named SQL with placeholders expanded. It expects views named after the tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {fragment: statement(fragment) for fragment in template.get_identifiers()}
    )
