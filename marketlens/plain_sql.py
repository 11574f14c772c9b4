"""DuckDB reference implementations of the queries that can be expressed in SQL.

The statements are stored in the ``sql`` directory next to each query's code. They define the expected result as simply
as possible, ignoring scalability, and the tests compare the two implementations. In a statement, ``$name`` expands to
another statement as a subquery; names with a leading underscore are used only as subqueries.
"""

from pathlib import Path
from string import Template


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return [name for name in _find_sql_files() if not name.startswith("_")]


def statement(name: str) -> str:
    """Render a self-contained SQL statement that reads from views named after the tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            subquery: f"(\n{statement(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
