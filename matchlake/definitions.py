"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory. They favour simplicity over scalability, and
the tests compare the Spark results against them. In a template, ``{{name}}`` expands to
another definition, and ``{{name of other}}`` to that definition with ``other`` as its
``{{input}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def render_definition(name: str, input_sql: str = "") -> str:
    """Render ``name``.sql with ``input_sql`` as its input, expanding placeholders recursively."""

    def expand_placeholder(placeholder: re.Match) -> str:
        statement = input_sql
        for definition_name in reversed(placeholder[1].split(" of ")):
            if definition_name != "input":
                statement = render_definition(definition_name, statement)
        return f"(\n{statement})"

    return re.sub(
        r"\{\{([\w ]+)\}\}",
        expand_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
