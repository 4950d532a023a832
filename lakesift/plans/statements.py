"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity, not for scale. They define the expected semantics, and the tests
compare the Spark queries against them. A file in a ``sql`` directory may select from another file as if
it were a table, or include its text with ``${name}``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).parent.parent.glob("**/sql/*.sql")
}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the named reference query as one self-contained statement over the standard tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the reference statements that a query depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in _SQL_FILES and table not in ctes:
                add_cte(table, _text(table))
        ctes[name] = sql

    add_cte("answer", query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
        + "\nSELECT * FROM answer"
    )


def _text(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: _text(match[1]), template)
