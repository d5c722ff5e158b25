"""Reference SQL for the table-level queries, for testing them with DuckDB.

Each ``sql/<query>.sql`` states in DuckDB SQL what the query of that name
returns over the landed tables, registered as views under their names.
``sql/_layers.sql`` defines the conformed, bronze and silver rows of both
deliveries as common table expressions; a file starting with ``{layers}``
gets them prepended (its own expressions then follow after a comma).
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("loanlake.plans") / "sql"


def _text(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """The reference SQL of one query, with shared definitions expanded."""
    body = _text(name).strip()
    if body.startswith("{layers}"):
        body = _text("_layers").rstrip() + "\n" + body[len("{layers}"):].lstrip()
    return body


def all_sql() -> dict[str, str]:
    return {
        entry.name[: -len(".sql")]: query_sql(entry.name[: -len(".sql")])
        for entry in _SQL.iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    }
