"""Reference SQL of the named queries, one ``<query>.sql`` file each.

Each file states what its query returns in plain SQL over the landed tables
registered as views under their table names (DuckDB dialect).  The tests run
the query and its SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Mapping of query name to its reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
