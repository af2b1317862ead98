"""Reference SQL for DuckDB, kept beside the operators as plain ``.sql`` files.

``staged_tables.sql`` defines the staged tables as common table expressions over the
raw ones; each ``<query>.sql`` file is a final SELECT
over them. The tests run these statements on DuckDB and compare them with the
Spark operators.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "saaspulse.operators"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The complete DuckDB statement for one query: the staged tables plus its SELECT."""
    return _read("staged_tables.sql") + "\n" + _read(f"{query}.sql")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files(_PACKAGE).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "staged_tables.sql")
