"""Shared fixtures: one local Spark session, and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from saaspulse.session import local_session

TABLES = ("accounts", "users", "projects", "tasks", "product_events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def data_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the odd-rows copy ``odd``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("saaspulse-tests", cores=4, shuffle_partitions=4)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc)
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def arrow_rows(table: pa.Table) -> list[tuple]:
    cols = [c.to_pylist() for c in table.columns]
    return [tuple(_norm(v) for v in row) for row in zip(*cols)]


def rows_of(result) -> list[tuple]:
    """Rows of a DuckDB result as Python tuples."""
    return arrow_rows(result.to_arrow_table())


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


# Columns that sum or average doubles: at an exact rounding half, engines may
# land on either side, and the rule lets such a value round either way.
TIE_COLUMNS = {"avg_ingestion_lag_days", "retention_rate_w4_4w_ma"}


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tol: float = 1e-9, ordered: bool = False, tie_cols: tuple = ()
):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
                if x is not None:
                    allowed = 0.01 + 1e-9 if j in tie_cols else tol
                    assert abs(float(x) - float(y)) <= allowed, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def spark_rows(df) -> list[tuple]:
    return arrow_rows(df.toArrow())
