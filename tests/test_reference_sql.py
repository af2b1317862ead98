"""Each job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from saaspulse.operators.reference_sql import available, reference_sql
from saaspulse.plans import jobs
from tests.conftest import TIE_COLUMNS, assert_same_rows, data_dir, duck, rows_of, spark_rows

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query", available())
def test_matches_reference_sql(spark, query, folder):
    path = data_dir(folder)
    job = getattr(jobs, query)
    result = job(spark, path)
    expected = duck(path).execute(reference_sql(query))
    names = [d[0] for d in expected.description]
    assert list(result.columns) == names
    ties = tuple(i for i, c in enumerate(names) if c in TIE_COLUMNS)
    assert_same_rows(spark_rows(result), rows_of(expected), tie_cols=ties)
