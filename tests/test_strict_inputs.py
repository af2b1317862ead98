"""Values and files that do not fit fail instead of being changed; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from saaspulse.sources import RAW_SCHEMAS
from saaspulse.sources.csv import export_table, read_csv_table
from saaspulse.sources.schemas import conform
from tests.builders import raw_tables


@pytest.mark.parametrize(
    ("table", "column", "value"),
    [
        ("accounts", "seats_purchased", 2.7),
        ("tasks", "has_blocker", 7),
        ("users", "created_at_utc", 1_756_684_800_000),
        ("accounts", "seats_purchased", True),
    ],
)
def test_values_that_do_not_fit_fail_with_table_and_column(spark, table, column, value):
    df = dict(raw_tables(spark, tasks=[{}]).items())[table].withColumn(column, F.lit(value))
    with pytest.raises(Exception, match=f"{table}: column {column}"):
        conform(df, table).collect()


def test_whole_numbers_of_other_types_fit(spark):
    df = raw_tables(spark).accounts.withColumn("seats_purchased", F.lit(12.0))
    assert conform(df, "accounts").first().seats_purchased == 12


def test_files_of_one_folder_must_agree_on_the_header(spark, tmp_path):
    accounts = raw_tables(spark).accounts
    path = str(tmp_path / "accounts")
    export_table(accounts, path)
    assert read_csv_table(spark, path, "accounts").count() == 1
    turned = [f.name for f in reversed(RAW_SCHEMAS["accounts"].fields)]
    accounts.select(*[F.col(c).cast("string") for c in turned]).write.mode("append").option("header", True).csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, path, "accounts").collect()
