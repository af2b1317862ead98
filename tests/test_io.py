"""CSV round trips, typed ingestion failures, full refresh and JDBC publishing."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from saaspulse.sources import RAW_SCHEMAS, TABLE_NAMES, read_raw_tables
from saaspulse.sources.csv import export_raw_csv, ingest_raw_csv, read_csv_table
from tests.conftest import assert_same_rows, data_dir, spark_rows


def _empty_to_null(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append(F.nullif(c, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*cols)


def test_csv_round_trip_keeps_every_row(spark, tmp_path):
    raw = read_raw_tables(spark, data_dir("odd"))
    counts = {r.table_name: r.row_count for r in export_raw_csv(raw, str(tmp_path / "csv")).collect()}
    tables, read_counts = ingest_raw_csv(spark, str(tmp_path / "csv"), str(tmp_path / "typed"))
    assert counts == {r.table_name: r.row_count for r in read_counts.collect()}
    for name, df in raw.items():
        assert counts[name] == df.count()
        assert_same_rows(spark_rows(tables[name]), spark_rows(_empty_to_null(df)))


def test_csv_text_format(spark, tmp_path):
    # Made-up rows for the test: commas, quotes, a line break and edge spaces.
    schema = RAW_SCHEMAS["accounts"]
    rows = [
        ("a1", 'Acme, "Big" Co', "starter", "NA", 3, "  active ", datetime(2025, 8, 1, tzinfo=timezone.utc)),
        (" a2", "Line\nbreak", None, "", None, "active", datetime(2025, 8, 1, 1, 2, 3, 450000, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, schema)
    from saaspulse.sources.csv import export_table

    export_table(df, str(tmp_path / "accounts"))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "accounts").glob("*.csv")))
    assert text.splitlines()[0] == ",".join(f.name for f in schema.fields)
    assert '"Acme, ""Big"" Co"' in text
    assert "  active " in text
    assert "2025-08-01 00:00:00+00:00" in text
    assert "2025-08-01 01:02:03.450000+00:00" in text


def _write_text(path, header, lines):
    path.mkdir(parents=True)
    (path / "part-0.csv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def _valid_folders(root):
    for name in TABLE_NAMES:
        header = ",".join(reversed([f.name for f in RAW_SCHEMAS[name].fields])) + ",extra"
        _write_text(root / name, header, [])


def test_ingest_matches_columns_by_name_and_parses_offsets(spark, tmp_path):
    _valid_folders(tmp_path)
    header = "created_at_utc,account_status,seats_purchased,region,plan_tier,account_name,account_id,extra"
    (tmp_path / "accounts" / "part-0.csv").write_text(
        header + "\n2025-09-08 01:00:00+02:00,active,7,NA,growth,\"A, B\",acc_1,zzz\n", encoding="utf-8"
    )
    tables, counts = ingest_raw_csv(spark, str(tmp_path), str(tmp_path / "typed"), register_views=False)
    row = tables["accounts"].collect()[0]
    assert row.account_id == "acc_1" and row.account_name == "A, B" and row.seats_purchased == 7
    assert tables["accounts"].select(F.unix_micros("created_at_utc")).first()[0] == int(
        datetime(2025, 9, 7, 23, 0, tzinfo=timezone.utc).timestamp() * 1_000_000
    )
    assert {r.table_name: r.row_count for r in counts.collect()}["accounts"] == 1


@pytest.mark.parametrize(("name", "end"), [('A, "B"', "\n"), ('A, "B"', "\r\n"), ("A\nB", "\n"), ("A\nB", "\r\n")])
def test_large_files_are_read_in_parts(spark, tmp_path, name, end):
    # Made-up accounts for the test.
    header = ",".join(f.name for f in RAW_SCHEMAS["accounts"].fields)
    quoted = name.replace('"', '""')
    lines = [f'acc_{i},"{quoted}",growth,NA,{i},active,2025-09-08 00:00:00+00:00' for i in range(5000)]
    (tmp_path / "part-0.csv").write_text(end.join([header, *lines, ""]), encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        accounts = read_csv_table(spark, str(tmp_path), "accounts")
        assert (accounts.rdd.getNumPartitions() > 4) == ("\n" not in name)
        found = accounts.select("account_id", "account_name", "seats_purchased").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found, key=lambda r: r[2]) == [(f"acc_{i}", name, i) for i in range(5000)]


def test_ingest_fails_naming_missing_column(spark, tmp_path):
    _valid_folders(tmp_path)
    (tmp_path / "users" / "part-0.csv").write_text("user_id,account_id\nu1,a1\n", encoding="utf-8")
    with pytest.raises(Exception, match="users: required column user_first_name is missing"):
        ingest_raw_csv(spark, str(tmp_path), str(tmp_path / "typed"), register_views=False)


def test_ingest_fails_naming_bad_value(spark, tmp_path):
    _valid_folders(tmp_path)
    header = "account_id,account_name,plan_tier,region,seats_purchased,account_status,created_at_utc"
    (tmp_path / "accounts" / "part-0.csv").write_text(
        header + "\nacc_1,A,growth,NA,15.0,active,2025-09-08 00:00:00+00:00\n", encoding="utf-8"
    )
    with pytest.raises(Exception, match="accounts: column seats_purchased"):
        ingest_raw_csv(spark, str(tmp_path), str(tmp_path / "typed"), register_views=False)
