"""Week-partitioned upserts rewrite only the weeks they touch."""

from __future__ import annotations

import os
import shutil

import pytest

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from saaspulse.plans import upsert
from saaspulse.plans.upsert import create_table, read_table, upsert_weeks
from tests.builders import wk
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = "k string, week timestamp, v long"


def _files(folder: str) -> dict[str, list[str]]:
    out = {}
    for entry in sorted(os.listdir(folder)):
        path = os.path.join(folder, entry)
        if os.path.isdir(path):
            out[entry] = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    return out


def test_upsert_replaces_keys_inserts_new_ones_and_leaves_other_weeks(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = [("a", wk(0), 1), ("b", wk(0), 2), ("a", wk(1), 3), (None, wk(2), 4)]
    create_table(spark.createDataFrame(rows, SCHEMA), table, "week")
    before = _files(table)
    updates = spark.createDataFrame([("b", wk(0), 20), ("c", wk(0), 30), (None, wk(2), 40)], SCHEMA)
    for attempt in range(2):  # applying the same update twice gives the same table
        upsert_weeks(spark, table, updates, ("k", "week"), "week", str(tmp_path / f"staging{attempt}"))
        got = read_table(spark, table, updates.schema)
        expected = spark.createDataFrame(
            [("a", wk(0), 1), ("b", wk(0), 20), ("c", wk(0), 30), ("a", wk(1), 3), (None, wk(2), 40)], SCHEMA
        )
        assert_same_rows(spark_rows(got), spark_rows(expected))
    after = _files(table)
    untouched = [p for p in before if "2025-09-08" in p]
    assert untouched and all(before[p] == after[p] for p in untouched)
    touched = [p for p in before if "2025-09-01" in p]
    assert touched and all(before[p] != after[p] for p in touched)


def test_empty_update_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    create_table(spark.createDataFrame([("a", wk(0), 1)], SCHEMA), table, "week")
    before = _files(table)
    empty = spark.createDataFrame([], SCHEMA)
    upsert_weeks(spark, table, empty, ("k", "week"), "week", str(tmp_path / "staging"))
    assert _files(table) == before
    assert read_table(spark, table, empty.schema).agg(F.sum("v")).first()[0] == 1


def test_update_cut_off_while_replacing_a_week_loses_no_rows(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    create_table(spark.createDataFrame([("a", wk(0), 1), ("b", wk(0), 2), ("c", wk(1), 3)], SCHEMA), table, "week")
    updates = spark.createDataFrame([("b", wk(0), 20)], SCHEMA)
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **options):
        if path == table:
            # What a crash leaves behind: the old week is gone, the new one not there yet.
            for week in os.listdir(table):
                if "2025-09-01" in week:
                    shutil.rmtree(f"{table}/{week}")
            raise RuntimeError("stopped")
        write(self, path, *args, **options)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_weeks(spark, table, updates, ("k", "week"), "week", str(tmp_path / "staging"))
    assert spark.read.parquet(table).count() == 1
    expected = spark.createDataFrame([("a", wk(0), 1), ("b", wk(0), 20), ("c", wk(1), 3)], SCHEMA)
    # Readers find the week whole in between, and the next update puts it in place.
    assert_same_rows(spark_rows(read_table(spark, table, updates.schema)), spark_rows(expected))
    upsert_weeks(spark, table, updates, ("k", "week"), "week", str(tmp_path / "staging_again"))
    assert_same_rows(spark_rows(read_table(spark, table, updates.schema)), spark_rows(expected))
    assert spark.read.parquet(table).count() == 3


def test_reader_lists_files_again_if_an_update_ends_meanwhile(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    create_table(spark.createDataFrame([("a", wk(0), 1), ("b", wk(1), 2)], SCHEMA), table, "week")
    updates = spark.createDataFrame([("a", wk(0), 10)], SCHEMA)
    last, calls = upsert._last_replacement, []

    def updated_after_first_look(*args):
        calls.append(last(*args))
        if len(calls) == 1:
            with monkeypatch.context() as m:
                m.setattr(upsert, "_last_replacement", last)
                # The reader has looked for an open update and found none; now one comes.
                upsert_weeks(spark, table, updates, ("k", "week"), "week", str(tmp_path / "staging"))
        return calls[-1]

    monkeypatch.setattr(upsert, "_last_replacement", updated_after_first_look)
    got = read_table(spark, table, updates.schema)
    assert len(calls) == 3 and {r.v for r in got.collect()} == {10, 2}


def test_rows_without_a_week_survive_an_update_of_one_of_them(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "k string, week timestamp, n int"
    create_table(spark.createDataFrame([("a", None, 1), ("b", None, 2), ("c", wk(0), 3)], schema), path, "week")
    upsert_weeks(spark, path, spark.createDataFrame([("a", None, 9)], schema), ["k", "week"], "week", str(tmp_path / "new"))
    assert {(r.k, r.n) for r in spark.read.parquet(path).collect()} == {("a", 9), ("b", 2), ("c", 3)}
