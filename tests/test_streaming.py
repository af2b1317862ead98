"""Streams stopped and restarted give the batch result: no loss, no double count."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from saaspulse.operators.activity import user_week_activity
from saaspulse.operators.lateness import late_event_monitor
from saaspulse.operators.staging import stage_accounts, stage_events, stage_users
from saaspulse.functions import week_start
from saaspulse.sources import read_raw_tables
from saaspulse.streaming import events as streaming
from saaspulse.streaming.events import weekly_from_user_weeks
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """The odd-rows events split in arrival order into four files; rows without arrival time go last."""
    table = pq.read_table(f"{data_dir('odd')}/product_events.parquet")
    order = pc.sort_indices(table, sort_keys=[("ingested_at_utc", "ascending")], null_placement="at_end")
    table = table.take(order)
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(4)]
    return tmp_path_factory.mktemp("landing"), chunks


def _land(folder, chunks, upto):
    for i in range(upto):
        path = folder / f"part-{i}.parquet"
        if not path.exists():
            pq.write_table(chunks[i], path)


@pytest.fixture(scope="module")
def dims(spark):
    raw = read_raw_tables(spark, data_dir("odd"))
    return raw, stage_users(raw.users), stage_accounts(raw.accounts)


def _two_runs(run, landing_dir, chunks):
    _land(landing_dir, chunks, 2)
    run()
    _land(landing_dir, chunks, 4)
    run()
    run()  # nothing new: a no-op


def test_ingest_stream_restarts(spark, tmp_path, dims):
    raw, _, _ = dims
    src = tmp_path / "src"
    src.mkdir()
    table = pq.read_table(f"{data_dir('odd')}/product_events.parquet")
    chunks = [table.slice(i * (table.num_rows // 3), table.num_rows // 3 + (table.num_rows % 3 if i == 2 else 0)) for i in range(3)]
    for i in range(2):
        pq.write_table(chunks[i], src / f"p{i}.parquet")
    args = (spark, str(src), str(tmp_path / "t"), str(tmp_path / "ck"), 1)
    streaming.stream_ingest_events(*args)
    pq.write_table(chunks[2], src / "p2.parquet")
    streaming.stream_ingest_events(*args)
    got = streaming.read_ingested_events(spark, str(tmp_path / "t"))
    expected = stage_events(raw.product_events).withColumn("event_week_start_utc", week_start("event_at_utc"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_user_week_stream_restarts(spark, tmp_path, landing, dims):
    folder, chunks = landing
    raw, users, accounts = dims
    src = tmp_path / "src"
    src.mkdir()

    def run():
        streaming.stream_user_week_activity(
            spark, str(src), users, accounts, str(tmp_path / "uw"), str(tmp_path / "ck"),
            weekly_path=str(tmp_path / "weekly"), max_files_per_trigger=1,
        )

    _two_runs(run, src, chunks)
    expected = user_week_activity(stage_events(raw.product_events), users, accounts)
    assert_same_rows(spark_rows(streaming.read_user_weeks(spark, str(tmp_path / "uw"))), spark_rows(expected))
    weekly = weekly_from_user_weeks(expected).filter("remaining_user_weeks > 0").drop("remaining_user_weeks")
    assert_same_rows(
        spark_rows(streaming.read_weekly_active_users(spark, str(tmp_path / "weekly"))), spark_rows(weekly)
    )


def test_late_monitor_stream_restarts(spark, tmp_path, landing, dims):
    folder, chunks = landing
    raw, _, _ = dims
    src = tmp_path / "src"
    src.mkdir()

    def run():
        streaming.stream_late_event_monitor(spark, str(src), str(tmp_path / "m"), str(tmp_path / "ck"), 1)

    _two_runs(run, src, chunks)
    expected = late_event_monitor(stage_events(raw.product_events))
    assert_same_rows(spark_rows(streaming.read_monitor(spark, str(tmp_path / "m"))), spark_rows(expected))
