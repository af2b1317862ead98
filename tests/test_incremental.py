"""Incremental merges by ingestion cutoff equal a full rebuild, and reruns change nothing."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from saaspulse.operators.activity import user_activity_weekly, user_week_activity
from saaspulse.plans import incremental
from saaspulse.plans.model import Model
from saaspulse.plans.upsert import read_table
from tests.conftest import TIE_COLUMNS, assert_same_rows, data_dir, spark_rows

C1 = datetime(2025, 12, 1, tzinfo=timezone.utc)
C2 = datetime(2026, 1, 20, 12, tzinfo=timezone.utc)
C3 = datetime(2026, 6, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def model(spark):
    return Model.from_folder(spark, data_dir("odd"))


def _arrived_by(events, cutoff):
    return events.filter(events.ingested_at_utc.isNull() | (events.ingested_at_utc <= cutoff))


def test_merge_user_weeks_equals_rebuild(spark, tmp_path, model):
    args = (spark, str(tmp_path / "t"), str(tmp_path / "s"), model.events, model.users, model.accounts)
    incremental.build_user_weeks(*args, C1)
    schema = model.user_weeks.schema
    for cutoff in (C2, C3):
        assert incremental.merge_late_events_user_weeks(*args, cutoff, str(tmp_path / f"w{cutoff.month}"))
        expected = user_week_activity(_arrived_by(model.events, cutoff), model.users, model.accounts)
        assert_same_rows(spark_rows(read_table(spark, str(tmp_path / "t"), schema)), spark_rows(expected))
    assert not incremental.merge_late_events_user_weeks(*args, C3)


def test_mart_refresh_equals_rebuild(spark, tmp_path, model):
    args = (spark, str(tmp_path / "m"), str(tmp_path / "s"), model.events, model.users, model.accounts)
    incremental.build_activity_mart(*args, C1)
    schema = user_activity_weekly(model.user_weeks).schema
    ties = tuple(i for i, f in enumerate(schema.fields) if f.name in TIE_COLUMNS)
    for cutoff in (C2, C3):
        assert incremental.incremental_activity_mart_refresh(*args, cutoff, str(tmp_path / f"w{cutoff.month}"))
        expected = user_activity_weekly(
            user_week_activity(_arrived_by(model.events, cutoff), model.users, model.accounts)
        )
        got = incremental.read_activity_mart(spark, str(tmp_path / "m"), schema)
        assert_same_rows(spark_rows(got), spark_rows(expected), tie_cols=ties)
    assert not incremental.incremental_activity_mart_refresh(*args, C3)
