"""Invariants that tie the marts together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saaspulse.operators import activity, retention
from saaspulse.plans.model import Model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def m(spark, request):
    return Model.from_folder(spark, data_dir(request.param)).materialize("user_weeks", "tasks_enriched")


def test_retained_plus_churned_is_cohort_size(m):
    bad = retention.cohort_retention(m.retention_users).filter(
        F.col("retained_users") + F.col("churned_users") != F.col("cohort_size")
    )
    assert bad.count() == 0


def test_wau_never_exceeds_engaged_users(m):
    assert activity.user_activity_weekly(m.user_weeks).filter("weekly_active_users > users_with_any_activity").count() == 0


def test_enrichment_keeps_rows_when_keys_are_unique(m):
    assert m.events_enriched.count() == m.events.count()
    assert m.tasks_enriched.count() == m.tasks.count()
    assert m.users_enriched.count() == m.users.count()


def test_user_weeks_hold_every_event(m):
    total = m.user_weeks.agg(F.sum("total_event_count")).first()[0]
    assert total == m.events.count()
