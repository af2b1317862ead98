"""Blockers, open tasks and KPI baselines on small made-up tables."""

from __future__ import annotations

from statistics import mean, stdev

import pytest

from saaspulse.operators import backlog, monitoring
from tests.builders import empty_model, model, wk
from tests.conftest import spark_rows


def naive(moment):
    return moment.replace(tzinfo=None)


def test_blockers_end_with_the_next_resolution_of_their_task(spark):
    def event(name, task, at):
        return dict(event_name=name, entity_id=task, event_at_utc=at)

    events = [
        event("blocker_resolved", "t1", wk(0, days=0)),  # ends nothing
        *[event("blocker_added", "t1", wk(0, days=1))] * 2,  # delivered twice
        event("blocker_added", "t1", wk(0, days=2)),
        event("blocker_resolved", "t1", wk(1, days=1)),  # ends both, in the next week
        event("blocker_resolved", "t1", wk(5)),
        event("blocker_added", "t2", wk(0, days=3)),
        event("blocker_resolved", "t2", wk(0, days=3)),  # at the same instant
        event("blocker_added", "t3", wk(2)),
        event("Blocker_added", "t3", wk(3)),
        event("blocker_added", " ", wk(3)),
        event("blocker_added", None, wk(3)),
    ]
    got = spark_rows(backlog.blocker_resolution_weekly(model(spark, product_events=events).events))
    assert sorted(got) == [(naive(wk(0)), 3, 3, 6.0), (naive(wk(2)), 1, 0, None)]


def test_backlog_counts_tasks_at_the_end_of_each_week(spark):
    def task(created, due, completed=None, status="backlog"):
        return dict(created_at_utc=created, due_at_utc=due, completed_at_utc=completed, task_status=status)

    tasks = [
        task(wk(0, days=1), wk(1), wk(2, days=3), "done"),  # due at the very end of week 0: late from week 1 on
        task(wk(0, days=3), wk(9)),
        task(wk(0, days=3), wk(0, days=4), wk(0, days=5), "done"),  # opened and closed within a week
        task(wk(1), wk(0), wk(3), "done"),  # late from its first week; closed at the end of week 2, so still open then
        task(wk(1), wk(0), None, "done"),  # closed at an unknown time
        task(wk(1), wk(0), None, "cancelled"),
        task(wk(3), wk(9), wk(2), "done"),  # closed before it was created
        task(wk(3), wk(9), wk(4), None),
    ]
    got = sorted(spark_rows(backlog.open_backlog_weekly(model(spark, tasks=tasks).tasks_enriched)))
    assert got == [
        (naive(wk(0)), "growth", "EMEA", 2, 0, 5.0),
        (naive(wk(1)), "growth", "EMEA", 3, 2, 11.0),
        (naive(wk(2)), "growth", "EMEA", 2, 1, 16.0),
        (naive(wk(3)), "growth", "EMEA", 2, 0, 16.0),
        (naive(wk(4)), "growth", "EMEA", 1, 0, 32.0),
    ]


def test_empty_tables_give_no_rows(spark):
    assert backlog.open_backlog_weekly(empty_model(spark).tasks_enriched).count() == 0
    assert backlog.blocker_resolution_weekly(empty_model(spark).events).count() == 0


def scorecard(spark, values):
    columns = ", ".join(f"{c} double" for c in monitoring.SCORECARD_KPIS)
    return spark.createDataFrame([(wk(2 * i), v, *[0.1] * 6) for i, v in enumerate(values)], f"week_start_utc timestamp, {columns}")


def monitored(spark, values):
    rows = monitoring.monitor_scorecard_kpis(scorecard(spark, values)).where("kpi_name = 'weekly_active_users'").orderBy("week_start_utc")
    return [tuple(r)[2:] for r in rows.collect()]


def test_values_are_compared_with_the_rows_before(spark):
    values = [1000.0, 10.0, 12.0, None, 14.0, 12.0, 12.0, 10.0, 14.0, 12.0, 30.0]
    got = monitored(spark, values)
    assert [r[1:] for r in got[:4]] == [(None, None, None)] * 4
    assert got[4][3] is None and got[5][1] == (1000 + 10 + 12 + 14) / 4
    before = [v for v in values[2:10] if v is not None]
    assert got[10][:3] == (30.0, mean(before), pytest.approx(stdev(before)))
    assert got[10][3] is True and got[9][3] is False
    assert monitored(spark, values[:-1]) == got[:-1]


def test_any_change_after_equal_values_is_unusual(spark):
    got = monitored(spark, [0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1000001])
    assert [r[3] for r in got] == [None] * 4 + [False] * 3 + [True]
