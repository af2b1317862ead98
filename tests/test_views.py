"""Hand-worked results of the engagement, retention, task and user views.

All rows are made up. One small history of events serves the engagement views: u2 is
switched off in the second week and acts once more after that.
"""

from __future__ import annotations

from statistics import stdev

import pytest

from saaspulse.operators import engagement, lateness, lifecycle, quality, retention
from tests.builders import model, ts, wk
from tests.conftest import assert_same_rows, spark_rows

ACCOUNTS = [dict(), dict(account_id="a2", plan_tier="starter", region="NA", seats_purchased=0)]
USERS = [
    dict(),
    dict(user_id="u2", role_type="admin", user_status="deactivated", deactivated_at_utc=wk(1, days=1)),
    dict(user_id="u3", account_id="a2"),
]


def at(week, days=0):
    return wk(week, days=days, hours=10).replace(tzinfo=None)


def monday(week):
    return wk(week).replace(tzinfo=None)


def event(user, week, days=0, name="task_created", lag=0, account="a1"):
    arrived = None if lag is None else wk(week, days=days + lag, hours=10)
    return dict(user_id=user, account_id=account, event_name=name, event_at_utc=wk(week, days, 10), ingested_at_utc=arrived)


EVENTS = [
    event("u1", 0),
    event("u1", 0, name="login_succeeded", lag=2),
    event("u2", 0, 1),
    event("u2", 1, name="task_completed"),
    event("u2", 1, 2, name="login_succeeded", lag=5),
    event("u3", 1, 3, name="login_succeeded", lag=None, account="a2"),
    event("u1", 1, lag=9),
    event("u3", 0, name="login_succeeded", lag=-1, account="a2"),
    event(None, 0, name=None),
]


@pytest.fixture(scope="module")
def history(spark):
    return model(spark, accounts=ACCOUNTS, users=USERS, product_events=EVENTS)


def test_accounts_by_week(history):
    got = spark_rows(engagement.account_weekly_engagement(history.user_weeks, history.accounts))
    assert_same_rows(got, [
        ("a1", monday(0), 2, 2, 4, 2, 10, 20.0),
        ("a1", monday(1), 1, 1, 1, 1, 10, 10.0),
        ("a2", monday(0), 0, 1, 1, 0, 0, None),
        ("a2", monday(1), 0, 1, 1, 0, 0, None),
    ])


def test_event_names_by_week(history):
    got = spark_rows(engagement.event_name_mix_weekly(history.events, history.users, history.accounts))
    assert_same_rows(got, [
        (monday(0), "task_created", 2, 2, True, 40.0),
        (monday(0), "login_succeeded", 2, 2, False, 40.0),
        (monday(0), None, 1, 0, None, 20.0),
        (monday(1), "task_created", 1, 1, True, 25.0),
        (monday(1), "task_completed", 1, 1, True, 25.0),
        (monday(1), "login_succeeded", 2, 2, False, 50.0),
    ])


def test_users_over_all_time(history):
    got = spark_rows(engagement.user_engagement_summary(history.event_week_stats, history.users, history.accounts))
    assert_same_rows(got, [
        ("u1", at(0), at(1), 3, 2, 2, 2, monday(1)),
        ("u2", at(0, 1), at(1, 2), 3, 2, 1, 1, monday(0)),
        ("u3", at(0), at(1, 3), 2, 0, 0, 0, None),
    ])


def test_what_deactivated_users_take_with_them(history):
    assert spark_rows(engagement.post_deactivation_activity(history.user_weeks)) == [(monday(1), 1, 1, 2, 1, 50.0)]


@pytest.mark.parametrize(("cutoff", "expected"), [
    (wk(0, days=1), [(0, 1, 3, 2, 5, 1), (1, 0, 0, 1, 2, 1)]),
    (wk(1, hours=10), [(0, 2, 5, 2, 5, 0), (1, 1, 1, 1, 2, 0)]),  # u2's second week was still clean then
])
def test_weeks_as_known_at_a_cutoff(history, cutoff, expected):
    got = engagement.wau_as_of_ingestion_cutoff(history.events, history.users, history.accounts, cutoff)
    assert_same_rows(spark_rows(got), [(monday(w), *rest) for w, *rest in expected])


def test_days(history):
    got = spark_rows(engagement.daily_active_users(history.events, history.users, history.accounts))
    days = [(wk(0), 1, 2, 4, 1), (wk(0, days=1), 1, 1, 1, 1), (wk(1), 1, 1, 1, 1), (wk(1, days=3), 0, 1, 1, 0)]
    assert_same_rows(got, [(d.replace(tzinfo=None), *rest) for d, *rest in days])


def test_profile_counts_days_without_events(history):
    got = spark_rows(engagement.activity_profile(history.events, history.users, history.accounts))
    daily = [4, 1, 0, 0, 0, 0, 0, 2, 0, 1, 1]
    assert_same_rows(got, [
        ("event_name", "task_created", 3, 33.33, None, None),
        ("event_name", "login_succeeded", 4, 44.44, None, None),
        ("event_name", "task_completed", 1, 11.11, None, None),
        ("event_name", None, 1, 11.11, None, None),
        ("daily", None, None, None, sum(daily) / len(daily), stdev(daily)),
        ("weekly", None, None, None, 4.5, stdev([5, 4])),
    ])


def test_lag_buckets(history):
    got = spark_rows(lateness.ingestion_lag_distribution(history.events, history.users, history.accounts))
    first = [("0", 3, 60.0), ("1-3", 1, 20.0), ("negative", 1, 20.0)]
    second = [(bucket, 1, 25.0) for bucket in ("0", "4-7", "8+", "missing")]
    assert_same_rows(got, [(monday(0), *r) for r in first] + [(monday(1), *r) for r in second])


def test_account_health_joins_engagement_and_task_flow(spark):
    tasks = [dict(task_status="done", completed_at_utc=wk(1)), dict(task_id="t2"), dict(task_id="t3", account_id="a3", created_at_utc=wk(2))]
    m = model(spark, accounts=ACCOUNTS, users=USERS, product_events=EVENTS, tasks=tasks)
    got = spark_rows(engagement.account_health_weekly(m.user_weeks, m.tasks_enriched, m.accounts))
    assert_same_rows(got, [
        ("a1", monday(0), 2, 10, 20.0, 2, 2, 0, 0.0),
        ("a1", monday(1), 1, 10, 10.0, 1, 0, 1, None),
        ("a2", monday(0), 0, 0, None, 0, 0, 0, None),
        ("a2", monday(1), 0, 0, None, 0, 0, 0, None),
        ("a3", monday(2), 0, None, None, 0, 1, 0, 0.0),
    ])


def test_retention_curve_and_account_retention(spark):
    events = [event(u, w) for u, w in (("A", 0), ("A", 1), ("A", 4), ("B", 0), ("B", 2))]
    events += [event("C", 1, account="a2"), event("C", 5, name="login_succeeded", account="a2")]
    m = model(spark, accounts=ACCOUNTS, users=[dict(user_id=u) for u in "ABC"], product_events=events)
    curve = retention.retention_curve_by_offset(m.cohorts, m.user_weeks, wk(5))
    first = [(monday(0), k, 2, n, 50.0 * n) for k, n in ((1, 1), (2, 1), (3, 0), (4, 1))]
    assert_same_rows(spark_rows(curve), first + [(monday(1), k, 1, 0, 0.0) for k in (1, 2, 3)])
    assert spark_rows(retention.account_retention(m.user_weeks, wk(5))) == [(monday(0), 1, 1, 0, 100.0)]
    assert_same_rows(spark_rows(retention.account_retention(m.user_weeks, wk(6))), [(monday(0), 1, 1, 0, 100.0), (monday(1), 1, 0, 1, 0.0)])


def done(due, completed, **more):
    return dict(task_status="done", priority="high", due_at_utc=due, completed_at_utc=completed, **more)


TASKS = [
    done(wk(0, days=5), wk(1)),  # late
    done(wk(1, days=1), wk(1, days=1)),  # just in time
    done(wk(6), wk(1, days=2)),  # due so far away that its time does not count
    done(wk(0, days=5), None),
    dict(priority="critical", has_blocker=True, due_at_utc=wk(2)),
    dict(due_at_utc=wk(4)),  # due at the very instant of the report
    dict(task_status="cancelled", assignee_user_id=None, due_at_utc=wk(1)),
    dict(task_status=" ", assignee_user_id=" ", due_at_utc=wk(3)),
    dict(task_status="blocked", assignee_user_id="ghost", project_id="p9", due_at_utc=wk(4)),
    dict(task_status="in_progress", completed_at_utc=wk(1)),
]


@pytest.fixture(scope="module")
def work(spark):
    tasks = [dict(task_id=f"t{i}", **t) for i, t in enumerate(TASKS)]
    projects = [dict(), dict(project_id="p2", project_status="archived")]
    return model(spark, as_of=wk(4), accounts=ACCOUNTS, users=USERS, projects=projects, tasks=tasks, product_events=EVENTS)


def test_rates_of_planted_faults(work):
    lags = lateness.lag_counts(work.events, work.users, work.accounts)
    assert_same_rows(spark_rows(quality.imperfection_rates(work.users, work.tasks_enriched, lags)), [
        ("missing_assignee", 2, 10, 20.0, 4.0),
        ("outlier_due_date", 1, 10, 10.0, 1.0),
        ("late_event", 3, 8, 37.5, 20.0),
        ("late_1_3_days", 1, 8, 12.5, 18.0),
        ("late_4_7_days", 1, 8, 12.5, 2.0),
        ("deactivated_user", 1, 3, 33.33, 7.0),
    ])


def test_sign_up_weeks_and_tenure(spark):
    off = dict(user_status="deactivated", role_type="admin")
    m = model(spark, users=[
        dict(),
        dict(activated_at_utc=ts("2025-08-04"), deactivated_at_utc=ts("2025-08-14"), **off),
        dict(activated_at_utc=None, **off),
        dict(**off),  # switched off at an unknown time: counts up to the end of January
        dict(account_id="nowhere", created_at_utc=ts("2025-08-05")),
    ])
    weeks = spark_rows(lifecycle.user_activation_by_signup_week(m.users_enriched))
    assert_same_rows(weeks, [
        (ts("2025-07-28").replace(tzinfo=None), "growth", 4, 3, 1.0, 3, 75.0),
        (ts("2025-08-04").replace(tzinfo=None), None, 1, 1, -3.0, 0, 0.0),
    ])
    assert spark_rows(lifecycle.deactivated_user_tenure(m.users_enriched)) == [("growth", "admin", 3, 1, 96.0, 10, 182)]
