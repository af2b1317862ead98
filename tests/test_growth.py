"""Weekly growth, onboarding steps and first actions on small made-up tables."""

from __future__ import annotations

from saaspulse.operators import growth
from tests.builders import empty_model, model, wk
from tests.conftest import assert_same_rows, spark_rows
from tests.test_views import ACCOUNTS, event, monday


def test_growth_explains_each_weeks_change(spark):
    events = [event("A", w) for w in (0, 1, 1, 3)]
    events += [event("B", 1, account="a2"), event("B", 2)]  # B moves to another account and keeps its segment
    events += [event(None, 5), event("C", 6, name="login_succeeded")]
    m = model(spark, accounts=ACCOUNTS, users=[dict(user_id=u) for u in "ABC"], product_events=events)
    first, second = ("growth", "EMEA"), ("starter", "NA")
    assert_same_rows(spark_rows(growth.user_growth_weekly(m.user_weeks, m.cohorts)), [
        (monday(0), *first, 1, 1, 0, 0, 0),
        (monday(1), *first, 1, 0, 1, 0, 0),
        (monday(2), *first, 0, 0, 0, 0, 1),
        (monday(3), *first, 1, 0, 0, 1, 0),
        (monday(1), *second, 1, 1, 0, 0, 0),
        (monday(2), *second, 1, 0, 1, 0, 0),
        (monday(3), *second, 0, 0, 0, 0, 1),
    ])


def test_accounts_count_for_a_step_if_they_took_all_before(spark):
    names = ("all", "late_project", "no_user", "too_new", "slow")
    accounts = [dict(account_id=a, created_at_utc=wk(5 if a == "too_new" else 0)) for a in names]
    users = [dict(user_id=a, account_id=a, activated_at_utc=wk(-1)) for a in names if a != "no_user"]
    projects = [dict(account_id=a, created_at_utc=wk(4 if a == "late_project" else 1)) for a in names]
    done = [("all", 10, "done"), ("all", 10, "done"), ("all", 12, "done"), ("slow", 20, "done"), ("slow", 2, "Done"), ("no_user", 3, "done")]
    tasks = [dict(account_id=a, completed_at_utc=wk(0, days=d), task_status=s) for a, d, s in done]
    m = model(spark, accounts=accounts, users=users, projects=projects, tasks=tasks)
    got = growth.account_onboarding_funnel(m.accounts, m.users, m.projects, m.tasks, wk(8))
    assert spark_rows(got) == [(monday(0), "growth", 4, 3, 2, 2, 2, 15.0)]


def test_first_week_actions(spark):
    events = [event("A", 0), event("A", 0), event("A", 0, name="dashboard_viewed"), event("A", 4), event("A", 4, account="a2")]
    events += [event("B", 0, account="a2"), event("B", 1, name="dashboard_viewed"), event("B", 0, name=" ")]
    m = model(spark, as_of=wk(6), accounts=ACCOUNTS, users=[dict(user_id=u) for u in "AB"], product_events=events)
    assert_same_rows(spark_rows(growth.retention_by_first_week_action(m.events, m.retention_users)), [
        ("task_created", 2, 1, 50.0, 0, 0, None),
        ("dashboard_viewed", 1, 1, 100.0, 1, 0, 0.0),
    ])


def test_empty_tables_give_no_rows(spark):
    m = empty_model(spark)
    assert growth.user_growth_weekly(m.user_weeks, m.cohorts).count() == 0
    assert growth.account_onboarding_funnel(m.accounts, m.users, m.projects, m.tasks, m.as_of).count() == 0
    assert growth.retention_by_first_week_action(m.events, m.retention_users).count() == 0
