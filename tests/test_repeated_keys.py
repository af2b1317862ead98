"""Every job with reference SQL agrees with DuckDB on tables whose dimension keys repeat.

The rows are made up for the test: a user id on two rows with different roles,
an account id on two rows, padded ids that collide after trimming, NULL and
unknown keys, events before sign-up and after deactivation.
"""

from __future__ import annotations

import pytest

from saaspulse.operators.reference_sql import available, reference_sql
from saaspulse.operators.activity import event_stats, user_weeks_from_events
from saaspulse.plans import jobs
from saaspulse.plans.model import Model
from tests.builders import raw_tables, wk
from tests.conftest import TIE_COLUMNS, assert_same_rows, duck, rows_of, spark_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("repeated_keys")
    raw = raw_tables(
        spark,
        accounts=[
            dict(account_id="a1", plan_tier="growth"),
            dict(account_id=" a1", plan_tier="starter", region=None),
            dict(account_id="a2", plan_tier="enterprise", region="NA", seats_purchased=0),
        ],
        users=[
            dict(user_id="u1", role_type="member"),
            dict(user_id="u1 ", role_type="admin", user_status="deactivated", deactivated_at_utc=wk(1, days=2)),
            dict(user_id="u2", account_id="a2", role_type="manager"),
            dict(user_id="u2", account_id="a2", role_type="manager"),
            dict(user_id="u3", account_id="a2", role_type=None, activated_at_utc=None),
        ],
        projects=[dict(project_id="p1"), dict(project_id="p1 ", project_status="  "), dict(project_id="p2", account_id="a2")],
        tasks=[
            dict(task_id="t1", task_status="done", completed_at_utc=wk(1, days=3)),
            dict(task_id="t2", assignee_user_id="u2", project_id="p2", account_id="a2", has_blocker=None,
                 task_status="in_progress", start_at_utc=wk(2), due_at_utc=wk(8)),
            dict(task_id="t3", assignee_user_id="ghost", task_status="Done", completed_at_utc=wk(3)),
            dict(task_id="t3", assignee_user_id="ghost", task_status="Done", completed_at_utc=wk(3)),
            dict(task_id="t4", assignee_user_id="  ", task_status="cancelled", priority=None, completed_at_utc=wk(2)),
        ],
        product_events=[
            dict(user_id="u1", event_at_utc=wk(0, hours=5)),
            dict(user_id="u1", event_name="login_succeeded", event_at_utc=wk(1, days=3),
                 ingested_at_utc=wk(1, days=5)),
            dict(user_id="u1", event_at_utc=wk(4, hours=1), ingested_at_utc=None),
            dict(user_id="u2", account_id="a2", event_at_utc=wk(0, hours=2)),
            dict(user_id="u2", account_id="a2", event_name="task_completed", event_at_utc=wk(4, hours=2),
                 ingested_at_utc=wk(4, days=1)),
            dict(user_id="u2", account_id="a1", event_name="handoff_completed", event_at_utc=wk(4, hours=3)),
            dict(user_id=None, account_id="a2", event_at_utc=wk(2)),
            dict(user_id="ghost", account_id="nowhere", event_name="  ", event_at_utc=wk(3)),
            dict(event_id="dup", user_id="u3", account_id="a2", event_at_utc=wk(5), ingested_at_utc=wk(5, hours=1)),
            dict(event_id="dup", user_id="u3", account_id="a2", event_at_utc=wk(5), ingested_at_utc=wk(5, hours=1)),
            dict(event_id="dup", user_id="u3", account_id="a2", event_at_utc=wk(5), ingested_at_utc=wk(6)),
            dict(user_id=" u3", account_id="a2", event_name="Task_Completed", event_at_utc=wk(5, hours=4),
                 ingested_at_utc=wk(5, hours=3)),
        ],
    )
    for name, df in raw.items():
        df.write.mode("overwrite").parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_user_weeks_are_the_same_with_and_without_a_final_aggregate(spark, folder):
    m = Model.from_folder(spark, folder)
    streamed = user_weeks_from_events(event_stats(m.events), m.users, m.accounts)
    assert m.user_weeks.count() > 0
    assert_same_rows(spark_rows(m.user_weeks), spark_rows(streamed))


@pytest.mark.parametrize("query", available())
def test_matches_reference_sql_with_repeated_keys(spark, folder, query):
    result = getattr(jobs, query)(spark, folder)
    expected = duck(folder).execute(reference_sql(query))
    names = [d[0] for d in expected.description]
    assert list(result.columns) == names
    ties = tuple(i for i, c in enumerate(names) if c in TIE_COLUMNS)
    assert_same_rows(spark_rows(result), rows_of(expected), tie_cols=ties)
