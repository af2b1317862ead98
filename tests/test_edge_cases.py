"""Hand-worked cases on tiny made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from saaspulse.operators import activity, retention
from tests.builders import model, ts, wk
from tests.conftest import spark_rows


def rows(df, *cols):
    """Rows of the chosen columns, timestamps as naive UTC whatever the host's zone."""
    return spark_rows(df.select(*cols))


def test_cleaning_trims_unicode_spaces_and_blanks(spark):
    m = model(
        spark,
        users=[dict(user_id="  u1 ", user_last_name="   ")],
        accounts=[dict(region="NA", account_id=" a1 ")],
    )
    u = m.users_enriched.first()
    assert (u.user_id, u.user_last_name, u.full_name, u.region) == ("u1", None, None, "NA")
    assert m.accounts.first().account_id == "a1"
    tab = model(spark, users=[dict(user_id="\tu1")]).users.first()
    assert tab.user_id == "\tu1"


def test_week_edges_and_midnight_lateness(spark):
    m = model(
        spark,
        product_events=[
            dict(event_at_utc=ts("2025-09-07 23:59:59"), ingested_at_utc=ts("2025-09-08 00:01:00")),
            dict(event_at_utc=ts("2025-09-08 00:00:00"), ingested_at_utc=ts("2025-09-08 23:59:00")),
        ],
    )
    got = sorted(rows(m.events_enriched, "event_week_start_utc", "ingestion_lag_days", "is_late_event"))
    assert got == [(ts("2025-09-01").replace(tzinfo=None), 1, True), (ts("2025-09-08").replace(tzinfo=None), 0, False)]


def test_tenure_can_be_negative(spark):
    m = model(spark, users=[dict(activated_at_utc=ts("2026-02-10"))])
    assert m.users_enriched.first().active_days == -10


def test_deactivation_drops_the_whole_week(spark):
    deactivated = wk(0, days=2)
    m = model(
        spark,
        users=[dict(user_status="deactivated", deactivated_at_utc=deactivated)],
        product_events=[
            dict(event_name="task_created", event_at_utc=wk(0, hours=9)),
            dict(event_name="login_succeeded", event_at_utc=wk(0, days=3)),
            dict(event_name="task_created", event_at_utc=wk(1, hours=1)),
        ],
    )
    flags = sorted(rows(m.user_weeks, "activity_week_start_utc", "has_post_deactivation_activity"))
    assert [f for _, f in flags] == [True, True]
    assert activity.user_activity_weekly(m.user_weeks).count() == 0


def test_event_at_the_deactivation_instant_is_not_flagged(spark):
    at = wk(0, days=2)
    m = model(spark, users=[dict(deactivated_at_utc=at)], product_events=[dict(event_at_utc=at)])
    assert m.user_weeks.first().has_post_deactivation_activity is False


def test_unnamed_events_count_only_in_total(spark):
    m = model(
        spark,
        product_events=[dict(event_name="task_completed"), dict(event_name="login_succeeded"), dict(event_name="  ")],
    )
    w = m.user_weeks.first()
    assert (w.total_event_count, w.key_event_count, w.supporting_event_count) == (3, 1, 1)


def test_orphan_events_are_kept_with_null_segments(spark):
    m = model(spark, product_events=[dict(user_id="nobody", account_id="nowhere")])
    w = m.user_weeks.first()
    assert (w.plan_tier, w.region, w.role_type, w.total_event_count) == (None, None, None, 1)


def test_rounding_follows_the_binary_value(spark):
    from saaspulse.functions import pct, ratio

    row = spark.range(1).select(
        ratio(F.lit(174), F.lit(80)).alias("a"), ratio(F.lit(201), F.lit(200)).alias("b"),
        pct(F.lit(1), F.lit(8)).alias("c"), ratio(F.lit(1), F.lit(0)).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == (2.17, 1.0, 12.5, None)


def test_inactive_users_count_as_engaged_and_their_events_per_active_user(spark):
    m = model(
        spark,
        users=[dict(user_id="u1"), dict(user_id="u2")],
        product_events=[dict(user_id="u1")] + [dict(user_id="u2", event_name="login_succeeded")] * 3,
    )
    r = activity.user_activity_weekly(m.user_weeks).first()
    assert (r.weekly_active_users, r.active_among_engaged_users_pct, r.avg_events_per_active_user) == (1, 50.0, 4.0)


def test_weighted_ingestion_lag(spark):
    late = dict(user_id="u1", event_at_utc=wk(0, hours=1), ingested_at_utc=wk(0, days=4, hours=1))
    m = model(
        spark,
        users=[dict(user_id="u1"), dict(user_id="u2")],
        product_events=[late] + [dict(user_id="u2")] * 3,
    )
    r = activity.user_activity_weekly(m.user_weeks).first()
    assert (r.avg_ingestion_lag_days, r.late_event_rate_pct) == (1.0, 25.0)


def _retention_case(spark, as_of=ts("2026-03-01")):
    ev = []
    for user, week in (("A", 0), ("B", 0), ("C", 0), ("B", 3), ("B", 5)):
        ev.append(dict(user_id=user, event_at_utc=wk(week, hours=2)))
    ev += [dict(user_id="A", event_at_utc=wk(4, hours=3))] * 2
    ev.append(dict(user_id="C", event_name="login_succeeded", event_at_utc=wk(4, hours=3)))
    users = [dict(user_id=u) for u in "ABC"]
    return model(spark, as_of=as_of, users=users, product_events=ev)


def test_week4_retention_is_strict(spark):
    m = _retention_case(spark)
    r = retention.cohort_retention(m.retention_users).first()
    assert (r.cohort_size, r.retained_users, r.churned_users, r.retention_rate_pct, r.avg_key_events_retained) == (
        3, 1, 2, 33.33, 2.0,
    )


def test_cohort_maturity_boundary(spark):
    assert _retention_case(spark, as_of=ts("2025-10-06")).retention_users.count() == 3
    assert _retention_case(spark, as_of=ts("2025-10-05 23:59:59")).retention_users.count() == 0


def test_outlier_boundary_and_same_day_finish(spark):
    m = model(
        spark,
        tasks=[
            dict(task_id="t30", start_at_utc=wk(0), due_at_utc=wk(0, days=30)),
            dict(task_id="t31", start_at_utc=wk(0), due_at_utc=wk(0, days=31)),
            dict(task_id="late", task_status="done", due_at_utc=wk(0, hours=9), completed_at_utc=wk(0, hours=17)),
        ],
    )
    got = {r.task_id: r for r in m.tasks_enriched.collect()}
    assert (got["t30"].is_outlier_due_date, got["t31"].is_outlier_due_date) == (False, True)
    assert (got["late"].is_overdue, got["late"].days_past_due) == (True, 0)


def test_moving_average_skips_nulls(spark):
    rates = [50.0, None, 20.0, None, None, None, None]
    df = spark.createDataFrame(
        [(wk(i), r) for i, r in enumerate(rates)], "week_start_utc timestamp, rate double"
    )
    from pyspark.sql import Window

    w = Window.orderBy("week_start_utc").rowsBetween(-3, 0)
    from saaspulse.functions import round2

    got = [r.ma for r in df.select(round2(F.avg("rate").over(w)).alias("ma")).collect()]
    assert got == [50.0, 50.0, 35.0, 35.0, 20.0, 20.0, None]


def test_models_are_queryable_by_name(spark):
    m = model(spark, product_events=[dict(), dict(event_name="login_succeeded")]).register_views()
    got = spark.sql("SELECT sum(total_event_count) AS n, sum(key_event_count) AS k FROM user_week_activity").first()
    assert (got.n, got.k) == (2, 1)
    assert spark.sql("SELECT count(*) FROM stage_events").first()[0] == 2
