"""Approximate queries stay within their error bounds; plans stay on the JVM and prune their scans."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from saaspulse.operators import activity
from saaspulse.plans import jobs
from saaspulse.plans.model import Model
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_wau_within_bounds(spark, folder):
    m = Model.from_folder(spark, data_dir(folder))
    exact = activity.user_activity_weekly(m.user_weeks)
    approx = activity.approx_wau_by_segment(m.user_weeks)
    keys = ["week_start_utc", "plan_tier", "region", "role_type"]
    cond = [exact[k].eqNullSafe(approx[k]) for k in keys]
    rows = exact.join(approx, cond).collect()
    assert len(rows) == exact.count() == approx.count()
    for pair in (("weekly_active_users", "approx_weekly_active_users"), ("users_with_any_activity", "approx_users_with_any_activity")):
        errs = [abs(r[pair[1]] - r[pair[0]]) / max(r[pair[0]], 1) for r in rows]
        assert max(errs) <= 0.10
        assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r["total_event_count"] == r[exact.columns.index("total_event_count")] for r in rows)


def _rank_ok(values: list[int], picked, q: float) -> bool:
    n = len(values)
    if n == 0:
        return picked is None
    tol = max(1, 0.01 * n)
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == picked]
    return any(abs(p - q * n) <= tol for p in positions) or (
        positions and positions[0] - 1 <= q * n <= positions[-1]
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_have_the_right_rank(spark, folder):
    m = Model.from_folder(spark, data_dir(folder))
    got = {r.week_start_utc: r for r in jobs.approx_ingestion_lag_quantiles(spark, data_dir(folder)).collect()}
    lags = (
        m.events_enriched.groupBy("event_week_start_utc")
        .agg(F.collect_list("ingestion_lag_days").alias("lags"))
        .collect()
    )
    assert len(lags) == len(got)
    for r in lags:
        row = got[r.event_week_start_utc]
        assert row.events_with_lag == len(r.lags)
        for q, col in ((0.5, "lag_p50_days"), (0.9, "lag_p90_days"), (0.99, "lag_p99_days")):
            assert _rank_ok(r.lags, row[col], q), (r.event_week_start_utc, q)


PLANNED = (
    "user_activity_weekly", "cohort_retention_w4", "task_productivity_weekly", "exec_scorecard_weekly",
    "scorecard_by_segment", "daily_active_users", "check_foreign_keys", "activity_profile",
)


@pytest.mark.parametrize("query", PLANNED)
def test_plans_stay_on_the_jvm(spark, query):
    df = getattr(jobs, query)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_event_mix_sorts_no_events_for_unique_keys(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.event_name_mix_weekly(spark, data_dir("sf0.001"))
        assert df.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_event_scan_reads_only_needed_columns(spark):
    df = activity.user_activity_weekly(Model.from_folder(spark, data_dir("sf0.001")).user_weeks)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "product_events.parquet" in line]
    assert scans
    for line in scans:
        assert "entity_id" not in line and "event_id" not in line
