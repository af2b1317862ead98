"""Jobs: each reads the raw tables of one folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters, stages the
tables, runs the operators and returns a lazy DataFrame; nothing is collected
to the driver. ``as_of`` defaults to the moment the job is called.
"""

from __future__ import annotations

import secrets
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaspulse.operators import (
    activity,
    backlog,
    delivery_forecast,
    engagement,
    generate,
    growth,
    lateness,
    lifecycle,
    monitoring,
    prediction,
    productivity,
    pseudonyms,
    quality,
    retention,
    scorecard,
)
from saaspulse.plans import catalog, marts
from saaspulse.plans.model import Model
from saaspulse.session import run_folder, use_utc
from saaspulse.settings import resolve_as_of
from saaspulse.sources import csv, read_raw_tables
from saaspulse.streaming import events as streaming


def _latest_week(df: DataFrame, column: str) -> datetime | None:
    """The Monday of the last week with a time in the column; None if it has none."""
    micros = df.agg(F.unix_micros(F.max(F.date_trunc("week", column)))).first()[0]
    return None if micros is None else datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)


def _latest_event_week(m: Model) -> datetime | None:
    return _latest_week(m.events, "event_at_utc")


def _latest_completion_week(m: Model) -> datetime:
    return _latest_week(m.tasks, "completed_at_utc") or datetime(1970, 2, 2, tzinfo=timezone.utc)


def _model(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> Model:
    return Model.from_folder(spark, data_dir, as_of)


# Staging and enrichment -------------------------------------------------------------------------


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts: trimmed id, blank text as NULL, every row kept."""
    return _model(spark, data_dir).accounts


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned users."""
    return _model(spark, data_dir).users


def stage_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned projects."""
    return _model(spark, data_dir).projects


def stage_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tasks; a blank assignee becomes NULL."""
    return _model(spark, data_dir).tasks


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product events, re-deliveries kept."""
    return _model(spark, data_dir).events


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with account attributes, lifecycle weeks, activation lag and tenure."""
    return _model(spark, data_dir).users_enriched


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with actor and account attributes, time buckets, lag, late and key flags."""
    return _model(spark, data_dir).events_enriched


def enrich_tasks(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Tasks with project, account and assignee attributes and derived flags at ``as_of``."""
    return _model(spark, data_dir, as_of).tasks_enriched


def load_trusted_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per product event with its deliveries; those that break a rule are set aside with the reason."""
    return catalog.load_trusted_events(_model(spark, data_dir), out_dir)


# Engagement and retention -----------------------------------------------------------------------


def user_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, event account, segment and event week: counts, lateness, post-deactivation flag."""
    return _model(spark, data_dir).user_weeks


def user_activity_weekly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly engagement mart by plan tier, region and role, stored as a table."""
    mart = activity.user_activity_weekly(_model(spark, data_dir).user_weeks)
    return marts.store_mart(spark, mart, "user_activity_weekly", out_dir)


def approx_wau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated WAU and engaged users per week and segment, for very large event volumes."""
    return activity.approx_wau_by_segment(_model(spark, data_dir).user_weeks)


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first clean active week, with its account and segment."""
    return _model(spark, data_dir).cohorts


def user_retention_w4_users(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per mature cohort user: active again exactly four weeks later?"""
    return _model(spark, data_dir, as_of).materialize("user_weeks").retention_users


def cohort_retention_w4(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Week-4 retention mart by cohort week and segment, stored as a table."""
    mart = retention.cohort_retention(_model(spark, data_dir, as_of).materialize("user_weeks").retention_users)
    return marts.store_mart(spark, mart, "cohort_retention_w4", out_dir)


# Tasks ------------------------------------------------------------------------------------------


def task_productivity_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Weekly task-flow mart by plan tier and region, stored as a table."""
    mart = productivity.task_productivity_weekly(_model(spark, data_dir, as_of).tasks_enriched)
    return marts.store_mart(spark, mart, "task_productivity_weekly", out_dir)


def approx_median_cycle_time(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Estimated median and p90 cycle time per completion week."""
    return productivity.approx_median_cycle_time(_model(spark, data_dir, as_of).tasks_enriched)


def task_cycle_time_by_priority(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Weekly done tasks by priority with median and p90 cycle time and on-time share."""
    return productivity.task_cycle_time_by_priority(_model(spark, data_dir, as_of).tasks_enriched)


def overdue_open_tasks(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Open tasks past due at ``as_of``, per account and project."""
    m = _model(spark, data_dir, as_of)
    return productivity.overdue_open_tasks(m.tasks_enriched, m.as_of)


def assignee_workload(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Open workload per assignee and account."""
    return productivity.assignee_workload(_model(spark, data_dir, as_of).tasks_enriched)


def project_delivery_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per project: task totals, flags, done share, median cycle time and last completion."""
    m = _model(spark, data_dir, as_of)
    return productivity.project_delivery_summary(m.projects, m.tasks_enriched)


def task_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current task rows per account, status and priority."""
    return productivity.task_status_snapshot(_model(spark, data_dir).tasks)


def open_backlog_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks at the end of each week by plan tier and region, with overdue ones and the median age."""
    return backlog.open_backlog_weekly(_model(spark, data_dir).tasks_enriched)


def blocker_resolution_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, blockers raised, how many were resolved since, and the median days that took."""
    return backlog.blocker_resolution_weekly(_model(spark, data_dir).events)


def predict_late_tasks(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """How likely each open task is to miss its due date, so that teams can step in before it is late.

    ``as_of`` is a Monday; without it, four weeks before the latest week in which a task was completed.
    """
    m = _model(spark, data_dir)
    then = _latest_completion_week(m) - timedelta(days=28) if as_of is None else resolve_as_of(as_of)
    return delivery_forecast.predict_late_tasks(m.tasks, then)


def forecast_project_completion(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """How many weeks each project needs to finish its open tasks at its recent pace.

    ``as_of`` is a Monday; without it, the latest week in which a task was completed starts then.
    """
    m = _model(spark, data_dir)
    then = _latest_completion_week(m) if as_of is None else resolve_as_of(as_of)
    return delivery_forecast.forecast_project_completion(m.tasks, then)


# Scorecards -------------------------------------------------------------------------------------


def exec_scorecard_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """One row per week: WAU and its change, engagement, lateness, retention and task flow; stored as a table."""
    m = _model(spark, data_dir, as_of).materialize("user_weeks", "tasks_enriched")
    mart = scorecard.exec_scorecard_weekly(m.user_weeks, m.retention_users, m.tasks_enriched)
    return marts.store_mart(spark, mart, "exec_scorecard_weekly", out_dir)


def scorecard_by_segment(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The weekly scorecard per plan tier, region and role."""
    m = _model(spark, data_dir, as_of).materialize("user_weeks", "tasks_enriched")
    return scorecard.scorecard_by_segment(m.user_weeks, m.retention_users, m.tasks_enriched)


def monitor_scorecard_kpis(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The seven named KPIs of each week against their last eight values."""
    return monitoring.monitor_scorecard_kpis(exec_scorecard_weekly(spark, data_dir, as_of))


# Engagement views -------------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users and events per UTC day, without flagged user-weeks."""
    m = _model(spark, data_dir)
    return engagement.daily_active_users(m.events, m.users, m.accounts)


def account_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and engaged users, events and seat use per account and week."""
    m = _model(spark, data_dir)
    return engagement.account_weekly_engagement(m.user_weeks, m.accounts)


def account_health_weekly(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per account and week: active users against seats, key events and task flow."""
    m = _model(spark, data_dir, as_of)
    return engagement.account_health_weekly(m.user_weeks, m.tasks_enriched, m.accounts)


def event_name_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users, key flag and share of the week per event week and name."""
    m = _model(spark, data_dir)
    return engagement.event_name_mix_weekly(m.events, m.users, m.accounts)


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last event, counts and clean active weeks."""
    m = _model(spark, data_dir).materialize("event_week_stats")
    return engagement.user_engagement_summary(m.event_week_stats, m.users, m.accounts)


def post_deactivation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: user-weeks and events dropped for activity after deactivation."""
    return engagement.post_deactivation_activity(_model(spark, data_dir).user_weeks)


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event mix by name and the spread of daily and weekly volume."""
    m = _model(spark, data_dir)
    return engagement.activity_profile(m.events, m.users, m.accounts)


def wau_as_of_ingestion_cutoff(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """WAU per week as known at an ingestion cutoff against the final figure.

    Without a cutoff, the latest event week's Monday is used: the figures as
    they stood when the last week opened.
    """
    m = _model(spark, data_dir)
    cutoff = cutoff or _latest_event_week(m) or m.as_of
    return engagement.wau_as_of_ingestion_cutoff(m.events, m.users, m.accounts, cutoff)


def retention_curve_by_offset(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Cohort retention at offsets of one to eight weeks."""
    m = _model(spark, data_dir, as_of).materialize("user_weeks")
    return retention.retention_curve_by_offset(m.cohorts, m.user_weeks, m.as_of)


def account_retention_w4(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Week-4 retention of accounts by cohort week."""
    m = _model(spark, data_dir, as_of).materialize("user_weeks")
    return retention.account_retention(m.user_weeks, m.as_of, m.settings.retention_weeks)


def predict_user_retention(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """How likely each newly active user is to be active again four weeks after the first active week.

    ``as_of`` is a Monday; without it, four weeks before the latest event week.
    """
    m = _model(spark, data_dir)
    if as_of is None:
        as_of = (_latest_event_week(m) or datetime(1970, 2, 2, tzinfo=timezone.utc)) - timedelta(days=28)
    known = prediction.known_at(m.raw, resolve_as_of(as_of))
    then = Model(known, resolve_as_of(as_of), m.settings).materialize("user_weeks")
    return prediction.predict_retention(then.user_weeks, then.cohorts, then.users, then.as_of)


def user_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's active users by plan tier and region: new, kept, returned and lost."""
    m = _model(spark, data_dir).materialize("user_weeks")
    return growth.user_growth_weekly(m.user_weeks, m.cohorts)


def account_onboarding_funnel(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """How far new accounts get in their first four weeks; ``as_of`` defaults to the latest creation of a task."""
    m = _model(spark, data_dir)
    if as_of is None:
        micros = m.tasks.agg(F.unix_micros(F.max("created_at_utc"))).first()[0]
        as_of = m.as_of if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
    return growth.account_onboarding_funnel(m.accounts, m.users, m.projects, m.tasks, as_of)


def retention_by_first_week_action(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Week-4 retention with and without each action in the first active week; ``as_of`` defaults to the latest event week's start."""
    m = _model(spark, data_dir)
    m = Model(m.raw, as_of or _latest_event_week(m) or m.as_of, m.settings).materialize("user_weeks", "retention_users")
    return growth.retention_by_first_week_action(m.events, m.retention_users)


# Late data --------------------------------------------------------------------------------------


def ingestion_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event week, the spread of events over ingestion-lag buckets."""
    m = _model(spark, data_dir)
    return lateness.ingestion_lag_distribution(m.events, m.users, m.accounts)


def approx_ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """50th, 90th and 99th percentile ingestion lag per event week."""
    m = _model(spark, data_dir)
    return lateness.lag_quantiles(m.events, m.users, m.accounts)


def late_arrivals_after_week_close(spark: SparkSession, data_dir: str, grace_days: int = 0) -> DataFrame:
    """Per event week, events that arrived after the week closed."""
    return lateness.late_arrivals_after_week_close(_model(spark, data_dir).events, grace_days)


def ingestion_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per UTC ingestion day."""
    return lateness.ingestion_volume_daily(_model(spark, data_dir).events)


# User lifecycle ---------------------------------------------------------------------------------


def user_activation_by_signup_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up cohorts by week and plan tier."""
    return lifecycle.user_activation_by_signup_week(_model(spark, data_dir).users_enriched)


def deactivated_user_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure of deactivated users by plan tier and role."""
    return lifecycle.deactivated_user_tenure(_model(spark, data_dir).users_enriched)


# Data quality -----------------------------------------------------------------------------------


def _staged(m: Model) -> dict[str, DataFrame]:
    return {
        "accounts": m.accounts,
        "users": m.users,
        "projects": m.projects,
        "tasks": m.tasks,
        "product_events": m.events,
    }


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and duplicate primary keys per table."""
    return quality.check_primary_keys(_staged(_model(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references per relationship."""
    return quality.check_foreign_keys(_staged(_model(spark, data_dir)))


def check_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the lifecycle order rules."""
    return quality.check_lifecycle(_staged(_model(spark, data_dir)))


def check_completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion events whose task is not done."""
    m = _model(spark, data_dir)
    return quality.check_completion_events(m.events, m.tasks)


def task_event_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and event name, task events that disagree with the status of their task."""
    m = _model(spark, data_dir)
    return quality.task_event_consistency(m.events, m.tasks)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each enumerated column's list."""
    return quality.check_domains(_staged(_model(spark, data_dir)))


def imperfection_rates(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Observed against target rates of planted imperfections."""
    m = _model(spark, data_dir, as_of)
    lags = lateness.lag_counts(m.events, m.users, m.accounts)
    return quality.imperfection_rates(m.users, m.tasks_enriched, lags)


def duplicate_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event week: ids delivered more than once, identical copies and later re-deliveries."""
    return quality.duplicate_event_deliveries(_model(spark, data_dir).events)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each raw table."""
    return quality.table_shapes(_model(spark, data_dir).raw)


# Input, output and the full refresh -------------------------------------------------------------


def build_marts_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Rebuild and replace the four stored marts; rows written per mart.

    Without ``out_dir`` the marts go to a new folder under the shared work folder.
    """
    use_utc(spark)
    target = out_dir or run_folder(spark, "marts")
    return marts.build_marts_full_refresh(spark, marts.read_inputs(spark, data_dir), target, as_of)


def build_model_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Make every view and mart queryable by name; kind and size of each."""
    use_utc(spark)
    return catalog.build_model_catalog(spark, marts.read_inputs(spark, data_dir), out_dir, as_of)


def export_raw_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each raw table as a headered CSV folder; rows written per table.

    Without ``out_dir`` the folders go to a new folder under the shared work folder.
    """
    use_utc(spark)
    return csv.export_raw_csv(read_raw_tables(spark, data_dir), out_dir or run_folder(spark, "raw_csv"))


def share_pseudonymous_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Copy the five tables without names or real ids, for outside analysts; returns the copy of the events.

    The copies replace earlier ones in ``out_dir`` (without it, they go to a new folder under the
    shared work folder) and can be read like the raw tables. The same ``secret`` gives the same
    pseudonyms; it should be long and random. Without one, the run makes its own and forgets it.
    The query plan holds the secret, so don't hand out Spark's event logs of this job.
    """
    folder, secret = out_dir or run_folder(spark, "shared_tables"), secret or secrets.token_hex(32)
    for name, staged in _staged(_model(spark, data_dir)).items():
        pseudonyms.without_identity(staged, secret).write.mode("overwrite").parquet(f"{folder}/{name}.parquet", compression="zstd")
    return spark.read.parquet(f"{folder}/product_events.parquet")


# Streams ----------------------------------------------------------------------------------------


def event_source(data_dir: str) -> str:
    """The product events of a folder as a file-stream source: a glob naming the one table."""
    return f"{data_dir.rstrip('/')}/{{product_events.parquet}}"


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product events into a table partitioned by event week; the table's rows."""
    out = run_folder(spark, "stream_ingest_events")
    streaming.stream_ingest_events(spark, event_source(data_dir), f"{out}/table", f"{out}/checkpoint")
    return streaming.read_ingested_events(spark, f"{out}/table")


def stream_user_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-week activity maintained from the event stream; the stored user-weeks."""
    m = _model(spark, data_dir)
    out = run_folder(spark, "stream_user_week_activity")
    streaming.stream_user_week_activity(
        spark, event_source(data_dir), m.users, m.accounts, f"{out}/table", f"{out}/checkpoint"
    )
    return streaming.read_user_weeks(spark, f"{out}/table")


def stream_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active and engaged users maintained from the event stream."""
    m = _model(spark, data_dir)
    out = run_folder(spark, "stream_weekly_active_users")
    streaming.stream_user_week_activity(
        spark, event_source(data_dir), m.users, m.accounts, f"{out}/user_weeks", f"{out}/checkpoint",
        weekly_path=f"{out}/weekly",
    )
    return streaming.read_weekly_active_users(spark, f"{out}/weekly")


def stream_late_event_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and missing-arrival counts per event week, maintained from the raw event stream."""
    out = run_folder(spark, "stream_late_event_monitor")
    streaming.stream_late_event_monitor(spark, event_source(data_dir), f"{out}/table", f"{out}/checkpoint")
    return streaming.read_monitor(spark, f"{out}/table")


# Generation -------------------------------------------------------------------------------------


def generate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated accounts, as many as the folder holds and with the same shares of tiers, regions and seats."""
    cfg = generate.config_like(_model(spark, data_dir).accounts)
    return generate.generate_accounts(spark, cfg.n_accounts, cfg)


def generate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated users for the folder's accounts."""
    m = _model(spark, data_dir)
    return generate.generate_users(m.accounts)


def generate_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated projects for the folder's accounts, owned by the folder's users."""
    m = _model(spark, data_dir)
    return generate.generate_projects(m.accounts, m.users)


def generate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated tasks for the folder's projects, created by and assigned to the folder's users."""
    m = _model(spark, data_dir)
    return generate.generate_tasks(m.projects, m.users)


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated events for the folder's tasks, acted by the folder's users."""
    m = _model(spark, data_dir)
    return generate.generate_events(m.tasks, m.users)


def generate_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate a dataset on accounts like those of the folder, write it as raw Parquet, and report its shape."""
    cfg = generate.config_like(_model(spark, data_dir).accounts)
    target = (out_dir or run_folder(spark, "generated")).rstrip("/")
    generate.write_dataset(spark, cfg, target)
    return quality.table_shapes(read_raw_tables(spark, target))
