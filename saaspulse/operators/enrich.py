"""Enrichment: attach dimension attributes and derived columns to each fact row.

Every join is a left equi-join, so a fact row repeats once per matching
dimension row and keeps NULL attributes when nothing matches. No broadcast of a
dimension is forced: Spark broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks it at run time), and
uses a sort-merge join, split on skewed keys, otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import day_start, days_between, full_name, instant, week_start
from saaspulse.settings import DEFAULT, KEY_EVENTS

#: So many keys with their counts take a few MB.
FEW_KEYS = 50_000


def enrich_users(users: DataFrame, accounts: DataFrame, tenure_end: datetime = DEFAULT.tenure_end) -> DataFrame:
    """Staged users with their account's name, tier and region, lifecycle weeks and tenure."""
    acc = accounts.select("account_id", "account_name", "plan_tier", "region")
    u = users.join(acc, "account_id", "left")
    return u.select(
        "user_id", "account_id", "user_first_name", "user_last_name",
        full_name("user_first_name", "user_last_name").alias("full_name"),
        "role_type", "user_status", "created_at_utc", "activated_at_utc", "deactivated_at_utc",
        "account_name", "plan_tier", "region",
        week_start("created_at_utc").alias("created_week_start_utc"),
        week_start("activated_at_utc").alias("activated_week_start_utc"),
        week_start("deactivated_at_utc").alias("deactivated_week_start_utc"),
        days_between("created_at_utc", "activated_at_utc").alias("activation_lag_days"),
        days_between("activated_at_utc", F.coalesce("deactivated_at_utc", instant(tenure_end))).alias("active_days"),
        (F.col("user_status") == "deactivated").alias("is_deactivated"),
    )


def event_time_columns(events: DataFrame, key_events: tuple[str, ...] = KEY_EVENTS) -> DataFrame:
    """Event week and day, ingestion lag in UTC midnights, late and key flags."""
    lag = days_between("event_at_utc", "ingested_at_utc")
    return events.select(
        "*",
        week_start("event_at_utc").alias("event_week_start_utc"),
        day_start("event_at_utc").alias("event_day_utc"),
        lag.alias("ingestion_lag_days"),
        (lag > 0).alias("is_late_event"),
        F.col("event_name").isin(*key_events).alias("is_key_event"),
    )


def enrich_events(
    events: DataFrame, users: DataFrame, accounts: DataFrame, key_events: tuple[str, ...] = KEY_EVENTS
) -> DataFrame:
    """Staged events with actor and account attributes.

    The account is the event's own ``account_id``, not the user's.
    """
    usr = users.select(
        "user_id", "user_first_name", "user_last_name",
        full_name("user_first_name", "user_last_name").alias("full_name"), "role_type", "user_status",
    )
    acc = accounts.select("account_id", "account_name", "plan_tier", "region")
    e = event_time_columns(events, key_events).join(usr, "user_id", "left").join(acc, "account_id", "left")
    return e.select(
        "event_id", "account_id", "user_id", "event_name", "entity_type", "entity_id",
        "event_at_utc", "ingested_at_utc", "user_first_name", "user_last_name", "full_name",
        "role_type", "user_status", "account_name", "plan_tier", "region",
        "event_week_start_utc", "event_day_utc", "ingestion_lag_days", "is_late_event", "is_key_event",
    )


def task_flags(tasks: DataFrame, as_of: datetime, outlier_due_days: int = DEFAULT.outlier_due_days) -> DataFrame:
    """Lifecycle weeks, status flags and day counts of staged tasks, measured at ``as_of``."""
    closed = F.coalesce(F.col("completed_at_utc"), instant(as_of))
    status = F.col("task_status")
    return tasks.select(
        "*",
        week_start("created_at_utc").alias("created_week_start_utc"),
        week_start("start_at_utc").alias("start_week_start_utc"),
        week_start("completed_at_utc").alias("completed_week_start_utc"),
        F.col("assignee_user_id").isNull().alias("is_unassigned"),
        (status == "done").alias("is_completed"),
        (status == "cancelled").alias("is_cancelled"),
        ((status == "blocked") | F.col("has_blocker")).alias("is_blocked"),
        (F.col("due_at_utc") < closed).alias("is_overdue"),
        (days_between("start_at_utc", "due_at_utc") > outlier_due_days).alias("is_outlier_due_date"),
        days_between("created_at_utc", "start_at_utc").alias("lead_days"),
        days_between("start_at_utc", closed).alias("cycle_days"),
        days_between("due_at_utc", closed).alias("days_past_due"),
    )


ENRICHED_TASK_COLUMNS = (
    "task_id", "account_id", "project_id", "created_by_user_id", "assignee_user_id", "task_status",
    "priority", "has_blocker", "created_at_utc", "start_at_utc", "due_at_utc", "completed_at_utc",
    "project_status", "owner_user_id", "account_name", "plan_tier", "region", "assignee_full_name",
    "assignee_role", "created_week_start_utc", "start_week_start_utc", "completed_week_start_utc",
    "is_unassigned", "is_completed", "is_cancelled", "is_blocked", "is_overdue", "is_outlier_due_date",
    "lead_days", "cycle_days", "days_past_due",
)


def enrich_tasks(
    tasks: DataFrame,
    projects: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    as_of: datetime,
    outlier_due_days: int = DEFAULT.outlier_due_days,
) -> DataFrame:
    """Staged tasks with project, account and assignee attributes and derived flags."""
    prj = projects.select("project_id", "project_status", "owner_user_id")
    acc = accounts.select("account_id", "account_name", "plan_tier", "region")
    usr = users.select(
        F.col("user_id").alias("assignee_user_id"),
        full_name("user_first_name", "user_last_name").alias("assignee_full_name"),
        F.col("role_type").alias("assignee_role"),
    )
    t = (
        task_flags(tasks, as_of, outlier_due_days)
        .join(prj, "project_id", "left")
        .join(acc, "account_id", "left")
        .join(usr, "assignee_user_id", "left")
    )
    return t.select(*ENRICHED_TASK_COLUMNS)


def _repeated_keys(dimension: DataFrame, key: str, rows: str) -> DataFrame:
    """Keys that several rows of a dimension have, with their number.

    They are counted at once: if there are few, as usual, they are sent to every
    task, so that the other side of a join need not be shuffled and sorted.
    """
    repeated = dimension.groupBy(key).agg(F.count("*").alias(rows)).where(F.col(rows) > 1)
    return F.broadcast(repeated) if repeated.limit(FEW_KEYS + 1).count() <= FEW_KEYS else repeated


def row_multiplicity(per_key: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``m``: how many rows each event row becomes in ``enrich_events``.

    ``per_key`` holds event rows or pre-aggregated event counts with
    ``user_id`` and ``account_id``. An event repeats once per matching user row
    and once per matching account row; an unmatched side counts once. Joining
    pre-aggregated counts to per-key row counts keeps event-row measures exact
    without joining every event row to the dimensions. Only keys with several
    rows are joined, see ``_repeated_keys``.
    """
    user_rows = _repeated_keys(users, "user_id", "__user_rows")
    account_rows = _repeated_keys(accounts, "account_id", "__account_rows")
    return (
        per_key.join(user_rows, "user_id", "left")
        .join(account_rows, "account_id", "left")
        .withColumn("m", F.coalesce("__user_rows", F.lit(1)) * F.coalesce("__account_rows", F.lit(1)))
        .drop("__user_rows", "__account_rows")
    )
