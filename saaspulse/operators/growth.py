"""Where active users and accounts come from: weekly growth, onboarding steps and first actions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.functions import day_start, days_between, instant, pct, week_start
from saaspulse.operators.activity import clean_active_user_weeks
from saaspulse.operators.retention import plus_days

ONBOARDING_DAYS = 28


def user_growth_weekly(user_weeks: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per week, plan tier and region: active users who are new, stayed or came back, and those lost since the week before.

    Users keep the segment of their first active week, so a change of account moves nobody.
    Each active week of a user is compared with the one before and the one after, and a
    week without a successor counts as a loss in the week that follows.
    """
    known = clean_active_user_weeks(user_weeks).where(F.col("user_id").isNotNull())
    active = known.select("user_id", F.col("activity_week_start_utc").alias("week")).distinct()
    weeks = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(weeks), F.lead("week").over(weeks)
    following = plus_days("week", 7)
    moves = active.select(
        "user_id", "week", following.alias("following"),
        F.when(before.isNull(), "new").when(plus_days(before, 7) == F.col("week"), "kept").otherwise("returned").alias("kind"),
        F.coalesce(after > following, F.lit(True)).alias("is_lost"),
    )
    here = F.struct(F.col("week").alias("week_start_utc"), "kind")
    gone = F.when(F.col("is_lost"), F.struct(F.col("following").alias("week_start_utc"), F.lit("lost").alias("kind")))
    changes = moves.select("user_id", F.explode(F.array_compact(F.array(here, gone))).alias("change")).select("user_id", "change.*")
    segments = cohorts.select("user_id", "plan_tier", "region")
    kind = F.col("kind")
    counted = changes.join(segments, "user_id").groupBy("week_start_utc", "plan_tier", "region").agg(
        F.count_if(kind != "lost").alias("active_users"),
        *[F.count_if(kind == k).alias(f"{k}_users") for k in ("new", "kept", "returned", "lost")],
    )
    # One row for each week and segment is left here.
    last = F.max(F.when(F.col("active_users") > 0, F.col("week_start_utc"))).over(Window.partitionBy())
    return counted.withColumn("last", last).where("week_start_utc <= last").drop("last")


def _first_time(rows: DataFrame, instant_column: str, name: str) -> DataFrame:
    """The earliest instant of each account's rows; rows without an account belong to none."""
    return rows.where("account_id != ''").groupBy("account_id").agg(F.min(instant_column).alias(name))


def account_onboarding_funnel(
    accounts: DataFrame, users: DataFrame, projects: DataFrame, tasks: DataFrame, as_of: datetime
) -> DataFrame:
    """Per sign-up week and plan tier, how many accounts took each onboarding step within four weeks.

    An account counts for a step if it took all steps before it too, in any order. Accounts
    whose four weeks were not over at ``as_of`` are left out.
    """
    ends = plus_days("created_at_utc", ONBOARDING_DAYS)
    steps = {
        "accounts_with_activated_user": _first_time(users, "activated_at_utc", "activated_at"),
        "accounts_with_project": _first_time(projects, "created_at_utc", "project_at"),
        "accounts_with_task": _first_time(tasks, "created_at_utc", "task_at"),
        "accounts_with_done_task": _first_time(tasks.where("task_status = 'done'"), "completed_at_utc", "done_at"),
    }
    rows = accounts.where(ends <= instant(as_of)).select("account_id", "plan_tier", "created_at_utc", ends.alias("ends"))
    reached: Column = F.lit(True)
    flags = []
    for name, first in steps.items():
        rows = rows.join(first, "account_id", "left")
        reached = reached & F.coalesce(F.col(first.columns[1]) < F.col("ends"), F.lit(False))
        flags.append(reached.alias(name))
    taken = rows.select(
        week_start("created_at_utc").alias("signup_week_start_utc"), "plan_tier", *flags,
        days_between(day_start("created_at_utc"), day_start("done_at")).alias("days"),
    )
    return taken.groupBy("signup_week_start_utc", "plan_tier").agg(
        F.count(F.lit(1)).alias("accounts_signed_up"),
        *[F.count_if(name).alias(name) for name in steps],
        F.median(F.when(F.col("accounts_with_done_task"), F.col("days"))).alias("median_days_to_done_task"),
    )


def retention_by_first_week_action(events: DataFrame, retention_users: DataFrame) -> DataFrame:
    """Per event name, week-4 retention of users with such an event in their first active week, and of all others."""
    users = retention_users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("cohort_week_start_utc").alias("week"), F.max("is_retained_w4").alias("is_retained")
    )
    all_users, all_retained = users.agg(F.count(F.lit(1)), F.count_if("is_retained")).first()
    named = events.where(F.col("event_name").isNotNull())
    actions = named.select("user_id", week_start("event_at_utc").alias("week"), "event_name").distinct()
    per = actions.join(users, ["user_id", "week"]).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("users_with_action"), F.count_if("is_retained").alias("retained_with_action")
    )
    others = per.withColumn("users_without_action", F.lit(all_users) - F.col("users_with_action")).withColumn(
        "retained_without_action", F.lit(all_retained) - F.col("retained_with_action")
    )
    return others.select(
        "event_name",
        "users_with_action", "retained_with_action", pct("retained_with_action", "users_with_action").alias("retention_with_pct"),
        "users_without_action", "retained_without_action",
        pct("retained_without_action", "users_without_action").alias("retention_without_pct"),
    )
