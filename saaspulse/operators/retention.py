"""Cohorts and week-N retention of users and accounts.

A user's cohort is the first *clean active* week (a key event, no activity
after deactivation), not the sign-up week. Retention is strict: only the
exact target week counts, and cohorts whose target week has not fully elapsed
at ``as_of`` are left out rather than counted as churned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import instant, pct, round2
from saaspulse.operators.activity import SEGMENTS, clean_active_user_weeks, sort_nulls_last


def plus_days(c: Column | str, days: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c + F.make_dt_interval(F.lit(days))


def nulls_last_key(names: Sequence[str]) -> list[Column]:
    """Fields that sort a struct by these columns, NULL after every value."""
    parts: list[Column] = []
    for name in names:
        parts += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name).alias(name)]
    return parts


def user_cohorts(user_weeks: DataFrame) -> DataFrame:
    """Each user's first clean active week, with that user-week's account and segment.

    Ties within the week go to the smallest account, tier, region and role,
    NULLs last. One aggregation keyed by user replaces a per-user window sort:
    ``min`` of a struct combines map-side.
    """
    clean = clean_active_user_weeks(user_weeks)
    tie_order = ("account_id", "plan_tier", "region", "role_type")
    first = clean.groupBy("user_id").agg(
        F.min(F.struct(F.col("activity_week_start_utc").alias("week"), *nulls_last_key(tie_order))).alias("c")
    )
    return first.select(
        "user_id",
        *[F.col("c").getField(name).alias(name) for name in tie_order],
        F.col("c.week").alias("cohort_week_start_utc"),
    )


def user_retention_users(cohorts: DataFrame, user_weeks: DataFrame, as_of: datetime, weeks: int = 4) -> DataFrame:
    """Per mature cohort user: active again exactly ``weeks`` weeks after the cohort week?

    A user-week of any account counts, as long as it is clean and active.
    """
    mature = cohorts.filter(plus_days("cohort_week_start_utc", 7 * (weeks + 1)) <= instant(as_of)).withColumn(
        "retention_target_week_start_utc", plus_days("cohort_week_start_utc", 7 * weeks)
    )
    returns = clean_active_user_weeks(user_weeks).select(
        F.col("user_id").alias("r_user_id"),
        F.col("activity_week_start_utc").alias("retained_week_start_utc"),
        F.col("key_event_count").alias("r_key_events"),
    )
    joined = mature.join(
        returns,
        (F.col("user_id") == F.col("r_user_id"))
        & (F.col("retention_target_week_start_utc") == F.col("retained_week_start_utc")),
        "left",
    )
    return joined.select(
        "user_id", "account_id", *SEGMENTS, "cohort_week_start_utc", "retention_target_week_start_utc",
        "retained_week_start_utc",
        F.coalesce(F.col("r_key_events"), F.lit(0).cast("long")).alias("retained_key_event_count"),
        F.col("retained_week_start_utc").isNotNull().alias("is_retained_w4"),
        F.lit(1).alias("cohort_user_count"),
    )


def cohort_retention(retention_users: DataFrame) -> DataFrame:
    """Cohort size, retained and churned users, rate and retained users' key events per cohort and segment."""
    keys = ("cohort_week_start_utc", *SEGMENTS)
    retained = F.col("is_retained_w4")
    agg = retention_users.groupBy(*keys).agg(
        F.sum("cohort_user_count").cast("long").alias("cohort_size"),
        F.count_if(retained).alias("retained_users"),
        F.count_if(~retained).alias("churned_users"),
        F.avg(F.when(retained, F.col("retained_key_event_count"))).alias("avg_key_retained"),
    )
    out = agg.select(
        *keys, "cohort_size", "retained_users", "churned_users",
        pct("retained_users", "cohort_size").alias("retention_rate_pct"),
        round2("avg_key_retained").alias("avg_key_events_retained"),
    )
    return sort_nulls_last(out, keys)


def retention_curve_by_offset(
    cohorts: DataFrame, user_weeks: DataFrame, as_of: datetime, max_offset: int = 8
) -> DataFrame:
    """Cohort retention at offsets of 1 to ``max_offset`` weeks, one curve per cohort week.

    Each cohort row fans out to a fixed number of offsets; returning users are
    matched on (user, week) against distinct clean active user-weeks.
    """
    offsets = F.explode(F.sequence(F.lit(1), F.lit(max_offset))).alias("offset_weeks")
    fanned = cohorts.select("user_id", "cohort_week_start_utc", offsets)
    mature = fanned.filter(
        F.col("cohort_week_start_utc") + F.make_dt_interval(7 * (F.col("offset_weeks") + 1)) <= instant(as_of)
    ).withColumn("target_week", F.col("cohort_week_start_utc") + F.make_dt_interval(7 * F.col("offset_weeks")))
    returns = (
        clean_active_user_weeks(user_weeks)
        .filter(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("r_user_id"), F.col("activity_week_start_utc").alias("target_week"))
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    joined = mature.join(
        returns, (F.col("user_id") == F.col("r_user_id")) & (mature["target_week"] == returns["target_week"]), "left"
    )
    per = joined.groupBy("cohort_week_start_utc", F.col("offset_weeks").cast("int").alias("offset_weeks")).agg(
        F.count("*").alias("cohort_size"),
        F.count_distinct(F.when(F.col("returned"), F.col("user_id"))).alias("retained_users"),
    )
    return per.select(
        "cohort_week_start_utc", "offset_weeks", "cohort_size", "retained_users",
        pct("retained_users", "cohort_size").alias("retention_rate_pct"),
    )


def account_retention(user_weeks: DataFrame, as_of: datetime, weeks: int = 4) -> DataFrame:
    """Week-N retention of accounts by the first week each account had a clean active user."""
    account_weeks = (
        clean_active_user_weeks(user_weeks)
        .filter(F.col("account_id").isNotNull())
        .select("account_id", F.col("activity_week_start_utc").alias("week"))
        .distinct()
    )
    cohorts = account_weeks.groupBy("account_id").agg(F.min("week").alias("cohort_week_start_utc"))
    mature = cohorts.filter(plus_days("cohort_week_start_utc", 7 * (weeks + 1)) <= instant(as_of))
    back = account_weeks.select(F.col("account_id").alias("b_account_id"), F.col("week").alias("b_week"))
    joined = mature.join(
        back,
        (F.col("account_id") == F.col("b_account_id"))
        & (plus_days("cohort_week_start_utc", 7 * weeks) == F.col("b_week")),
        "left",
    )
    per = joined.groupBy("cohort_week_start_utc").agg(
        F.count("*").alias("cohort_accounts"), F.count("b_week").alias("retained_accounts")
    )
    return per.select(
        "cohort_week_start_utc", "cohort_accounts", "retained_accounts",
        (F.col("cohort_accounts") - F.col("retained_accounts")).alias("churned_accounts"),
        pct("retained_accounts", "cohort_accounts").alias("retention_rate_pct"),
    )
