"""User-week activity and the weekly engagement measures built on it.

``user_week_activity`` is the hub of the engagement metrics. Its plan
pre-aggregates events to (user, event account, week) before any join, so the
largest table is reduced map-side before it is shuffled, and a hot user or
account costs one partial row per task instead of a skewed join partition.
Dimension rows are then attached to the much smaller per-week rows; a dimension
key that matches several rows multiplies counts exactly as a row-level join
would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import pct, ratio
from saaspulse.operators.enrich import event_time_columns
from saaspulse.settings import KEY_EVENTS

USER_WEEK_GRAIN = ("user_id", "account_id", "plan_tier", "region", "role_type", "activity_week_start_utc")
SEGMENTS = ("plan_tier", "region", "role_type")
SUMMED_STATS = ("n_events", "n_key", "n_supporting", "n_late", "lag_sum", "lag_n")


def user_week_activity(
    events: DataFrame, users: DataFrame, accounts: DataFrame, key_events: tuple[str, ...] = KEY_EVENTS
) -> DataFrame:
    """Per user, event account, segment and event week: counts, lateness and the post-deactivation flag.

    Inputs are staged tables. Segments come from the user (role) and from the
    event's own account (tier, region). A user-week is flagged when any of its
    events is strictly later than the user's deactivation time.
    """
    return user_weeks_from_stats(event_week_stats(events, key_events), users, accounts)


def event_week_stats(
    events: DataFrame, key_events: tuple[str, ...] = KEY_EVENTS, extra_keys: tuple = ()
) -> DataFrame:
    """Event statistics per user, event account and event week (and any ``extra_keys``).

    This is the map-side reduction of the events. Extra keys (such as an arrival
    flag) split the statistics; ``summed_stats`` puts them together again.
    """
    ev = event_time_columns(events, key_events)
    is_key, lag = F.col("is_key_event"), F.col("ingestion_lag_days")
    return ev.groupBy(
        "user_id", "account_id", F.col("event_week_start_utc").alias("activity_week_start_utc"), *extra_keys
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_key).alias("n_key"),
        F.count_if(~is_key).alias("n_supporting"),
        F.count_if("is_late_event").alias("n_late"),
        F.sum(lag).alias("lag_sum"),
        F.count(lag).alias("lag_n"),
        F.max("event_at_utc").alias("last_event_at"),
        F.min("event_at_utc").alias("first_event_at"),
    )


def event_stats(events: DataFrame, key_events: tuple[str, ...] = KEY_EVENTS) -> DataFrame:
    """One statistics row per event, in the shape ``user_weeks_from_events`` takes.

    Streams use this form: a stream cannot aggregate twice, so events meet the
    dimensions one by one and are aggregated once, into the state store.
    """
    ev = event_time_columns(events, key_events)
    is_key, lag = F.col("is_key_event"), F.col("ingestion_lag_days")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return ev.select(
        "user_id", "account_id", F.col("event_week_start_utc").alias("activity_week_start_utc"),
        one.alias("n_events"),
        F.when(is_key, one).otherwise(zero).alias("n_key"),
        F.when(~is_key, one).otherwise(zero).alias("n_supporting"),
        F.when(F.col("is_late_event"), one).otherwise(zero).alias("n_late"),
        lag.alias("lag_sum"),
        F.when(lag.isNotNull(), one).otherwise(zero).alias("lag_n"),
        F.col("event_at_utc").alias("last_event_at"),
        F.col("event_at_utc").alias("first_event_at"),
    )


def user_lookup(users: DataFrame) -> DataFrame:
    """One row per (user, role) with what the user-week aggregation needs from users.

    ``role_rows`` counts user rows with that role (the role lookup repeats
    events once per matching row); ``user_rows`` counts all rows of the user and
    ``first_deactivated_at`` is the earliest deactivation among them (the
    deactivation lookup is a second join on the user, so it repeats events
    again, and any of its times can flag a week). Both lookups become one small
    frame, so the large side is joined once.
    """
    per_role = users.groupBy("user_id", "role_type").agg(F.count("*").alias("role_rows"))
    per_user = users.groupBy("user_id").agg(
        F.count("*").alias("user_rows"), F.min("deactivated_at_utc").alias("first_deactivated_at")
    )
    return per_role.join(per_user, "user_id")


def summed_stats(stats: DataFrame) -> DataFrame:
    """Event statistics with finer keys summed away: one row per user, event account and week."""
    return stats.groupBy("user_id", "account_id", "activity_week_start_utc").agg(
        *[F.sum(c).alias(c) for c in SUMMED_STATS], F.max("last_event_at").alias("last_event_at")
    )


def _with_segments(stats: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Statistics with role, tier and region, weighted by the dimension rows that they match."""
    per_account = accounts.groupBy("account_id", "plan_tier", "region").agg(F.count("*").alias("account_rows"))
    joined = stats.join(user_lookup(users), "user_id", "left").join(per_account, "account_id", "left")
    m = F.coalesce(F.col("role_rows") * F.col("user_rows"), F.lit(1)) * F.coalesce("account_rows", F.lit(1))
    after = F.col("last_event_at") > F.col("first_deactivated_at")
    return joined.select(*USER_WEEK_GRAIN, *[(F.col(c) * m).alias(c) for c in SUMMED_STATS], after.alias("after_deactivation"))


def _user_weeks(rows: DataFrame) -> DataFrame:
    return rows.select(
        *USER_WEEK_GRAIN,
        F.col("n_events").alias("total_event_count"),
        F.col("n_key").alias("key_event_count"),
        (F.col("n_key") > 0).alias("is_active_week"),
        F.col("n_supporting").alias("supporting_event_count"),
        F.col("n_late").alias("late_event_count"),
        F.when(F.col("lag_n") > 0, F.col("lag_sum") / F.col("lag_n")).alias("avg_ingestion_lag_days"),
        F.coalesce("after_deactivation", F.lit(False)).alias("has_post_deactivation_activity"),
    )


def user_weeks_from_stats(stats: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """User-weeks from statistics that have one row per user, event account and week.

    Users and accounts are reduced to one row per role and segment, so every joined row is a user-week already.
    Nothing is grouped after the join, which leaves Spark free to split an account with very many rows.
    """
    return _user_weeks(_with_segments(stats, users, accounts))


def user_weeks_from_events(stats: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """User-weeks from one statistics row per event, aggregated once, after the joins, as a stream needs it."""
    return _user_weeks(
        _with_segments(stats, users, accounts)
        .groupBy(*USER_WEEK_GRAIN)
        .agg(*[F.sum(c).alias(c) for c in SUMMED_STATS], F.max("after_deactivation").alias("after_deactivation"))
    )


def clean_user_weeks(user_weeks: DataFrame) -> DataFrame:
    """Drop user-weeks flagged for activity after deactivation, earlier events included."""
    return user_weeks.filter(~F.coalesce(F.col("has_post_deactivation_activity"), F.lit(False)))


def clean_active_user_weeks(user_weeks: DataFrame) -> DataFrame:
    """User-weeks with a key event and no activity after deactivation."""
    return clean_user_weeks(user_weeks).filter(F.col("is_active_week"))


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys`` with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def _active_user(uw_user: str = "user_id") -> Column:
    return F.when(F.col("is_active_week"), F.col(uw_user))


def activity_aggregates(clean_weeks: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Distinct users and accounts, WAU and event sums of clean user-weeks per group."""
    avg_lag, total = F.col("avg_ingestion_lag_days"), F.col("total_event_count")
    return clean_weeks.groupBy(*keys).agg(
        F.count_distinct("account_id").alias("accounts_with_activity"),
        F.count_distinct("user_id").alias("users_with_any_activity"),
        F.count_distinct(_active_user()).alias("weekly_active_users"),
        F.sum(total).alias("total_event_count"),
        F.sum("key_event_count").alias("key_event_count"),
        F.sum("supporting_event_count").alias("supporting_event_count"),
        F.sum("late_event_count").alias("late_event_count"),
        # Each term is fixed to nine decimal places before summing, so the sum
        # does not depend on the order in which partitions are combined.
        F.sum(F.when(avg_lag.isNotNull(), (avg_lag * total).cast("decimal(38,9)"))).alias("lag_weighted_sum"),
    )


USER_ACTIVITY_WEEKLY_COLUMNS = (
    "week_start_utc", "plan_tier", "region", "role_type", "accounts_with_activity", "users_with_any_activity",
    "weekly_active_users", "active_among_engaged_users_pct", "avg_events_per_active_user",
    "avg_key_events_per_active_user", "total_event_count", "key_event_count", "supporting_event_count",
    "key_event_share_pct", "late_event_count", "late_event_rate_pct", "avg_ingestion_lag_days",
)


def user_activity_weekly(user_weeks: DataFrame) -> DataFrame:
    """Weekly engagement by plan tier, region and role, from clean user-weeks."""
    keys = ("week_start_utc", *SEGMENTS)
    agg = activity_aggregates(
        clean_user_weeks(user_weeks).withColumnRenamed("activity_week_start_utc", "week_start_utc"), keys
    )
    wau, total = F.col("weekly_active_users"), F.col("total_event_count")
    out = agg.select(
        *keys,
        "accounts_with_activity",
        "users_with_any_activity",
        "weekly_active_users",
        pct(wau, "users_with_any_activity").alias("active_among_engaged_users_pct"),
        ratio(total, wau).alias("avg_events_per_active_user"),
        ratio("key_event_count", wau).alias("avg_key_events_per_active_user"),
        "total_event_count",
        "key_event_count",
        "supporting_event_count",
        pct("key_event_count", total).alias("key_event_share_pct"),
        "late_event_count",
        pct("late_event_count", total).alias("late_event_rate_pct"),
        ratio("lag_weighted_sum", total).alias("avg_ingestion_lag_days"),
    )
    return sort_nulls_last(out, keys)


def approx_wau_by_segment(user_weeks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated WAU and engaged users per week and segment, with exact event sums.

    HyperLogLog++ sketches merge map-side, so no shuffle carries user ids.
    """
    keys = ("week_start_utc", *SEGMENTS)
    clean = clean_user_weeks(user_weeks).withColumnRenamed("activity_week_start_utc", "week_start_utc")
    return clean.groupBy(*keys).agg(
        F.approx_count_distinct(_active_user(), rsd).alias("approx_weekly_active_users"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users_with_any_activity"),
        F.sum("total_event_count").alias("total_event_count"),
        F.sum("key_event_count").alias("key_event_count"),
    )
