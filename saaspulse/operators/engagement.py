"""Further engagement views: daily actives, accounts, event mix, per-user summaries.

Queries over event rows pre-aggregate events by user, account and their own
keys before any join, then weight the counts by ``row_multiplicity``, so the
largest table is reduced map-side and is never joined row by row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.functions import instant, pct, week_start
from saaspulse.operators.activity import (
    activity_aggregates,
    clean_active_user_weeks,
    clean_user_weeks,
    event_week_stats,
    user_lookup,
    summed_stats,
    user_weeks_from_stats,
)
from saaspulse.operators.enrich import event_time_columns, row_multiplicity
from saaspulse.operators.productivity import full_join_on, task_flow
from saaspulse.settings import KEY_EVENTS


def daily_active_users(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily active users and event volume per UTC day, without flagged user-weeks.

    One scan: events are reduced to per user, account and day statistics,
    which both decide each user-week's post-deactivation flag (a window over
    the at most seven day rows of a user-week) and give the daily counts.
    """
    ev = event_time_columns(events)
    is_key, lag = F.col("is_key_event"), F.col("ingestion_lag_days")
    per_day = ev.groupBy(
        "user_id", "account_id", F.col("event_week_start_utc").alias("activity_week_start_utc"), "event_day_utc"
    ).agg(
        F.count("*").alias("n"),
        F.count_if(is_key).alias("k"),
        F.max("event_at_utc").alias("last_event_at"),
    )
    # The window stands before the joins: after them Spark would run it with a whole account in one task.
    user_week = Window.partitionBy("user_id", "account_id", "activity_week_start_utc")
    timed = per_day.withColumn("last_event_at", F.max("last_event_at").over(user_week))
    rows = timed.join(user_lookup(users), "user_id", "left").join(accounts.select("account_id"), "account_id", "left")
    kept = rows.filter(~F.coalesce(F.col("last_event_at") > F.col("first_deactivated_at"), F.lit(False)))
    # An enriched event row repeats once per user row with its role; the
    # deactivation lookup does not repeat events here.
    m = F.coalesce(F.col("role_rows"), F.lit(1))
    return kept.groupBy(F.col("event_day_utc").alias("day_start_utc")).agg(
        F.count_distinct(F.when(F.col("k") > 0, F.col("user_id"))).alias("daily_active_users"),
        F.count_distinct("user_id").alias("users_with_any_activity"),
        F.sum(F.col("n") * m).alias("total_event_count"),
        F.sum(F.col("k") * m).alias("key_event_count"),
    )


def account_weekly_engagement(user_weeks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active and engaged users, events and seat use per account and week."""
    clean = clean_user_weeks(user_weeks).filter(F.col("account_id").isNotNull())
    per = clean.groupBy("account_id", F.col("activity_week_start_utc").alias("week_start_utc")).agg(
        F.count_distinct(F.when(F.col("is_active_week"), F.col("user_id"))).alias("active_users"),
        F.count_distinct("user_id").alias("engaged_users"),
        F.sum("total_event_count").alias("total_event_count"),
        F.sum("key_event_count").alias("key_event_count"),
    )
    seats = accounts.select("account_id", "seats_purchased")
    out = per.join(seats, "account_id", "left")
    return out.select(
        "account_id", "week_start_utc", "active_users", "engaged_users", "total_event_count", "key_event_count",
        "seats_purchased", pct("active_users", "seats_purchased").alias("seat_utilization_pct"),
    )


def event_name_mix_weekly(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events, distinct users, key flag and share of the week per event week and name.

    A user rarely has several events of one name in a week, so events are not reduced per user
    and account first: that would hold nearly every event in memory twice.
    """
    rows = events.select("user_id", "account_id", week_start("event_at_utc").alias("week_start_utc"), "event_name")
    mix = row_multiplicity(rows, users, accounts).groupBy("week_start_utc", "event_name").agg(
        F.sum("m").alias("event_count"),
        F.count_distinct("user_id").alias("distinct_users"),
    )
    week_total = F.sum("event_count").over(Window.partitionBy("week_start_utc"))
    return mix.select(
        "week_start_utc", "event_name", "event_count", "distinct_users",
        F.col("event_name").isin(*KEY_EVENTS).alias("is_key_event"),
        pct("event_count", week_total).alias("share_pct"),
    )


def user_engagement_summary(stats: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user with events: first and last event, counts, clean active weeks and the last of them.

    ``stats`` are ``event_week_stats`` of the events. Both halves come from
    them: event counts weighted by how many enriched rows each event becomes,
    and the clean active weeks from the user-weeks built on the same rows, so
    the events are reduced once.
    """
    known = stats.filter(F.col("user_id").isNotNull())
    weighted = row_multiplicity(known, users, accounts)
    m = F.col("m")
    summary = weighted.groupBy("user_id").agg(
        F.min("first_event_at").alias("first_event_at_utc"),
        F.max("last_event_at").alias("last_event_at_utc"),
        F.sum(F.col("n_events") * m).alias("total_events"),
        F.sum(F.col("n_key") * m).alias("key_events"),
        F.sum(F.col("n_late") * m).alias("late_events"),
    )
    active = clean_active_user_weeks(user_weeks_from_stats(known, users, accounts)).groupBy("user_id").agg(
        F.count_distinct("activity_week_start_utc").alias("active_weeks"),
        F.max("activity_week_start_utc").alias("last_active_week_start_utc"),
    )
    out = summary.join(active, "user_id", "left")
    return out.select(
        "user_id", "first_event_at_utc", "last_event_at_utc", "total_events", "key_events", "late_events",
        F.coalesce(F.col("active_weeks"), F.lit(0).cast("long")).alias("active_weeks"),
        "last_active_week_start_utc",
    )


def post_deactivation_activity(user_weeks: DataFrame) -> DataFrame:
    """Per week: user-weeks dropped for activity after deactivation, and the events they take."""
    flagged = F.col("has_post_deactivation_activity")
    per = user_weeks.groupBy(F.col("activity_week_start_utc").alias("week_start_utc")).agg(
        F.count_if(flagged).alias("flagged_user_weeks"),
        F.count_distinct(F.when(flagged, F.col("user_id"))).alias("flagged_users"),
        F.sum(F.when(flagged, F.col("total_event_count")).otherwise(0)).alias("dropped_events"),
        F.sum(F.when(flagged, F.col("key_event_count")).otherwise(0)).alias("dropped_key_events"),
        F.sum("total_event_count").alias("week_events"),
    )
    return per.filter(F.col("flagged_user_weeks") > 0).select(
        "week_start_utc", "flagged_user_weeks", "flagged_users", "dropped_events", "dropped_key_events",
        pct("dropped_events", "week_events").alias("share_dropped_pct"),
    )


def _periods(counts: DataFrame, period: str, step_days: int) -> DataFrame:
    """Per-period counts over every period from the first to the last, empty ones as 0."""
    bounds = counts.agg(F.min(period).alias("lo"), F.max(period).alias("hi"))
    every = bounds.select(
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(F.lit(step_days)))).alias(period)
    )
    return every.join(counts, period, "left").select(period, F.coalesce("n", F.lit(0)).alias("n"))


def activity_profile(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Event mix by name, and the mean and sample spread of daily and weekly event volume."""
    per = event_time_columns(events).groupBy(
        "user_id", "account_id", "event_name", "event_day_utc", "event_week_start_utc"
    ).agg(F.count("*").alias("n"))
    weighted = row_multiplicity(per, users, accounts).select(
        "event_name", "event_day_utc", "event_week_start_utc", (F.col("n") * F.col("m")).alias("n")
    )
    by_name = weighted.groupBy("event_name").agg(F.sum("n").alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())
    names = by_name.select(
        F.lit("event_name").alias("profile"),
        F.col("event_name").alias("item"),
        "event_count",
        pct("event_count", total).alias("share_pct"),
        F.lit(None).cast("double").alias("mean_per_period"),
        F.lit(None).cast("double").alias("stddev_per_period"),
    )
    summaries = []
    for profile, period, step in (("daily", "event_day_utc", 1), ("weekly", "event_week_start_utc", 7)):
        counts = weighted.groupBy(period).agg(F.sum("n").alias("n"))
        filled = _periods(counts, period, step)
        summaries.append(
            filled.agg(
                F.avg("n").alias("mean_per_period"), F.stddev_samp("n").alias("stddev_per_period")
            ).select(
                F.lit(profile).alias("profile"),
                F.lit(None).cast("string").alias("item"),
                F.lit(None).cast("long").alias("event_count"),
                F.lit(None).cast("double").alias("share_pct"),
                "mean_per_period",
                "stddev_per_period",
            )
        )
    return names.unionByName(summaries[0]).unionByName(summaries[1])


def weekly_activity(user_weeks: DataFrame) -> DataFrame:
    """WAU and total events per activity week, from clean user-weeks."""
    clean = clean_user_weeks(user_weeks).withColumnRenamed("activity_week_start_utc", "week_start_utc")
    return activity_aggregates(clean, ("week_start_utc",)).select(
        "week_start_utc", "weekly_active_users", "users_with_any_activity", "total_event_count"
    )


def wau_as_of_ingestion_cutoff(
    events: DataFrame, users: DataFrame, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    """WAU and events per week as known at an ingestion cutoff, against the final figures."""
    # One reduction of the events serves both figures. For the figures at the
    # cutoff, statistics of events that had not arrived count zero and cannot
    # flag a week; a user-week left with no arrived events is then inactive and
    # adds no events, so it changes neither figure.
    arrived = F.coalesce(F.col("ingested_at_utc") <= instant(cutoff), F.lit(False)).alias("arrived")
    stats = event_week_stats(events.withColumn("arrived", arrived), extra_keys=("arrived",))
    zero = F.lit(0).cast("long")
    known = F.col("arrived")
    at_cutoff_stats = stats.select(
        "user_id", "account_id", "activity_week_start_utc",
        *[F.when(known, F.col(c)).otherwise(zero).alias(c) for c in ("n_events", "n_key", "n_supporting", "n_late", "lag_n")],
        F.when(known, F.col("lag_sum")).alias("lag_sum"),
        F.when(known, F.col("last_event_at")).alias("last_event_at"),
    )
    arrived_weeks = user_weeks_from_stats(summed_stats(at_cutoff_stats), users, accounts).where("total_event_count > 0")
    at_cutoff = weekly_activity(arrived_weeks).select(
        "week_start_utc",
        F.col("weekly_active_users").alias("wau_at_cutoff"),
        F.col("total_event_count").alias("events_at_cutoff"),
    )
    final = weekly_activity(user_weeks_from_stats(summed_stats(stats), users, accounts)).select(
        "week_start_utc",
        F.col("weekly_active_users").alias("wau_final"),
        F.col("total_event_count").alias("events_final"),
    )
    both = full_join_on(at_cutoff, final, ("week_start_utc",), null_safe=False)
    zero = F.lit(0).cast("long")
    cols = {c: F.coalesce(F.col(c), zero) for c in ("wau_at_cutoff", "events_at_cutoff", "wau_final", "events_final")}
    return both.select(
        "week_start_utc", *[v.alias(k) for k, v in cols.items()],
        (cols["wau_final"] - cols["wau_at_cutoff"]).alias("restated_users"),
    )



def account_health_weekly(user_weeks: DataFrame, tasks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and week: active users against seats, key events, and task flow.

    A row exists for each (non-NULL account, week) with clean user-weeks or
    with tasks created or completed. Engagement comes from clean user-weeks
    (the event's account); task flow from enriched tasks (the task's account).
    Seats are the largest ``seats_purchased`` among the account's rows.
    """
    clean = clean_user_weeks(user_weeks).filter(F.col("account_id").isNotNull())
    engagement = clean.groupBy("account_id", F.col("activity_week_start_utc").alias("week_start_utc")).agg(
        F.count_distinct(F.when(F.col("is_active_week"), F.col("user_id"))).alias("active_users"),
        F.sum("key_event_count").alias("key_event_count"),
    )
    flow = task_flow(tasks.filter(F.col("account_id").isNotNull()), ("account_id",), null_safe=False).select(
        "account_id", "week_start_utc", "tasks_created", "tasks_completed"
    )
    both = full_join_on(engagement, flow, ("account_id", "week_start_utc"), null_safe=False)
    seats = accounts.groupBy("account_id").agg(F.max("seats_purchased").alias("seats_purchased"))
    zero = F.lit(0).cast("long")
    active = F.coalesce(F.col("active_users"), zero)
    created = F.coalesce(F.col("tasks_created"), zero)
    completed = F.coalesce(F.col("tasks_completed"), zero)
    return both.join(seats, "account_id", "left").select(
        "account_id", "week_start_utc",
        active.alias("active_users"),
        "seats_purchased",
        pct(active, "seats_purchased").alias("seat_utilization_pct"),
        F.coalesce(F.col("key_event_count"), zero).alias("key_event_count"),
        created.alias("tasks_created"),
        completed.alias("tasks_completed"),
        pct(completed, created).alias("completion_throughput_pct"),
    )
