"""Work that waits: how long blockers last, and how many tasks are open at the end of each week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.functions import days_between, week_start
from saaspulse.operators.retention import plus_days


def blocker_resolution_weekly(events: DataFrame) -> DataFrame:
    """Per week, blockers raised, how many of them were resolved since, and the median days that took.

    A blocker ends with the next resolution of the same task, at the same instant or later; one
    resolution can end several. Repeated deliveries of an event count once.
    """
    known = events.where(F.col("event_name").isin("blocker_added", "blocker_resolved") & (F.col("entity_id") != ""))
    steps = known.select("event_name", "entity_id", "event_at_utc").distinct()
    # Read backwards in time, the smallest resolution met so far is the next one, in one pass over each task.
    from_last = Window.partitionBy("entity_id").orderBy(F.desc("event_at_utc"))
    later = from_last.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = F.min(F.when(F.col("event_name") == "blocker_resolved", F.col("event_at_utc"))).over(later)
    blockers = steps.withColumn("resolved_at", resolved).where("event_name = 'blocker_added'")
    return blockers.groupBy(week_start("event_at_utc").alias("week_start_utc")).agg(
        F.count("*").alias("blockers_added"),
        F.count("resolved_at").alias("blockers_resolved"),
        F.median(days_between("event_at_utc", "resolved_at")).alias("median_days_to_resolve"),
    )


def _change(week: Column, opened: Column | int, overdue: Column | int) -> Column:
    return F.struct(week.alias("week"), F.lit(opened).cast("long").alias("open"), F.lit(overdue).cast("long").alias("overdue"))


def open_backlog_weekly(tasks: DataFrame) -> DataFrame:
    """Open tasks at the end of each week by plan tier and region: how many, how many overdue, and their median age in days.

    Takes enriched tasks. Tasks that are done or cancelled without a completion time are left out.

    Tasks are first reduced to changes: how many of one creation day open, fall due and close in each
    week. The sums of these changes are carried from one change to the next, so the work after that
    depends on the number of days and weeks, not on how many tasks are open or for how long.
    """
    closed_unknown = (F.coalesce("is_completed", F.lit(False)) | F.coalesce("is_cancelled", F.lit(False))) & F.col("completed_at_utc").isNull()
    created, completed = week_start("created_at_utc"), week_start("completed_at_utc")
    late_from = F.greatest(week_start("due_at_utc"), created)
    closes = F.when(completed.isNotNull(), F.greatest(completed, created))
    falls_due = F.coalesce(late_from < closes, closes.isNull())
    changes = F.array(
        _change(created, 1, 0),
        _change(F.when(falls_due, late_from), 0, 1),
        _change(closes, -1, -falls_due.cast("long")),
    )
    segments = ("plan_tier", "region")
    counted = (
        tasks.where(~closed_unknown)
        .select(*segments, F.to_date("created_at_utc").alias("day"), F.greatest(created, completed).alias("seen"), F.explode(changes).alias("c"))
        .where("c.week IS NOT NULL")
        .groupBy(*segments, "day", F.col("c.week").alias("week"))
        .agg(F.sum("c.open").alias("open"), F.sum("c.overdue").alias("overdue"), F.max("seen").alias("seen"))
    )
    last = counted.agg(F.max("seen")).scalar()
    by_week = Window.partitionBy(*segments, "day").orderBy("week")
    until = F.least(F.coalesce(plus_days(F.lead("week").over(by_week), -7), last), last)
    carried = counted.select(
        *segments, "day", "week", F.sum("open").over(by_week).alias("open"), F.sum("overdue").over(by_week).alias("overdue"), until.alias("until")
    )
    weeks = F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))).alias("week_start_utc")
    standing = carried.where("open > 0 AND week <= until").select(*segments, "day", "open", "overdue", weeks)
    age = F.datediff(plus_days("week_start_utc", 7), "day")
    return standing.groupBy("week_start_utc", *segments).agg(
        F.sum("open").alias("open_tasks"),
        F.sum("overdue").alias("overdue_open_tasks"),
        F.percentile(age, F.lit(0.5), F.col("open")).alias("median_age_days"),
    )
