"""Incremental refresh by ingestion cutoff: fold in events that arrived since the last run.

Events carry the time they arrived. A stored table built from events that had
arrived by cutoff ``c1`` is brought up to ``c2`` by recomputing only what the
events of ``(c1, c2]`` touch: their user-weeks, or their weeks of the weekly
mart. Events without an arrival time belong to the first build. The cutoff
reached is recorded beside the table, so a rerun with the same cutoff does
nothing. The inputs are whole tables; Spark prunes the scan to the touched
weeks when the events are stored partitioned by event week.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.functions import instant, week_start
from saaspulse.operators.activity import USER_ACTIVITY_WEEKLY_COLUMNS, user_activity_weekly, user_week_activity
from saaspulse.plans.upsert import (
    create_table,
    read_marker,
    read_table,
    replace_weeks,
    touched_weeks,
    upsert_weeks,
    write_marker,
)
from saaspulse.session import run_folder
from saaspulse.settings import resolve_as_of


def _arrived_by(cutoff: datetime) -> Column:
    ingested = F.col("ingested_at_utc")
    return ingested.isNull() | (ingested <= instant(cutoff))


def _arrived_between(after_us: int, upto: datetime) -> Column:
    ingested = F.col("ingested_at_utc")
    # Compared as a timestamp, so that Parquet can skip row groups that arrived before.
    return (ingested > F.timestamp_micros(F.lit(after_us))) & (ingested <= instant(upto))


def _in_weeks(weeks: list) -> Column:
    """Events in any of the given weeks, as time ranges Parquet can use to skip row groups.

    ``weeks`` are values collected from a timestamp column; they go back to
    Spark unchanged, so the instant round-trips whatever the local time zone.
    """
    at = F.col("event_at_utc")
    cond = F.lit(False)
    for w in weeks:
        start = F.lit(w).cast("timestamp")
        cond = cond | ((at >= start) & (at < start + F.make_dt_interval(F.lit(7))))
    return cond


def _micros(ts: datetime) -> int:
    ts = resolve_as_of(ts)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


# Stored user-week activity ----------------------------------------------------------------------


def build_user_weeks(
    spark: SparkSession, table_path: str, state_path: str, events: DataFrame, users: DataFrame,
    accounts: DataFrame, cutoff: datetime,
) -> None:
    """Store user-week activity over events that arrived by ``cutoff`` (and those with no arrival time)."""
    weeks = user_week_activity(events.filter(_arrived_by(cutoff)), users, accounts)
    create_table(weeks, table_path, "activity_week_start_utc")
    write_marker(spark, state_path, "ingested_cutoff", resolve_as_of(cutoff))


def merge_late_events_user_weeks(
    spark: SparkSession, table_path: str, state_path: str, events: DataFrame, users: DataFrame,
    accounts: DataFrame, cutoff: datetime, work_dir: str | None = None,
) -> bool:
    """Upsert the stored user-weeks with events that arrived after the recorded cutoff, up to ``cutoff``.

    Returns False (and changes nothing) when the stored table already reaches
    ``cutoff``. Touched user-weeks are recomputed from all their events that
    had arrived by ``cutoff``; other user-weeks are not rewritten.
    """
    reached = read_marker(spark, state_path)
    if reached is None:
        raise ValueError(f"no recorded cutoff at {state_path}; build the table first")
    if reached >= _micros(cutoff):
        return False
    work = (work_dir or run_folder(spark, "merge_user_weeks")).rstrip("/")
    timed = events.withColumn("__week", week_start("event_at_utc"))
    touched = (
        timed.filter(_arrived_between(reached, cutoff))
        .select(F.col("user_id").alias("t_user"), F.col("account_id").alias("t_account"), F.col("__week").alias("t_week"))
        .distinct()
    )
    affected = timed.filter(_arrived_by(cutoff)).join(
        touched,
        F.col("user_id").eqNullSafe(F.col("t_user"))
        & F.col("account_id").eqNullSafe(F.col("t_account"))
        & (F.col("__week") == F.col("t_week")),
        "left_semi",
    ).drop("__week")
    updates = user_week_activity(affected, users, accounts)
    # A user's role or an account's segment may have changed since, so whole user-weeks are replaced.
    replaced = ("user_id", "account_id", "activity_week_start_utc")
    upsert_weeks(spark, table_path, updates, replaced, "activity_week_start_utc", f"{work}/merged")
    write_marker(spark, state_path, "ingested_cutoff", resolve_as_of(cutoff))
    return True


# Stored weekly engagement mart ------------------------------------------------------------------

# A touched week left with no rows keeps one placeholder row, so that replacing
# the week also empties it; readers drop placeholders.
_PLACEHOLDER = "__placeholder"


def _mart_with_placeholders(mart: DataFrame, weeks: DataFrame) -> DataFrame:
    rows = mart.withColumn(_PLACEHOLDER, F.lit(False))
    empty = weeks.join(mart.select("week_start_utc").distinct(), "week_start_utc", "left_anti")
    fillers = empty.select(
        "week_start_utc",
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in USER_ACTIVITY_WEEKLY_COLUMNS[1:]],
        F.lit(True).alias(_PLACEHOLDER),
    )
    return rows.unionByName(fillers)


def build_activity_mart(
    spark: SparkSession, mart_path: str, state_path: str, events: DataFrame, users: DataFrame,
    accounts: DataFrame, cutoff: datetime,
) -> None:
    """Store the weekly engagement mart over events that arrived by ``cutoff``, partitioned by week."""
    mart = user_activity_weekly(user_week_activity(events.filter(_arrived_by(cutoff)), users, accounts))
    create_table(mart.withColumn(_PLACEHOLDER, F.lit(False)), mart_path, "week_start_utc")
    write_marker(spark, state_path, "ingested_cutoff", resolve_as_of(cutoff))


def incremental_activity_mart_refresh(
    spark: SparkSession, mart_path: str, state_path: str, events: DataFrame, users: DataFrame,
    accounts: DataFrame, cutoff: datetime, work_dir: str | None = None,
) -> bool:
    """Recompute only the mart weeks that events arriving after the recorded cutoff touch.

    Returns False (and changes nothing) when the stored mart already reaches ``cutoff``.
    """
    reached = read_marker(spark, state_path)
    if reached is None:
        raise ValueError(f"no recorded cutoff at {state_path}; build the mart first")
    if reached >= _micros(cutoff):
        return False
    work = (work_dir or run_folder(spark, "refresh_activity_mart")).rstrip("/")
    timed = events.withColumn("week_start_utc", week_start("event_at_utc"))
    weeks = touched_weeks(timed.filter(_arrived_between(reached, cutoff)), "week_start_utc")
    if weeks:
        affected = events.filter(_arrived_by(cutoff) & _in_weeks(weeks))
        mart = user_activity_weekly(user_week_activity(affected, users, accounts))
        spark_weeks = spark.createDataFrame([(w,) for w in weeks], "week_start_utc timestamp")
        staged_path = f"{work}/weeks"
        _mart_with_placeholders(mart, spark_weeks).write.mode("overwrite").parquet(staged_path)
        replace_weeks(spark, staged_path, mart_path, "week_start_utc")
    write_marker(spark, state_path, "ingested_cutoff", resolve_as_of(cutoff))
    return True


def read_activity_mart(spark: SparkSession, mart_path: str, schema) -> DataFrame:
    """The stored weekly engagement mart, without placeholders."""
    stored = read_table(spark, mart_path, T.StructType(schema.fields + [T.StructField(_PLACEHOLDER, T.BooleanType())]))
    return stored.filter(~F.col(_PLACEHOLDER)).drop(_PLACEHOLDER)
