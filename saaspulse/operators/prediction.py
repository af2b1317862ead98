"""Forecasts learnt from what was known at one moment, and from nothing later.

Whether a new user comes back four weeks later depends on how often they and their
colleagues work with the product. Users whose fourth week is over at ``as_of`` are the
examples. Each is looked at as it stood one, two, three and four weeks after its first
active week, because the users to be scored are between one and four weeks old.

The measures are few and coarse. Examples that agree in all of them are counted together,
so the model is fitted on a small weighted table at any number of users, in one fixed order,
and gives the same result in every run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import days_between, instant
from saaspulse.operators.activity import clean_user_weeks
from saaspulse.operators.retention import plus_days
from saaspulse.sources import RawTables

WEEKS = 4
MEASURES = ("own_events", "own_weeks", "account_rate", "age")


def known_at(raw: RawTables, as_of: datetime) -> RawTables:
    """The raw tables as they stood: events arrived by then, users created by then, no later deactivation."""
    now = instant(as_of)
    users = raw.users.where(F.col("created_at_utc") <= now)
    users = users.withColumn("user_status", F.lit(None).cast("string"))
    for column in ("activated_at_utc", "deactivated_at_utc"):
        users = users.withColumn(column, F.when(F.col(column) <= now, F.col(column)))
    return replace(raw, users=users, product_events=raw.product_events.where(F.col("ingested_at_utc") <= now))


def _level(value: Column, steps: int) -> Column:
    """A value on a logarithmic scale, in steps of one part of a doubling."""
    return F.round(F.log2(value) * steps) / steps


def _account_rates(user_weeks: DataFrame, users: DataFrame) -> DataFrame:
    """``account_id``, ``seen_at`` and the events of an average user in the four weeks before."""
    active = clean_user_weeks(user_weeks).groupBy("account_id", "activity_week_start_utc").agg(F.sum("total_event_count").alias("active"))
    later = F.explode(F.array(*[plus_days("activity_week_start_utc", 7 * k) for k in range(1, WEEKS + 1)]))
    recent = active.select("account_id", "active", later.alias("seen_at")).groupBy("account_id", "seen_at").agg(F.sum("active").alias("active"))
    members = users.groupBy("account_id").agg(F.count("*").alias("members"))
    return recent.join(members, "account_id").select("account_id", "seen_at", (F.col("active") / F.col("members")).alias("rate"))


def retention_measures(user_weeks: DataFrame, cohorts: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Cohort users at each age in weeks at which they were or are looked at, with their measures.

    ``retained`` is NULL for users whose fourth week is not over; they have one row, at their age now.
    """
    first = F.col("cohort_week_start_utc")
    known = cohorts.where(F.col("user_id").isNotNull() & (first < instant(as_of)))
    weeks = clean_user_weeks(user_weeks).select(
        "user_id", "activity_week_start_utc", "key_event_count", F.col("is_active_week").cast("long").alias("is_active")
    )
    of_user = known.select("user_id", "cohort_week_start_utc").join(weeks, "user_id")
    offset = days_between("cohort_week_start_utc", "activity_week_start_utc") / 7
    by_week = of_user.select("user_id", offset.alias("week"), "key_event_count", "is_active").where(f"week BETWEEN 0 AND {WEEKS}")

    def until(value: str, age: int) -> Column:
        return F.sum(F.when(F.col("week") < age, F.col(value)).otherwise(0))

    ages = range(1, WEEKS + 1)
    looks = F.array(*[F.struct(F.lit(a).alias("age"), until("key_event_count", a).alias("events"), until("is_active", a).alias("weeks")) for a in ages])
    back = F.max((F.col("week") == WEEKS) & (F.col("is_active") > 0))
    per_user = by_week.groupBy("user_id").agg(looks.alias("looks"), back.alias("back"))

    age_now = F.least(F.floor(days_between("cohort_week_start_utc", instant(as_of)) / 7), F.lit(WEEKS))
    mature = plus_days("cohort_week_start_utc", 7 * (WEEKS + 1)) <= instant(as_of)
    rows = known.join(per_user, "user_id").select(
        "user_id", "account_id", "cohort_week_start_utc", F.when(mature, F.col("back")).alias("retained"), age_now.alias("age_now"), F.explode("looks").alias("look")
    )
    looked = rows.where("retained IS NOT NULL OR look.age = age_now").withColumn(
        "seen_at", F.col("cohort_week_start_utc") + F.make_dt_interval(F.col("look.age") * 7)
    )
    rated = looked.join(_account_rates(user_weeks, users), ["account_id", "seen_at"], "left")
    return rated.select(
        *("user_id", "account_id", "cohort_week_start_utc", "retained"),
        _level(F.least(F.col("look.events"), F.lit(64)), 1).alias("own_events"),
        (F.col("look.weeks") / F.col("look.age")).alias("own_weeks"),
        _level(F.greatest(F.coalesce("rate", F.lit(0.0)), F.lit(1 / 64)), 2).alias("account_rate"),
        F.col("look.age").cast("double").alias("age"),
    )


def _chance(examples: DataFrame) -> Column:
    """A logistic model of ``retained`` as an expression over the measures."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    counted = examples.groupBy(*MEASURES, F.col("retained").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    counted = counted.coalesce(1).sortWithinPartitions(*MEASURES, "label")
    seen = {r.label: r.weight for r in counted.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if len(seen) < 2:  # nothing to tell apart: everyone gets the smoothed share
        return F.lit((seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2))
    table = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(counted)
    fitted = LogisticRegression(weightCol="weight", regParam=0.001).fit(table)
    score = F.lit(float(fitted.intercept))
    for measure, weight in zip(MEASURES, fitted.coefficients):
        score = score + F.col(measure) * float(weight)
    return 1 / (1 + F.exp(-score))


def predict_retention(user_weeks: DataFrame, cohorts: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Chance of every cohort user whose fourth week is not over to be active in it.

    All tables must hold only what was known at ``as_of``, a Monday; see :func:`known_at`.
    """
    rows = retention_measures(user_weeks, cohorts, users, as_of)
    return rows.where("retained IS NULL").select(
        "user_id",
        "account_id",
        "cohort_week_start_utc",
        plus_days("cohort_week_start_utc", 7 * WEEKS).alias("retention_target_week_start_utc"),
        _chance(rows.where("retained IS NOT NULL")).alias("retention_probability"),
    )
