"""User lifecycle views: sign-up cohorts and the tenure of deactivated users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import pct, round2


def user_activation_by_signup_week(users: DataFrame) -> DataFrame:
    """Per sign-up week and plan tier: created, activated, median activation lag, deactivated share."""
    activated = F.col("activated_at_utc").isNotNull()
    per = users.groupBy("created_week_start_utc", "plan_tier").agg(
        F.count("*").alias("users_created"),
        F.count_if(activated).alias("users_activated"),
        F.median(F.when(activated, F.col("activation_lag_days"))).alias("median_activation_lag_days"),
        F.count_if("is_deactivated").alias("users_deactivated"),
    )
    return per.select(
        "created_week_start_utc", "plan_tier", "users_created", "users_activated", "median_activation_lag_days",
        "users_deactivated", pct("users_deactivated", "users_created").alias("deactivated_pct"),
    )


def deactivated_user_tenure(users: DataFrame) -> DataFrame:
    """Per plan tier and role: deactivated users and their active-day statistics."""
    return (
        users.filter(F.col("is_deactivated"))
        .groupBy("plan_tier", "role_type")
        .agg(
            F.count("*").alias("deactivated_users"),
            F.count("deactivated_at_utc").alias("with_deactivation_time"),
            round2(F.avg("active_days")).alias("avg_active_days"),
            F.min("active_days").alias("min_active_days"),
            F.max("active_days").alias("max_active_days"),
        )
    )
