"""Weekly figures compared with their own recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORECARD_KPIS = (
    "weekly_active_users", "wau_wow_pct", "retention_rate_w4_pct", "completion_throughput_pct",
    "median_cycle_time_days", "on_time_completion_rate_pct", "late_event_rate_pct",
)


def monitor_scorecard_kpis(scorecard: DataFrame, rows_before: int = 8, least_values: int = 4, spread: float = 3.0) -> DataFrame:
    """Each week's KPI values, the mean and spread of the rows before, and whether a value lies far outside.

    Only earlier rows of the scorecard count, so a new week never changes an older verdict.
    """
    values = scorecard.select("week_start_utc", *[F.col(c).cast("double").alias(c) for c in SCORECARD_KPIS]).unpivot(
        "week_start_utc", list(SCORECARD_KPIS), "kpi_name", "kpi_value"
    )
    before = Window.partitionBy("kpi_name").orderBy("week_start_utc").rowsBetween(-rows_before, -1)
    value = F.col("kpi_value")
    known, low, high = (f(value).over(before) for f in (F.count, F.min, F.max))
    # The average of equal values can differ from them in its last bit.
    mean = F.when(low == high, low).otherwise(F.avg(value).over(before))
    deviation = F.when(low == high, 0.0).otherwise(F.stddev_samp(value).over(before))
    rated = values.select(
        "*",
        F.when(known >= least_values, mean).alias("baseline_mean"),
        F.when(known >= least_values, deviation).alias("baseline_stddev"),
    )
    return rated.withColumn("is_unusual", F.abs(value - F.col("baseline_mean")) > spread * F.col("baseline_stddev"))
