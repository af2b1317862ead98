"""Late data: how far behind events arrive, per event week and per arrival day.

The pipeline never drops a late event: it counts in the week it happened.
These views measure how much that restates closed weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.functions import day_start, days_between, pct, week_start
from saaspulse.operators.enrich import event_time_columns, row_multiplicity

LAG_BUCKETS = ("missing", "negative", "0", "1-3", "4-7", "8+")


def lag_bucket(lag: str = "ingestion_lag_days"):
    c = F.col(lag)
    return (
        F.when(c.isNull(), "missing")
        .when(c < 0, "negative")
        .when(c == 0, "0")
        .when(c <= 3, "1-3")
        .when(c <= 7, "4-7")
        .otherwise("8+")
    )


def lag_counts(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enriched event rows per ingestion lag (``lag``, NULL included) as ``n``."""
    per = event_time_columns(events).groupBy(
        "user_id", "account_id", F.col("ingestion_lag_days").alias("lag")
    ).agg(F.count("*").alias("n"))
    return row_multiplicity(per, users, accounts).groupBy("lag").agg(F.sum(F.col("n") * F.col("m")).alias("n"))


def ingestion_lag_distribution(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of each event week's enriched rows in each ingestion-lag bucket."""
    per = event_time_columns(events).groupBy(
        "user_id", "account_id", "event_week_start_utc", lag_bucket().alias("lag_bucket")
    ).agg(F.count("*").alias("n"))
    weighted = row_multiplicity(per, users, accounts)
    counts = weighted.groupBy(F.col("event_week_start_utc").alias("week_start_utc"), "lag_bucket").agg(
        F.sum(F.col("n") * F.col("m")).alias("event_count")
    )
    week_total = F.sum("event_count").over(Window.partitionBy("week_start_utc"))
    return counts.select("week_start_utc", "lag_bucket", "event_count", pct("event_count", week_total).alias("share_pct"))


def lag_quantiles(events: DataFrame, users: DataFrame, accounts: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """50th, 90th and 99th percentile ingestion lag per event week.

    Lags are whole days, so each week's distribution is a short histogram
    (count per lag value). The quantile is read off the histogram's running
    total: the smallest lag whose cumulative count reaches q * n. This is
    exact, and the work after the first map-side aggregation is proportional
    to weeks x distinct lags, not to events.
    """
    per = event_time_columns(events).groupBy(
        "user_id", "account_id", "event_week_start_utc", "ingestion_lag_days"
    ).agg(F.count("*").alias("n"))
    weighted = row_multiplicity(per, users, accounts)
    hist = weighted.groupBy(
        F.col("event_week_start_utc").alias("week_start_utc"), F.col("ingestion_lag_days").alias("lag")
    ).agg(F.sum(F.col("n") * F.col("m")).alias("n"))
    known = F.col("lag").isNotNull()
    counted = F.when(known, F.col("n")).otherwise(F.lit(0))
    week = Window.partitionBy("week_start_utc")
    running = week.orderBy(F.asc_nulls_last("lag")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(
        "week_start_utc", "lag", F.sum(counted).over(running).alias("cum"), F.sum(counted).over(week).alias("total")
    )
    picks = [
        F.min(F.when(known & (F.col("cum") >= F.lit(q) * F.col("total")), F.col("lag"))).alias(
            f"lag_p{round(q * 100)}_days"
        )
        for q in quantiles
    ]
    return ranked.groupBy("week_start_utc").agg(F.max("total").cast("long").alias("events_with_lag"), *picks)


def late_arrivals_after_week_close(events: DataFrame, grace_days: int = 0) -> DataFrame:
    """Per event week: events that arrived at or after the week closed (Monday + 7 + grace days)."""
    week = week_start("event_at_utc")
    closes = week + F.make_dt_interval(F.lit(7 + grace_days))
    ingested = F.col("ingested_at_utc")
    per = events.groupBy(week.alias("week_start_utc")).agg(
        F.count("*").alias("total_events"),
        F.count_if(ingested >= closes).alias("after_close_events"),
        F.count_if(ingested.isNull()).alias("missing_ingestion"),
        F.max(days_between("event_at_utc", "ingested_at_utc")).alias("max_ingestion_lag_days"),
    )
    return per.select(
        "week_start_utc", "total_events", "after_close_events", "missing_ingestion",
        pct("after_close_events", "total_events").alias("after_close_pct"), "max_ingestion_lag_days",
    )


def ingestion_volume_daily(events: DataFrame) -> DataFrame:
    """Arrivals per UTC ingestion day; rows with no arrival time form one NULL day."""
    event_day = F.to_date("event_at_utc")
    ingest_day = F.to_date("ingested_at_utc")
    return events.groupBy(day_start("ingested_at_utc").alias("ingest_day_utc")).agg(
        F.count("*").alias("events_ingested"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.count_if(event_day == ingest_day).alias("same_day_events"),
        F.count_if(event_day < ingest_day).alias("late_events"),
        F.min("event_at_utc").alias("oldest_event_at_utc"),
    )


def late_event_monitor(events: DataFrame) -> DataFrame:
    """Per event week: rows, late rows, rows without arrival time, late rate and largest lag."""
    lag = days_between("event_at_utc", "ingested_at_utc")
    per = events.groupBy(week_start("event_at_utc").alias("week_start_utc")).agg(
        F.count("*").alias("total_event_count"),
        F.count_if(lag > 0).alias("late_event_count"),
        F.count_if(F.col("ingested_at_utc").isNull()).alias("missing_ingestion_count"),
        F.max(lag).alias("max_ingestion_lag_days"),
    )
    return per.select(
        "week_start_utc", "total_event_count", "late_event_count", "missing_ingestion_count",
        pct("late_event_count", "total_event_count").alias("late_event_rate_pct"), "max_ingestion_lag_days",
    )
