"""Streaming jobs over product events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.functions import week_start
from saaspulse.operators.activity import USER_WEEK_GRAIN, event_stats, user_weeks_from_events
from saaspulse.operators.lateness import late_event_monitor
from saaspulse.operators.staging import stage_events
from saaspulse.plans.upsert import read_table, replace_weeks, table_exists, touched_weeks, upsert_weeks
from saaspulse.session import use_utc
from saaspulse.sources.schemas import RAW_SCHEMAS

STAGED_EVENT_SCHEMA = T.StructType(
    RAW_SCHEMAS["product_events"].fields + [T.StructField("event_week_start_utc", T.TimestampType(), True)]
)


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw product events as a stream of Parquet files arriving under ``source`` (a folder or glob)."""
    use_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS["product_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB (on local disk, checkpointed), not in executor memory.

    The user-week state has no watermark, so it grows with the number of
    user-weeks; RocksDB holds it off the JVM heap. The provider is recorded in
    the checkpoint when a query first starts, so it must not change between runs.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def _run(query, until_done: bool):
    if until_done:
        query.awaitTermination()
    return query


def stream_ingest_events(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Clean the event stream as staging does and append it to a table partitioned by event week.

    The file sink logs each committed batch, so a restarted query neither loses
    nor repeats rows.
    """
    staged = stage_events(event_stream(spark, source, max_files_per_trigger)).withColumn(
        "event_week_start_utc", week_start("event_at_utc")
    )
    writer = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_week_start_utc")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(table_path), available_now)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, STAGED_EVENT_SCHEMA)


_TS, _S, _L, _B, _D = T.TimestampType(), T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType()

USER_WEEK_SCHEMA = T.StructType(
    [T.StructField(n, _S, True) for n in USER_WEEK_GRAIN[:-1]]
    + [
        T.StructField("activity_week_start_utc", _TS, True),
        T.StructField("total_event_count", _L, True),
        T.StructField("key_event_count", _L, True),
        T.StructField("is_active_week", _B, True),
        T.StructField("supporting_event_count", _L, True),
        T.StructField("late_event_count", _L, True),
        T.StructField("avg_ingestion_lag_days", _D, True),
        T.StructField("has_post_deactivation_activity", _B, True),
    ]
)
USER_WEEK_SCHEMA_NAMES = tuple(f.name for f in USER_WEEK_SCHEMA.fields)

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("week_start_utc", T.TimestampType(), True),
        T.StructField("weekly_active_users", T.LongType(), True),
        T.StructField("users_with_any_activity", T.LongType(), True),
        T.StructField("total_event_count", T.LongType(), True),
        T.StructField("remaining_user_weeks", T.LongType(), True),
    ]
)


def weekly_from_user_weeks(user_weeks: DataFrame) -> DataFrame:
    """WAU, engaged users and events per week, with the number of clean user-weeks left.

    Every week of the input gets a row, even when all its user-weeks are
    flagged, so that replacing a week can also empty it.
    """
    clean = ~F.col("has_post_deactivation_activity")
    return user_weeks.groupBy(F.col("activity_week_start_utc").alias("week_start_utc")).agg(
        F.count_distinct(F.when(clean & F.col("is_active_week"), F.col("user_id"))).alias("weekly_active_users"),
        F.count_distinct(F.when(clean, F.col("user_id"))).alias("users_with_any_activity"),
        F.coalesce(F.sum(F.when(clean, F.col("total_event_count"))), F.lit(0).cast("long")).alias("total_event_count"),
        F.count_if(clean).alias("remaining_user_weeks"),
    )


def stream_user_week_activity(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    accounts: DataFrame,
    table_path: str,
    checkpoint: str,
    weekly_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Maintain user-week activity from the event stream joined to static users and accounts.

    The aggregation state holds every user-week, with no watermark, so an event
    however late updates the week it happened in (including its
    post-deactivation flag). Each batch's changed user-weeks are merged into a
    week-partitioned table; with ``weekly_path`` the weekly active users of the
    touched weeks are recomputed from that table too.
    """
    use_rocksdb_state(spark)
    stats = event_stats(stage_events(event_stream(spark, source, max_files_per_trigger)))
    user_weeks = user_weeks_from_events(stats, users, accounts)
    work = checkpoint.rstrip("/") + "/batches"

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates_path = f"{work}/updates/batch={batch_id}"
        batch.select(*USER_WEEK_SCHEMA_NAMES).write.mode("overwrite").parquet(updates_path)
        updates = spark.read.parquet(updates_path)
        upsert_weeks(spark, table_path, updates, USER_WEEK_GRAIN, "activity_week_start_utc", f"{work}/merged/batch={batch_id}")
        if weekly_path:
            weeks = touched_weeks(updates, "activity_week_start_utc")
            if not weeks:
                return
            stored = read_table(spark, table_path, USER_WEEK_SCHEMA)
            weekly = weekly_from_user_weeks(stored.filter(F.col("activity_week_start_utc").isin(weeks)))
            staged_path = f"{work}/weekly/batch={batch_id}"
            weekly.write.mode("overwrite").parquet(staged_path)
            replace_weeks(spark, staged_path, weekly_path, "week_start_utc")

    writer = (
        user_weeks.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_user_weeks(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, USER_WEEK_SCHEMA)


def read_weekly_active_users(spark: SparkSession, weekly_path: str) -> DataFrame:
    if not table_exists(spark, weekly_path):
        return spark.createDataFrame([], WEEKLY_SCHEMA).drop("remaining_user_weeks")
    weekly = read_table(spark, weekly_path, WEEKLY_SCHEMA)
    return weekly.filter(F.col("remaining_user_weeks") > 0).drop("remaining_user_weeks")


MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("week_start_utc", _TS, True),
        T.StructField("total_event_count", _L, True),
        T.StructField("late_event_count", _L, True),
        T.StructField("missing_ingestion_count", _L, True),
        T.StructField("late_event_rate_pct", _D, True),
        T.StructField("max_ingestion_lag_days", _L, True),
    ]
)
MONITOR_COLUMNS = tuple(f.name for f in MONITOR_SCHEMA.fields)


def stream_late_event_monitor(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Per event week: total, late and missing-arrival counts, late rate and largest lag, from the raw stream."""
    use_rocksdb_state(spark)
    monitor = late_event_monitor(stage_events(event_stream(spark, source, max_files_per_trigger)))
    work = checkpoint.rstrip("/") + "/batches"

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates_path = f"{work}/updates/batch={batch_id}"
        batch.select(*MONITOR_COLUMNS).write.mode("overwrite").parquet(updates_path)
        updates = spark.read.parquet(updates_path)
        upsert_weeks(spark, table_path, updates, ("week_start_utc",), "week_start_utc", f"{work}/merged/batch={batch_id}")

    writer = monitor.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_monitor(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, MONITOR_SCHEMA)
