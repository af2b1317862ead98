"""Data-quality checks over the staged tables.

Each check returns a small DataFrame with one row per rule, relationship or
bad value. Large child columns are reduced to distinct values with counts
before they meet their parent keys, so an orphan check shuffles distinct ids,
not every event row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import pct, week_start
from saaspulse.settings import COMPLETION_EVENTS

PRIMARY_KEYS = (
    ("accounts", "account_id"),
    ("users", "user_id"),
    ("projects", "project_id"),
    ("tasks", "task_id"),
    ("product_events", "event_id"),
)

BLOCKER_EVENTS = ("blocker_added", "blocker_resolved")

# Allowed values of each enumerated column.
DOMAINS = (
    ("accounts", "plan_tier", ("starter", "growth", "enterprise")),
    ("accounts", "region", ("NA", "EMEA", "LATAM", "APAC")),
    ("accounts", "account_status", ("active",)),
    ("users", "role_type", ("admin", "manager", "member")),
    ("users", "user_status", ("active", "deactivated")),
    ("projects", "project_status", ("active", "completed", "archived")),
    ("tasks", "task_status", ("backlog", "in_progress", "done", "cancelled", "blocked")),
    ("tasks", "priority", ("low", "medium", "high", "critical")),
    ("product_events", "entity_type", ("account", "project", "task")),
    (
        "product_events",
        "event_name",
        (
            "task_created", "task_completed", "handoff_completed", "blocker_resolved", "login_succeeded",
            "dashboard_viewed", "project_created", "task_assigned", "task_status_changed", "blocker_added",
            "work_note_added",
        ),
    ),
)

# Each rule: name, table, earlier instant, later instant.
LIFECYCLE_RULES = (
    ("users_created_le_activated", "users", "created_at_utc", "activated_at_utc"),
    ("users_activated_le_deactivated", "users", "activated_at_utc", "deactivated_at_utc"),
    ("projects_created_le_completed", "projects", "created_at_utc", "completed_at_utc"),
    ("tasks_created_le_start", "tasks", "created_at_utc", "start_at_utc"),
    ("tasks_start_le_due", "tasks", "start_at_utc", "due_at_utc"),
    ("tasks_created_le_completed", "tasks", "created_at_utc", "completed_at_utc"),
    ("events_event_le_ingested", "product_events", "event_at_utc", "ingested_at_utc"),
)

# Each relationship: child table, child column, parent table, parent key.
FOREIGN_KEYS = (
    ("users", "account_id", "accounts", "account_id"),
    ("projects", "account_id", "accounts", "account_id"),
    ("tasks", "account_id", "accounts", "account_id"),
    ("product_events", "account_id", "accounts", "account_id"),
    ("projects", "owner_user_id", "users", "user_id"),
    ("tasks", "created_by_user_id", "users", "user_id"),
    ("tasks", "assignee_user_id", "users", "user_id"),
    ("product_events", "user_id", "users", "user_id"),
    ("tasks", "project_id", "projects", "project_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or empty keys, duplicated key values and surplus rows per table."""
    frames = []
    for table, key in PRIMARY_KEYS:
        k = F.col(key)
        per_key = tables[table].groupBy(F.when(k.isNull() | (k == ""), None).otherwise(k).alias("k")).agg(
            F.count("*").alias("n")
        )
        frames.append(
            per_key.agg(
                F.sum("n").alias("total_rows"),
                F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
                F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
                F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1).otherwise(0)).alias("duplicate_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "null_keys", "duplicate_keys", "duplicate_rows")],
            )
        )
    return _union(frames)


def _orphans(child_values: DataFrame, parent_keys: DataFrame, on: list[str], name: str, parent: str) -> DataFrame:
    """``child_values`` has the key columns and a row count ``n`` per distinct value."""
    marked = parent_keys.select(*on).distinct().withColumn("__found", F.lit(True))
    joined = child_values.join(marked, on, "left")
    return joined.agg(
        F.sum("n").alias("checked_rows"), F.sum(F.when(F.col("__found").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows")
    ).select(
        F.lit(name).alias("relationship"),
        F.lit(parent).alias("parent_table"),
        F.coalesce(F.col("checked_rows"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references per relationship; NULL references are allowed and not checked."""
    frames = []
    for child, column, parent, key in FOREIGN_KEYS:
        values = (
            tables[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(F.count("*").alias("n"))
        )
        frames.append(_orphans(values, tables[parent].select(F.col(key).alias("k")), ["k"], f"{child}.{column}", parent))
    entity_parents = _union(
        [
            tables["tasks"].select(F.lit("task").alias("t"), F.col("task_id").alias("k")),
            tables["projects"].select(F.lit("project").alias("t"), F.col("project_id").alias("k")),
            tables["accounts"].select(F.lit("account").alias("t"), F.col("account_id").alias("k")),
        ]
    )
    entities = (
        tables["product_events"]
        .filter(F.col("entity_id").isNotNull())
        .groupBy(F.col("entity_type").alias("t"), F.col("entity_id").alias("k"))
        .agg(F.count("*").alias("n"))
    )
    frames.append(_orphans(entities, entity_parents, ["t", "k"], "product_events.entity_id", "entity"))
    return _union(frames)


def check_lifecycle(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows where both instants are known, and those where the first is later than the second."""
    frames = []
    for rule, table, first, second in LIFECYCLE_RULES:
        a, b = F.col(first), F.col(second)
        frames.append(
            tables[table].agg(
                F.count_if(a.isNotNull() & b.isNotNull()).alias("checked_rows"),
                F.count_if(a > b).alias("violations"),
            ).select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "checked_rows", "violations")
        )
    return _union(frames)


def check_completion_events(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Completion events whose task is not done, and whether the task exists at all."""
    completions = events.filter(F.col("event_name").isin(*COMPLETION_EVENTS))
    per_task = tasks.groupBy(F.col("task_id").alias("entity_id")).agg(
        F.count_if(F.col("task_status") == "done").alias("__done_rows")
    )
    joined = completions.join(per_task, "entity_id", "left")
    return joined.filter(F.coalesce(F.col("__done_rows"), F.lit(0)) == 0).select(
        "event_id", "event_name", "entity_type", "entity_id", "event_at_utc",
        F.col("__done_rows").isNotNull().alias("task_found"),
    )


def task_event_consistency(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Completion events on tasks that are not done, and blocker events on tasks without a blocker, by week and name.

    An event agrees if any row of its task does. Events without a known task are counted apart and left out of the share.
    """
    named = events.filter(F.col("event_name").isin(*COMPLETION_EVENTS, *BLOCKER_EVENTS))
    per_entity = named.groupBy(week_start("event_at_utc").alias("week_start_utc"), "event_name", "entity_id").agg(F.count("*").alias("n"))
    status, no = F.col("task_status"), F.lit(False)
    per_task = tasks.groupBy(F.col("task_id").alias("entity_id")).agg(
        F.max(F.coalesce(status == "done", no)).alias("done"),
        F.max(F.coalesce(status == "blocked", no) | F.coalesce("has_blocker", no)).alias("blocked"),
    )
    agrees = F.when(F.col("event_name").isin(*COMPLETION_EVENTS), F.col("done")).otherwise(F.col("blocked"))
    n, none = F.col("n"), F.lit(0).cast("long")
    counted = per_entity.join(per_task, "entity_id", "left").groupBy("week_start_utc", "event_name").agg(
        F.sum(n).alias("event_count"),
        F.sum(F.when(agrees.isNull(), n).otherwise(none)).alias("unknown_task_events"),
        F.sum(F.when(~agrees, n).otherwise(none)).alias("disagreeing_events"),
    )
    known = F.col("event_count") - F.col("unknown_task_events")
    return counted.withColumn("disagreeing_pct", pct(F.col("disagreeing_events"), known))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values outside each enumerated column's list, with their row counts."""
    frames = []
    for table, column, allowed in DOMAINS:
        c = F.col(column)
        frames.append(
            tables[table]
            .filter(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.alias("value"))
            .agg(F.count("*").alias("row_count"))
            .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "row_count")
        )
    return _union(frames)


def imperfection_rates(users: DataFrame, tasks: DataFrame, event_lags: DataFrame) -> DataFrame:
    """Observed against target rates of planted imperfections.

    ``tasks`` are enriched tasks; ``event_lags`` has one row per enriched event
    lag value with its row count ``n``.
    """
    lag, n = F.col("lag"), F.col("n")
    known = lag.isNotNull()
    parts = [
        tasks.agg(
            F.count_if(F.col("assignee_user_id").isNull()).alias("numerator"), F.count("*").alias("denominator")
        ).select(F.lit("missing_assignee").alias("measure"), "numerator", "denominator", F.lit(4.0).alias("target_pct")),
        tasks.agg(
            F.count_if(F.col("is_outlier_due_date")).alias("numerator"),
            F.count("is_outlier_due_date").alias("denominator"),
        ).select(F.lit("outlier_due_date").alias("measure"), "numerator", "denominator", F.lit(1.0).alias("target_pct")),
    ]
    for name, cond, target in (
        ("late_event", lag > 0, 20.0),
        ("late_1_3_days", lag.between(1, 3), 18.0),
        ("late_4_7_days", lag.between(4, 7), 2.0),
    ):
        parts.append(
            event_lags.agg(
                F.sum(F.when(cond, n).otherwise(0)).alias("numerator"),
                F.sum(F.when(known, n).otherwise(0)).alias("denominator"),
            ).select(F.lit(name).alias("measure"), "numerator", "denominator", F.lit(target).alias("target_pct"))
        )
    parts.append(
        users.agg(
            F.count_if(F.col("user_status") == "deactivated").alias("numerator"), F.count("*").alias("denominator")
        ).select(F.lit("deactivated_user").alias("measure"), "numerator", "denominator", F.lit(7.0).alias("target_pct"))
    )
    rows = _union(
        [
            p.select(
                "measure",
                F.coalesce(F.col("numerator"), F.lit(0)).cast("long").alias("numerator"),
                F.coalesce(F.col("denominator"), F.lit(0)).cast("long").alias("denominator"),
                "target_pct",
            )
            for p in parts
        ]
    )
    return rows.select(
        "measure", "numerator", "denominator", pct("numerator", "denominator").alias("observed_pct"), "target_pct"
    )


def table_shapes(raw_tables) -> DataFrame:
    """Row and column count of each raw table."""
    return _union(
        [
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
            for name, df in raw_tables.items()
        ]
    )


def duplicate_event_deliveries(events: DataFrame) -> DataFrame:
    """Per event week: rows, ids, ids delivered more than once, identical copies and later re-deliveries.

    ``identical_copies`` counts rows that repeat another row in every column;
    ``later_redeliveries`` counts rows of an id that arrived after the id's
    first arrival.

    Events are first reduced to counts per (week, id, arrival time), which reads
    three columns and combines map-side; that alone gives the id counts and
    the later re-deliveries (``min_by`` picks the count at the first arrival).
    Only rows of ids seen more than once are then compared in full, through a
    semi-join, so the wide comparison touches the repeated rows rather than
    shuffling the whole table.
    """
    keyed = events.withColumn("week_start_utc", F.date_trunc("week", "event_at_utc"))
    per_arrival = keyed.groupBy("week_start_utc", "event_id", "ingested_at_utc").agg(F.count("*").alias("n"))
    per_id = per_arrival.groupBy("week_start_utc", "event_id").agg(
        F.sum("n").alias("id_rows"),
        F.sum(F.when(F.col("ingested_at_utc").isNotNull(), F.col("n")).otherwise(0)).alias("arrived_rows"),
        F.min_by("n", "ingested_at_utc").alias("first_rows"),
    )
    ids = per_id.groupBy("week_start_utc").agg(
        F.sum("id_rows").alias("event_rows"),
        F.count("*").alias("distinct_event_ids"),
        F.count_if(F.col("id_rows") > 1).alias("repeated_event_ids"),
        F.sum(F.col("arrived_rows") - F.coalesce(F.col("first_rows"), F.lit(0))).alias("later_redeliveries"),
    )
    repeated = per_id.filter(F.col("id_rows") > 1).select("week_start_utc", "event_id")
    copies = (
        keyed.join(repeated, ["week_start_utc", "event_id"], "left_semi")
        .groupBy(*keyed.columns)
        .agg(F.count("*").alias("n"))
        .groupBy("week_start_utc")
        .agg(F.sum(F.col("n") - 1).alias("identical_copies"))
    )
    out = ids.join(copies, "week_start_utc", "left")
    return out.select(
        "week_start_utc", "event_rows", "distinct_event_ids", "repeated_event_ids",
        F.coalesce(F.col("identical_copies"), F.lit(0).cast("long")).alias("identical_copies"),
        "later_redeliveries",
    )
