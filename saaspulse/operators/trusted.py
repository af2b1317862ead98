"""One row per product event, with the reason why an event cannot be trusted.

Events are delivered more than once, out of order, and with ids or names that
nothing else knows. Reports that must not count an event twice, or count one
that never happened, read the trusted rows; the others keep their reason, so
that the sender can be told what to mend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.operators.quality import DOMAINS
from saaspulse.operators.retention import nulls_last_key

EVENT_COLUMNS = (
    "event_id", "account_id", "user_id", "event_name", "entity_type", "entity_id", "event_at_utc", "ingested_at_utc",
)
#: Which delivery of an event counts: the first to arrive, then the smallest values in this order.
DELIVERY_ORDER = ("ingested_at_utc", "event_at_utc", "account_id", "user_id", "event_name", "entity_type", "entity_id")
EVENT_NAMES = next(allowed for table, column, allowed in DOMAINS if (table, column) == ("product_events", "event_name"))


def merge_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id, with the number of rows merged as ``delivery_count``.

    Rows without an id say nothing about being the same event, so each stays alone.
    """
    no_id = F.coalesce("event_id", F.lit("")) == ""
    rows = events.withColumn("_alone", F.when(no_id, F.monotonically_increasing_id()))
    merged = rows.groupBy("event_id", "_alone").agg(
        F.min(F.struct(*nulls_last_key(DELIVERY_ORDER))).alias("_first"), F.count("*").alias("delivery_count")
    )
    first = {c: F.col("_first").getField(c).alias(c) for c in DELIVERY_ORDER}
    return merged.select(*[first.get(c, c) for c in EVENT_COLUMNS], "delivery_count")


def _known(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key) != "").select(F.col(key), F.lit(True).alias(f"_{key}_known")).distinct()


def judge_events(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merged staged events with ``reject_reason``: the first rule that an event breaks, or NULL."""
    joined = (
        merge_deliveries(events)
        .join(_known(accounts, "account_id"), "account_id", "left")
        .join(_known(users, "user_id"), "user_id", "left")
    )
    reason = (
        F.when(F.coalesce("event_id", F.lit("")) == "", "missing_id")
        .when(F.col("_account_id_known").isNull(), "unknown_account")
        .when(F.col("_user_id_known").isNull(), "unknown_user")
        .when(~F.coalesce(F.col("event_name").isin(*EVENT_NAMES), F.lit(False)), "unknown_event")
        .when(F.col("ingested_at_utc") < F.col("event_at_utc"), "arrived_before_event")
    )
    return joined.select(*EVENT_COLUMNS, "delivery_count", reason.alias("reject_reason"))
