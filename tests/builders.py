"""Small raw tables built in the test, with defaults for the columns a case does not set.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from saaspulse.plans.model import Model
from saaspulse.sources import RAW_SCHEMAS, RawTables

UTC = timezone.utc
WK0 = datetime(2025, 9, 1, tzinfo=UTC)  # a Monday


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def wk(n: int, days: float = 0, hours: float = 0) -> datetime:
    return WK0 + timedelta(weeks=n, days=days, hours=hours)


DEFAULTS = {
    "accounts": dict(
        account_id="a1", account_name="Acme", plan_tier="growth", region="EMEA", seats_purchased=10,
        account_status="active", created_at_utc=ts("2025-08-01"),
    ),
    "users": dict(
        user_id="u1", account_id="a1", user_first_name="Ada", user_last_name="Lee", role_type="member",
        user_status="active", created_at_utc=ts("2025-08-01"), activated_at_utc=ts("2025-08-02"),
        deactivated_at_utc=None,
    ),
    "projects": dict(
        project_id="p1", account_id="a1", owner_user_id="u1", project_status="active",
        created_at_utc=ts("2025-08-01"), completed_at_utc=None,
    ),
    "tasks": dict(
        task_id="t1", account_id="a1", project_id="p1", created_by_user_id="u1", assignee_user_id="u1",
        task_status="backlog", priority="medium", has_blocker=False, created_at_utc=wk(0),
        start_at_utc=wk(0), due_at_utc=wk(0, days=5), completed_at_utc=None,
    ),
    "product_events": dict(
        event_id="e1", account_id="a1", user_id="u1", event_name="task_created", entity_type="task",
        entity_id="t1", event_at_utc=wk(0, hours=10), ingested_at_utc=wk(0, hours=10, days=0),
    ),
}


def raw_tables(spark, **tables) -> RawTables:
    frames = {}
    tables.setdefault("accounts", [{}])
    tables.setdefault("users", [{}])
    for name, schema in RAW_SCHEMAS.items():
        rows = []
        for i, row in enumerate(tables.get(name, [])):
            full = {**DEFAULTS[name], **row}
            if name == "product_events" and "event_id" not in row:
                full["event_id"] = f"e{i}"
            rows.append(tuple(full[f.name] for f in schema.fields))
        frames[name] = spark.createDataFrame(rows, schema)
    return RawTables(**frames)


def empty_model(spark, as_of: datetime = ts("2026-03-01")) -> Model:
    return Model(raw_tables(spark, accounts=[], users=[]), as_of)


def model(spark, as_of: datetime = ts("2026-03-01"), **tables) -> Model:
    return Model(raw_tables(spark, **tables), as_of)
