"""Staging: clean the raw tables without dropping, deduplicating or checking rows.

Ids are trimmed of Unicode spaces at both ends (an id of spaces only becomes the
empty string); text columns are trimmed and turned into NULL when empty.
Timestamps, numbers and flags pass through. Each function first conforms its
input to the raw schema by column name, so a missing column fails with the
table and column named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.functions import clean_id, clean_text
from saaspulse.sources.schemas import RAW_SCHEMAS, conform


def _stage(raw: DataFrame, table: str, ids: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    typed = conform(raw, table)
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        name = field.name
        if name in ids:
            cols.append(clean_id(name).alias(name))
        elif name in texts:
            cols.append(clean_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return typed.select(*cols)


def stage_accounts(raw: DataFrame) -> DataFrame:
    return _stage(raw, "accounts", ("account_id",), ("account_name", "plan_tier", "region", "account_status"))


def stage_users(raw: DataFrame) -> DataFrame:
    return _stage(
        raw, "users", ("user_id", "account_id"),
        ("user_first_name", "user_last_name", "role_type", "user_status"),
    )


def stage_projects(raw: DataFrame) -> DataFrame:
    return _stage(raw, "projects", ("project_id", "account_id", "owner_user_id"), ("project_status",))


def stage_tasks(raw: DataFrame) -> DataFrame:
    """A blank assignee becomes NULL, so it counts as unassigned."""
    return _stage(
        raw, "tasks", ("task_id", "account_id", "project_id", "created_by_user_id"),
        ("assignee_user_id", "task_status", "priority"),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Re-delivered events are all kept."""
    return _stage(
        raw, "product_events", ("event_id", "account_id", "user_id", "entity_id"),
        ("event_name", "entity_type"),
    )


STAGERS = {
    "accounts": stage_accounts,
    "users": stage_users,
    "projects": stage_projects,
    "tasks": stage_tasks,
    "product_events": stage_events,
}


def stage_all(raw) -> dict[str, DataFrame]:
    """Stage the five raw tables of a ``RawTables``."""
    return {name: STAGERS[name](df) for name, df in raw.items()}
