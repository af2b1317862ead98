"""Settings shared by the jobs: the two clocks and the metric constants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Event names that make a user-week active.
KEY_EVENTS = ("task_created", "task_completed", "handoff_completed", "blocker_resolved")

# Event names that record the completion of a task.
COMPLETION_EVENTS = ("task_completed", "handoff_completed")


@dataclass(frozen=True)
class Settings:
    """Metric constants.

    ``tenure_end`` is the fixed end of tenure for users who were never switched
    off; it is not the run's clock. ``as_of`` is passed to the jobs separately
    and resolved once per run.
    """

    tenure_end: datetime = datetime(2026, 1, 31, tzinfo=timezone.utc)
    key_events: tuple[str, ...] = KEY_EVENTS
    retention_weeks: int = 4
    outlier_due_days: int = 30
    moving_average_rows: int = 4


DEFAULT = Settings()


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """The run's clock: the given instant, or now, taken once per run (in UTC)."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)
