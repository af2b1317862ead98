"""Column expressions shared by the operators."""

from saaspulse.functions.expressions import (
    clean_id,
    clean_text,
    day_start,
    days_between,
    full_name,
    instant,
    pct,
    ratio,
    round2,
    week_start,
)

__all__ = [
    "clean_id",
    "clean_text",
    "day_start",
    "days_between",
    "full_name",
    "instant",
    "pct",
    "ratio",
    "round2",
    "week_start",
]
