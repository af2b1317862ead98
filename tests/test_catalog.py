"""Tables of the catalogue: trusted events, and every model under its name."""

from __future__ import annotations

import pytest

from saaspulse.plans import catalog
from tests.builders import empty_model, model, wk


def test_one_delivery_of_each_event_counts_and_broken_ones_are_set_aside(spark, tmp_path):
    at = wk(0, hours=10)
    events = [
        dict(event_id="e1", ingested_at_utc=None),
        dict(event_id="e1", ingested_at_utc=wk(0, days=2), event_at_utc=wk(0, hours=1)),
        *[dict(event_id="e1", ingested_at_utc=wk(0, days=1), event_at_utc=at, entity_id=None)] * 2,
        dict(event_id=" e1 ", ingested_at_utc=wk(0, days=1), event_at_utc=at, entity_id="t9"),
        *[dict(event_id=" ")] * 2,
        dict(event_id=None, account_id="nowhere"),
        dict(event_id="e2", account_id="nowhere", user_id="nobody"),
        dict(event_id="e3", account_id=" "),
        dict(event_id="e4", user_id=None, event_name=None),
        dict(event_id="e5", event_name=" "),
        dict(event_id="e6", event_name="Task_Created", ingested_at_utc=wk(-1)),
        dict(event_id="e7", event_at_utc=at, ingested_at_utc=wk(0)),
        dict(event_id="e8", ingested_at_utc=None),
    ]
    m = model(spark, users=[{}, dict(user_id=" ")], accounts=[{}, {}, dict(account_id=" ")], product_events=events)
    for _ in range(2):  # a second run replaces both tables
        got = catalog.load_trusted_events(m, str(tmp_path))
    rows = {(r.event_id or "", r.reject_reason, r.delivery_count) for r in got.collect()}
    assert rows == {
        ("e1", None, 5), ("", "missing_id", 1), ("e2", "unknown_account", 1), ("e3", "unknown_account", 1),
        ("e4", "unknown_user", 1), ("e5", "unknown_event", 1), ("e6", "unknown_event", 1),
        ("e7", "arrived_before_event", 1), ("e8", None, 1),
    }
    assert got.count() == 11 and sum(r.delivery_count for r in got.collect()) == len(events)
    assert spark.table("trusted_events").where("event_id = 'e1'").first().entity_id == "t9"
    other = spark.newSession()
    assert (other.table("trusted_events").count(), other.table("quarantined_events").count()) == (2, 9)


def test_no_events_give_two_empty_tables(spark, tmp_path):
    assert catalog.load_trusted_events(empty_model(spark), str(tmp_path)).count() == 0
    assert spark.table("quarantined_events").count() == 0
