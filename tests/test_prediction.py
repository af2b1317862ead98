"""Retention forecasts use nothing from after their moment, and tell likely users from unlikely ones."""

from __future__ import annotations

import random
from datetime import timedelta

from saaspulse.operators import prediction
from saaspulse.plans.model import Model
from tests.builders import empty_model, model, wk

AS_OF = wk(9)


def scores(m, as_of=AS_OF):
    then = Model(prediction.known_at(m.raw, as_of), as_of).materialize("user_weeks")
    return {r.user_id: r for r in prediction.predict_retention(then.user_weeks, then.cohorts, then.users, as_of).collect()}


def made_up_events(n_users, seed=3):
    """Users of busy accounts act in most weeks, others seldom."""
    rng = random.Random(seed)
    users, events = [], []
    for i in range(n_users):
        busy, start = i % 2, rng.choice([0, 1, 2, 5, 6, 7, 8])
        users.append(dict(user_id=f"u{i}", account_id=f"a{i % 20}"))
        for week in range(start, 13):
            if week == start or rng.random() < (0.7 if busy else 0.15):
                at = wk(week, days=rng.random() * 6)
                events.append(dict(user_id=f"u{i}", account_id=f"a{i % 20}", event_at_utc=at, ingested_at_utc=at + timedelta(hours=1)))
    return users, events


def test_likely_users_outscore_unlikely_ones(spark):
    users, events = made_up_events(1900)
    got = scores(model(spark, accounts=[dict(account_id=f"a{i}") for i in range(20)], users=users, product_events=events))
    assert len(got) > 1000 and all(0 <= r.retention_probability <= 1 for r in got.values())
    active = {(e["user_id"], int((e["event_at_utc"] - wk(0)).days // 7)) for e in events}
    kept, lost = [], []
    for r in got.values():
        target = (r.retention_target_week_start_utc - r.cohort_week_start_utc).days
        assert target == 28
        week = round((r.retention_target_week_start_utc.timestamp() - wk(0).timestamp()) / 604800)
        (kept if (r.user_id, week) in active else lost).append(r.retention_probability)
    won = sum((k > v) + (k == v) / 2 for k in kept for v in lost) / (len(kept) * len(lost))
    assert won >= 0.55


def test_nothing_later_changes_a_forecast(spark):
    users, events = made_up_events(60)
    before = scores(model(spark, accounts=[{}], users=users, product_events=[e for e in events if e["ingested_at_utc"] <= AS_OF]))
    late = [dict(user_id="u1", event_at_utc=wk(5), ingested_at_utc=wk(10)), dict(user_id="new", event_at_utc=wk(8), ingested_at_utc=wk(9, hours=1))]
    later = [{**u, "user_status": "deactivated", "deactivated_at_utc": wk(9, days=1)} for u in users]
    after = scores(model(spark, accounts=[{}], users=[*later, dict(user_id="new", created_at_utc=wk(9, hours=1))], product_events=[*events, *late]))
    assert after == before


def test_users_are_scored_without_any_example(spark):
    events = [dict(user_id=u, event_at_utc=wk(8), ingested_at_utc=wk(8)) for u in ("u1", None)]
    got = scores(model(spark, product_events=events))
    assert list(got) == ["u1"] and got["u1"].retention_probability == 0.5
    assert scores(empty_model(spark)) == {}
