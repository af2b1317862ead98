"""Shared copies join and count like the originals, and show no name or id."""

from __future__ import annotations

import base64
import hashlib
import hmac

import pytest

from saaspulse.operators.pseudonyms import without_identity
from saaspulse.plans import jobs
from tests.builders import model, ts
from tests.conftest import data_dir, spark_rows


def test_pseudonyms_are_keyed_hashes(spark):
    users = model(spark, users=[dict(user_id=" ü1 "), dict(user_id=" ", account_id=None)]).users
    key = hashlib.sha256(b"made up").digest()
    want = base64.b64encode(hmac.new(key, "ü1".encode(), "sha256").digest()[:16]).decode().rstrip("=")
    first, second = without_identity(users, "made up").collect()
    assert (first.user_id, first.user_first_name, first.user_last_name, first.role_type) == (want, None, None, "member")
    assert (second.user_id, second.account_id) == ("", None)
    assert without_identity(users, "another").first().user_id != want


def test_copies_stay_small(spark, tmp_path):
    source = data_dir("sf0.01")
    rows = jobs.share_pseudonymous_tables(spark, source, str(tmp_path), "made up").count()
    written = sum(f.stat().st_size for f in (tmp_path / "product_events.parquet").glob("*.parquet"))
    assert written < 100 * rows


@pytest.mark.parametrize("mart", [jobs.user_activity_weekly, jobs.task_productivity_weekly, jobs.exec_scorecard_weekly])
def test_marts_of_the_copies_equal_the_originals(spark, tmp_path_factory, mart):
    source, copy = data_dir("sf0.001"), str(tmp_path_factory.mktemp("copy"))
    for _ in range(2):  # the second run replaces the first
        events = jobs.share_pseudonymous_tables(spark, source, copy, "made up")
    assert events.count() == jobs.stage_events(spark, source).count()
    as_of = {} if mart is jobs.user_activity_weekly else {"as_of": ts("2026-03-01")}
    assert spark_rows(mart(spark, copy, **as_of)) == spark_rows(mart(spark, source, **as_of))
