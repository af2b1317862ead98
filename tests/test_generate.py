"""Generated datasets: the same at any partition count, related, and with the planted rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saaspulse.operators import generate as G
from saaspulse.operators import quality
from saaspulse.sources import read_raw_tables
from tests.conftest import spark_rows

SMALL = G.GeneratorConfig(n_accounts=15)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("generated")
    G.write_dataset(spark, SMALL, str(folder), partitions=3)
    return read_raw_tables(spark, str(folder))


def test_same_rows_at_any_partition_count(spark, dataset, tmp_path):
    G.write_dataset(spark, SMALL, str(tmp_path), partitions=1)
    other = read_raw_tables(spark, str(tmp_path))
    for name, df in dataset.items():
        a = sorted(map(repr, spark_rows(df)))
        b = sorted(map(repr, spark_rows(getattr(other, name))))
        assert a == b, name


def test_fan_out_ranges(dataset):
    def per_parent(df, key):
        row = df.groupBy(key).count().agg(F.min("count"), F.max("count")).first()
        return row[0], row[1]

    lo, hi = per_parent(dataset.users, "account_id")
    assert 8 <= lo and hi <= 18
    lo, hi = per_parent(dataset.projects, "account_id")
    assert 4 <= lo and hi <= 8
    lo, hi = per_parent(dataset.tasks, "project_id")
    assert 10 <= lo and hi <= 25
    events_per_task = dataset.product_events.filter("entity_type = 'task'").groupBy("entity_id").count()
    assert events_per_task.agg(F.max("count")).first()[0] <= 5


def test_keys_relations_and_lifecycles_hold(dataset):
    tables = dict(dataset.items())
    assert all(r.null_keys == 0 and r.duplicate_rows == 0 for r in quality.check_primary_keys(tables).collect())
    fks = {r.relationship: r for r in quality.check_foreign_keys(tables).collect()}
    assert all(r.orphan_rows == 0 for r in fks.values())
    assert all(r.violations == 0 for r in quality.check_lifecycle(tables).collect())
    assert quality.check_domains(tables).count() == 0


def test_actors_belong_to_the_account(dataset):
    users = dataset.users.select(F.col("user_id").alias("u_id"), F.col("account_id").alias("user_account"))
    for df, col in ((dataset.projects, "owner_user_id"), (dataset.tasks, "assignee_user_id"), (dataset.product_events, "user_id")):
        joined = df.filter(F.col(col).isNotNull()).join(users, F.col(col) == F.col("u_id"))
        assert joined.filter(F.col("account_id") != F.col("user_account")).count() == 0


def test_planted_rates(spark, tmp_path):
    cfg = G.GeneratorConfig(n_accounts=120)
    G.write_dataset(spark, cfg, str(tmp_path))
    t = read_raw_tables(spark, str(tmp_path))
    missing = t.tasks.agg(F.avg(F.col("assignee_user_id").isNull().cast("double"))).first()[0]
    assert 0.03 < missing < 0.05
    lag = F.datediff("ingested_at_utc", "event_at_utc")
    late = t.product_events.agg(F.avg((lag > 0).cast("double"))).first()[0]
    assert 0.17 < late < 0.23
    deactivated = t.users.agg(F.avg((F.col("user_status") == "deactivated").cast("double"))).first()[0]
    assert 0.04 < deactivated < 0.09
    blocked = t.tasks.agg(F.avg(F.col("has_blocker").cast("double"))).first()[0]
    assert 0.08 < blocked < 0.12


def test_member_picks_do_not_depend_on_how_users_are_split(spark, dataset, monkeypatch):
    def picks():
        return sorted(map(repr, spark_rows(G.generate_projects(dataset.accounts, dataset.users, SMALL))))

    split = picks()
    monkeypatch.setattr(G, "RANGE_BITS", 1)
    assert picks() == split


def test_any_parent_id_gets_children_with_ids_of_their_own(spark):
    # Made-up accounts whose ids end in no digits, or in the same ones; one is repeated, one has no id.
    ids = ["acme-a", "x-1", "y-1", "1", "1", None]
    accounts = spark.createDataFrame([(i,) for i in ids], "account_id string").withColumn("created_at_utc", F.lit("2025-09-01").cast("timestamp"))
    users = G.generate_users(accounts)
    per_account = {r.account_id: r["count"] for r in users.groupBy("account_id").count().collect()}
    assert set(per_account) == {"acme-a", "x-1", "y-1", "1"}
    assert all(8 <= n <= 18 for n in per_account.values())
    assert users.select("user_id").distinct().count() == users.count()
    projects = G.generate_projects(accounts, users)
    tasks = G.generate_tasks(projects, users)
    events = G.generate_events(tasks, users)
    for df, key in ((projects, "project_id"), (tasks, "task_id"), (events, "event_id")):
        assert df.select(key).distinct().count() == df.count() > 0
        assert df.select("account_id").distinct().count() == 4


def test_accounts_follow_the_shares_of_given_ones(spark):
    rows = [("starter", "APAC", 3)] * 30 + [("enterprise", "EMEA", 500)] * 10 + [(None, None, None)]
    cfg = G.config_like(spark.createDataFrame(rows, "plan_tier string, region string, seats_purchased int"))
    assert cfg.n_accounts == 41
    made = G.generate_accounts(spark, 4000, cfg)
    shares = {(r.plan_tier, r.seats_purchased): r["count"] / 4000 for r in made.groupBy("plan_tier", "seats_purchased").count().collect()}
    assert set(shares) == {("starter", 3), ("enterprise", 500)}
    assert abs(shares["starter", 3] - 0.75) < 0.03
    assert {r.region for r in made.select("region").distinct().collect()} == {"APAC", "EMEA"}
    empty = G.config_like(made.limit(0))
    assert (empty.n_accounts, empty.plans) == (0, G.DEFAULT_CONFIG.plans)
