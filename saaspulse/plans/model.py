"""The model chain from raw tables to the inputs of the marts.

``Model`` stages the raw tables once and exposes each intermediate as a lazy
DataFrame, so a caller that needs several marts shares one definition of each
step and Catalyst sees the whole plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from saaspulse.operators import activity, enrich, retention, staging
from saaspulse.session import run_folder, use_utc
from saaspulse.settings import DEFAULT, Settings, resolve_as_of
from saaspulse.sources import RawTables, read_raw_tables


@dataclass
class Model:
    raw: RawTables
    as_of: datetime = field(default_factory=resolve_as_of)
    settings: Settings = DEFAULT

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = None, settings: Settings = DEFAULT
    ) -> Model:
        use_utc(spark)
        return cls(read_raw_tables(spark, data_dir), resolve_as_of(as_of), settings)

    def materialize(self, *names: str) -> Model:
        """Write the named intermediates once and read them back, in the order given.

        Use this when a job reads an intermediate more than once: column
        pruning makes each use a different plan, so Spark would otherwise
        rebuild it (and rescan the events) for every use. The tables go to a
        new folder under the shared work folder (``spark.checkpoint.dir``),
        which also cuts their lineage.
        """
        spark = self.raw.accounts.sparkSession
        folder = run_folder(spark, "model")
        for name in names:
            path = f"{folder}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            self.__dict__[name] = spark.read.parquet(path)
        return self

    VIEWS = {
        "stage_accounts": "accounts",
        "stage_users": "users",
        "stage_projects": "projects",
        "stage_tasks": "tasks",
        "stage_events": "events",
        "enrich_users": "users_enriched",
        "enrich_events": "events_enriched",
        "enrich_tasks": "tasks_enriched",
        "user_week_activity": "user_weeks",
        "user_cohorts": "cohorts",
        "user_retention_w4_users": "retention_users",
    }

    def register_views(self) -> Model:
        """Make the staged and intermediate models queryable by name with ``spark.sql``.

        Views are lazy: each query over them is planned together with the
        steps it reads, so Catalyst prunes and pushes down across them.
        """
        for view, attribute in self.VIEWS.items():
            getattr(self, attribute).createOrReplaceTempView(view)
        return self

    @cached_property
    def accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw.accounts)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(self.raw.users)

    @cached_property
    def projects(self) -> DataFrame:
        return staging.stage_projects(self.raw.projects)

    @cached_property
    def tasks(self) -> DataFrame:
        return staging.stage_tasks(self.raw.tasks)

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.raw.product_events)

    @cached_property
    def users_enriched(self) -> DataFrame:
        return enrich.enrich_users(self.users, self.accounts, self.settings.tenure_end)

    @cached_property
    def events_enriched(self) -> DataFrame:
        return enrich.enrich_events(self.events, self.users, self.accounts, self.settings.key_events)

    @cached_property
    def tasks_enriched(self) -> DataFrame:
        return enrich.enrich_tasks(
            self.tasks, self.projects, self.accounts, self.users, self.as_of, self.settings.outlier_due_days
        )

    @cached_property
    def event_week_stats(self) -> DataFrame:
        """Events reduced to statistics per user, event account and event week."""
        return activity.event_week_stats(self.events, self.settings.key_events)

    @cached_property
    def user_weeks(self) -> DataFrame:
        return activity.user_weeks_from_stats(self.event_week_stats, self.users, self.accounts)

    @cached_property
    def cohorts(self) -> DataFrame:
        return retention.user_cohorts(self.user_weeks)

    @cached_property
    def retention_users(self) -> DataFrame:
        return retention.user_retention_users(
            self.cohorts, self.user_weeks, self.as_of, self.settings.retention_weeks
        )
