"""Distributed generation of related test datasets with planted imperfections.

Every random draw is a hash of (seed, field name, row key), so a row's values
do not depend on how the data is partitioned or on the order of evaluation:
the same configuration gives the same tables on a laptop or a cluster. Child
rows are made by exploding a per-parent count. A child's id is its parent's
whole id with its position, so any parent ids will do, and no sort is needed.

Actors (project owners, task creators and assignees, event users) are drawn
uniformly from the account's users. Each user has a rank within the account,
and a pick draws a rank. As an account may own a large share of all users,
ranks are counted within ranges of the users' hashes and then shifted by the
sizes of the ranges before: no window or join key holds a whole large account.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: An account's users are ranked in 2**RANGE_BITS parts; the ranks are the same for any number.
RANGE_BITS = 12
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class GeneratorConfig:
    """Sizes, shares and ranges of the generated data (ranges include both ends)."""

    seed: int = 22
    start: date = date(2025, 8, 1)
    end: date = date(2026, 2, 26)
    n_accounts: int = 80
    users_per_account: tuple[int, int] = (8, 18)
    projects_per_account: tuple[int, int] = (4, 8)
    tasks_per_project: tuple[int, int] = (10, 25)
    events_per_task: tuple[int, int] = (2, 5)
    deactivation_rate: float = 0.07
    missing_assignee_rate: float = 0.04
    outlier_task_rate: float = 0.01
    blocker_rate: float = 0.10
    # Plan tiers with their share and seat range.
    plans: tuple = (("starter", 0.55, (2, 15)), ("growth", 0.30, (16, 60)), ("enterprise", 0.15, (61, 200)))
    regions: tuple = (("NA", 0.40), ("EMEA", 0.35), ("LATAM", 0.15), ("APAC", 0.10))
    roles: tuple = (("admin", 0.10), ("manager", 0.25), ("member", 0.65))
    project_statuses: tuple = (("active", 0.60), ("completed", 0.30), ("archived", 0.10))
    task_statuses: tuple = (("backlog", 0.25), ("in_progress", 0.40), ("done", 0.30), ("cancelled", 0.05))
    priorities: tuple = (("low", 0.20), ("medium", 0.45), ("high", 0.30), ("critical", 0.05))
    # Ingestion delay in days: share and range.
    delays: tuple = ((0.80, (0, 0)), (0.18, (1, 3)), (0.02, (4, 7)))
    # Event names by entity type; task events follow the task's status.
    account_events: tuple = ("login_succeeded", "dashboard_viewed")
    project_events: tuple = ("project_created",)
    task_events: dict = field(
        default_factory=lambda: {
            "backlog": ("task_created", "work_note_added"),
            "in_progress": ("task_assigned", "task_status_changed", "work_note_added"),
            "blocked": ("blocker_added", "blocker_resolved", "work_note_added"),
            "done": ("task_completed", "handoff_completed"),
            "cancelled": ("task_status_changed",),
        }
    )


DEFAULT_CONFIG = GeneratorConfig()


# Draws --------------------------------------------------------------------------------------------


def uniform(cfg: GeneratorConfig, name: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from the hash of seed, field name and row key."""
    h = F.xxhash64(F.lit(cfg.seed), F.lit(name), key)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def integer(cfg: GeneratorConfig, name: str, key: Column, low, high) -> Column:
    """A uniform integer in [low, high], both ends included; bounds may be columns."""
    low = low if isinstance(low, Column) else F.lit(low)
    high = high if isinstance(high, Column) else F.lit(high)
    return (low + F.floor(uniform(cfg, name, key) * (high - low + 1))).cast("long")


def choice(cfg: GeneratorConfig, name: str, key: Column, options) -> Column:
    """One of ``options`` (value, share) by cumulative share."""
    u = uniform(cfg, name, key)
    out = None
    total = 0.0
    for i, (value, share) in enumerate(options):
        total += share
        if i == len(options) - 1:
            out = out.otherwise(F.lit(value)) if out is not None else F.lit(value)
        else:
            cond = u < F.lit(total)
            out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def _ts(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date").cast("timestamp")


def _plus_days(ts: Column, days: Column) -> Column:
    return ts + F.make_dt_interval(days.cast("int"))


def _plus_seconds(ts: Column, secs: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def _days_left(ts: Column, cfg: GeneratorConfig) -> Column:
    return F.datediff(_ts(cfg.end), ts)


def _cap(ts: Column, cfg: GeneratorConfig) -> Column:
    return F.least(ts, _ts(cfg.end))


def _key(*parts) -> Column:
    return F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])


def _id(prefix: str, number: Column) -> Column:
    return F.format_string(f"{prefix}%09d", number)


def _children(parents: DataFrame, key: str, prefix: str, cfg: GeneratorConfig, count_name: str, count: tuple[int, int]) -> DataFrame:
    """A number of children for each parent, with ``__k``, an id no other child has.

    Of rows that repeat a parent's key the smallest counts; rows without key or creation time have no children.
    """
    others = [c for c in parents.columns if c != key]
    known = parents.where(F.col(key).isNotNull() & F.col("created_at_utc").isNotNull())
    one = known.groupBy(key).agg(F.min(F.struct(*others)).alias("__row")).select(key, "__row.*")
    position = F.explode(F.sequence(F.lit(1), integer(cfg, count_name, F.col(key), *count)))
    return one.select("*", position.alias("__pos")).withColumn(
        "__k", F.concat(F.lit(prefix), F.col(key), F.format_string("_%02d", "__pos"))
    )


# Accounts and users -------------------------------------------------------------------------------


def config_like(accounts: DataFrame, cfg: GeneratorConfig = DEFAULT_CONFIG) -> GeneratorConfig:
    """The configuration with the number of accounts, and the shares and seats of its tiers and regions, as in ``accounts``.

    Where no account has one of its tiers (or regions), the configured shares stay.
    """
    plans, regions = [name for name, _, _ in cfg.plans], [name for name, _ in cfg.regions]
    tier, seats = F.col("plan_tier"), F.col("seats_purchased")
    found = accounts.agg(
        F.count(F.lit(1)),
        *[F.count_if(tier == p) for p in plans],
        *[F.count_if(F.col("region") == r) for r in regions],
        *[edge(F.when(tier == p, seats)) for p in plans for edge in (F.min, F.max)],
    ).first()
    n, in_plan, rest = found[0], found[1 : 1 + len(plans)], found[1 + len(plans) :]
    in_region, ranges = rest[: len(regions)], rest[len(regions) :]
    out = replace(cfg, n_accounts=n)
    if sum(in_plan):
        seats_of = [cfg.plans[i][2] if ranges[2 * i] is None else (ranges[2 * i], ranges[2 * i + 1]) for i in range(len(plans))]
        out = replace(out, plans=tuple((p, in_plan[i] / sum(in_plan), seats_of[i]) for i, p in enumerate(plans)))
    if sum(in_region):
        out = replace(out, regions=tuple((r, in_region[i] / sum(in_region)) for i, r in enumerate(regions)))
    return out


def generate_accounts(spark: SparkSession, n: int, cfg: GeneratorConfig = DEFAULT_CONFIG, partitions: int | None = None) -> DataFrame:
    """``n`` accounts: tier by share with seats by tier, region by share, created within the window, active."""
    rows = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    k = F.col("id").cast("string")
    tier = choice(cfg, "plan_tier", k, [(name, share) for name, share, _ in cfg.plans])
    seats = None
    for name, _, (low, high) in cfg.plans:
        draw = integer(cfg, f"seats_{name}", k, low, high)
        seats = F.when(tier == name, draw) if seats is None else seats.when(tier == name, draw)
    window_days = (cfg.end - cfg.start).days
    return rows.select(
        _id("acc_", F.col("id") + 1).alias("account_id"),
        F.format_string("Account %d", F.col("id") + 1).alias("account_name"),
        tier.alias("plan_tier"),
        choice(cfg, "region", k, cfg.regions).alias("region"),
        seats.cast("int").alias("seats_purchased"),
        F.lit("active").alias("account_status"),
        _plus_days(_ts(cfg.start), integer(cfg, "account_created", k, 0, window_days)).alias("created_at_utc"),
    )


def generate_users(accounts: DataFrame, cfg: GeneratorConfig = DEFAULT_CONFIG) -> DataFrame:
    """8 to 18 users per account, created after the account, activated 0 to 3 days later, about 7% deactivated.

    A user is eligible for deactivation when activated at least 7 days before
    the window ends; deactivation falls between activation + 7 days and the end.
    """
    parents = accounts.select("account_id", "created_at_utc")
    fanned = _children(parents, "account_id", "usr_", cfg, "users_per_account", cfg.users_per_account)
    k, since = F.col("__k"), F.col("created_at_utc")
    created = _plus_days(since, integer(cfg, "user_created", k, 0, F.greatest(_days_left(since, cfg), F.lit(0))))
    users = fanned.select(
        k.alias("user_id"),
        "account_id",
        F.format_string("First%d", integer(cfg, "first_name", k, 0, 996)).alias("user_first_name"),
        F.format_string("Last%d", integer(cfg, "last_name", k, 0, 990)).alias("user_last_name"),
        choice(cfg, "role_type", k, cfg.roles).alias("role_type"),
        created.alias("created_at_utc"),
        _cap(_plus_days(created, integer(cfg, "activation_lag", k, 0, 3)), cfg).alias("activated_at_utc"),
        "__k",
    )
    activated = F.col("activated_at_utc")
    eligible = _days_left(activated, cfg) >= 7
    chosen = eligible & (uniform(cfg, "deactivate", F.col("__k")) < cfg.deactivation_rate)
    deactivated = _plus_days(activated, integer(cfg, "deactivation_day", F.col("__k"), 7, _days_left(activated, cfg)))
    return users.select(
        "user_id", "account_id", "user_first_name", "user_last_name", "role_type",
        F.when(chosen, "deactivated").otherwise("active").alias("user_status"),
        "created_at_utc", "activated_at_utc",
        F.when(chosen, deactivated).alias("deactivated_at_utc"),
    )


# Picking an account member ------------------------------------------------------------------------


def account_members(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members with their rank in the account, from 0, and the number of members of each account."""
    spread = F.shiftrightunsigned(F.xxhash64("user_id"), 1)
    known = users.select("account_id", "user_id").dropna().distinct()
    placed = known.select("*", spread.alias("at"), F.shiftright(spread, 63 - RANGE_BITS).alias("range"))
    sizes = placed.groupBy("account_id", "range").agg(F.count(F.lit(1)).alias("size"))
    in_order = Window.partitionBy("account_id").orderBy("range")
    before = sizes.select("account_id", "range", (F.sum("size").over(in_order) - F.col("size")).alias("before"))
    # Without this, Spark would reuse a partitioning by account alone for the window.
    ranked = placed.repartition("account_id", "range").withColumn(
        "position", F.row_number().over(Window.partitionBy("account_id", "range").orderBy("at", "user_id")) - 1
    )
    members = ranked.join(before, ["account_id", "range"]).select("account_id", (F.col("before") + F.col("position")).alias("rank"), "user_id")
    return members, sizes.groupBy("account_id").agg(F.sum("size").alias("n_members"))


def pick_member(
    rows: DataFrame, members: tuple[DataFrame, DataFrame], cfg: GeneratorConfig, name: str, key: Column, out: str
) -> DataFrame:
    """Give each row (with ``account_id``) a user of its account in column ``out``, each equally likely; NULL if it has none."""
    ranked, counts = members
    drawn = rows.join(counts, "account_id", "left").withColumn("__rank", F.floor(uniform(cfg, name, key) * F.col("n_members")).cast("long"))
    picked = ranked.select("account_id", F.col("rank").alias("__rank"), F.col("user_id").alias(out))
    return drawn.join(picked, ["account_id", "__rank"], "left").drop("n_members", "__rank")


# Projects, tasks and events -----------------------------------------------------------------------


def _closing(start: Column, cfg: GeneratorConfig, name: str, key: Column) -> Column:
    """A close 1 to max(w, 2) - 1 days after ``start``, capped at the window end (w = days left)."""
    w = F.greatest(_days_left(start, cfg), F.lit(2))
    return _cap(_plus_days(start, integer(cfg, name, key, 1, w - 1)), cfg)


def generate_projects(accounts: DataFrame, users: DataFrame, cfg: GeneratorConfig = DEFAULT_CONFIG) -> DataFrame:
    """4 to 8 projects per account with an owner from its users, a status by share and a closing time."""
    parents = accounts.select("account_id", "created_at_utc")
    fanned = _children(parents, "account_id", "prj_", cfg, "projects_per_account", cfg.projects_per_account)
    k, since = F.col("__k"), F.col("created_at_utc")
    created = _plus_days(since, integer(cfg, "project_created", k, 0, F.greatest(_days_left(since, cfg), F.lit(0))))
    projects = fanned.select(
        k.alias("project_id"),
        "account_id",
        choice(cfg, "project_status", k, cfg.project_statuses).alias("project_status"),
        created.alias("created_at_utc"),
        "__k",
    )
    projects = projects.withColumn(
        "completed_at_utc",
        F.when(F.col("project_status") != "active", _closing(F.col("created_at_utc"), cfg, "project_closed", F.col("__k"))),
    )
    owned = pick_member(projects, account_members(users), cfg, "project_owner", F.col("__k"), "owner_user_id")
    return owned.select(
        "project_id", "account_id", "owner_user_id", "project_status", "created_at_utc", "completed_at_utc"
    )


def generate_tasks(projects: DataFrame, users: DataFrame, cfg: GeneratorConfig = DEFAULT_CONFIG) -> DataFrame:
    """10 to 25 tasks per project with lifecycle times, status, priority, blockers and planted faults.

    Planted: 1% have their due date replaced by start + 60 to 180 days, 10%
    carry a blocker (in-progress ones then read ``blocked``), 4% lose the assignee.
    """
    parents = projects.select("project_id", "account_id", "created_at_utc")
    fanned = _children(parents, "project_id", "tsk_", cfg, "tasks_per_project", cfg.tasks_per_project)
    k, since = F.col("__k"), F.col("created_at_utc")
    created = _plus_seconds(
        _plus_days(since, integer(cfg, "task_created", k, 0, F.greatest(_days_left(since, cfg) - 1, F.lit(0)))),
        integer(cfg, "task_created_second", k, 0, SECONDS_PER_DAY - 1),
    )
    base = fanned.select(
        k.alias("task_id"), "account_id", "project_id",
        choice(cfg, "task_status", k, cfg.task_statuses).alias("status_drawn"),
        choice(cfg, "priority", k, cfg.priorities).alias("priority"),
        (uniform(cfg, "blocker", k) < cfg.blocker_rate).alias("has_blocker"),
        _cap(created, cfg).alias("created_at_utc"),
        "__k",
    )
    key = F.col("__k")
    start = _cap(_plus_days(F.col("created_at_utc"), integer(cfg, "start_lag", key, 0, 3)), cfg)
    base = base.withColumn("start_at_utc", start)
    outlier = uniform(cfg, "outlier_due", key) < cfg.outlier_task_rate
    due = F.when(outlier, _plus_days(F.col("start_at_utc"), integer(cfg, "outlier_due_days", key, 60, 180))).otherwise(
        _plus_days(F.col("start_at_utc"), integer(cfg, "due_days", key, 3, 21))
    )
    status = F.when((F.col("status_drawn") == "in_progress") & F.col("has_blocker"), "blocked").otherwise(
        F.col("status_drawn")
    )
    tasks = base.select(
        "*", due.alias("due_at_utc"), status.alias("task_status"),
        F.when(F.col("status_drawn") == "done", _closing(F.col("start_at_utc"), cfg, "task_closed", key)).alias(
            "completed_at_utc"
        ),
    )
    members = account_members(users)
    tasks = pick_member(tasks, members, cfg, "task_creator", key, "created_by_user_id")
    tasks = pick_member(tasks, members, cfg, "task_assignee", key, "assignee_drawn")
    missing = uniform(cfg, "missing_assignee", key) < cfg.missing_assignee_rate
    return tasks.select(
        "task_id", "account_id", "project_id", "created_by_user_id",
        F.when(missing, F.lit(None).cast("string")).otherwise(F.col("assignee_drawn")).alias("assignee_user_id"),
        "task_status", "priority", "has_blocker", "created_at_utc", "start_at_utc", "due_at_utc", "completed_at_utc",
    )


def _name_for(cfg: GeneratorConfig, entity: Column, status: Column, key: Column) -> Column:
    """An event name drawn uniformly from the list for its entity type (and task status)."""

    def pick(options, label):
        arr = F.array(*[F.lit(o) for o in options])
        return F.element_at(arr, (F.floor(uniform(cfg, label, key) * len(options)) + 1).cast("int"))

    out = F.when(entity == "account", pick(cfg.account_events, "account_event")).when(
        entity == "project", pick(cfg.project_events, "project_event")
    )
    for st, names in cfg.task_events.items():
        out = out.when((entity == "task") & (status == st), pick(names, f"task_event_{st}"))
    return out


def generate_events(tasks: DataFrame, users: DataFrame, cfg: GeneratorConfig = DEFAULT_CONFIG) -> DataFrame:
    """2 to 5 events per task after its creation, on the task, its project or its account, with arrival delays.

    The actor is any user of the account, whatever the user's lifecycle. The
    arrival delay is 0 days for 80%, 1 to 3 for 18% and 4 to 7 for 2%, capped
    at the window end.
    """
    parents = tasks.select("task_id", "account_id", "project_id", "task_status", "created_at_utc")
    fanned = _children(parents, "task_id", "evt_", cfg, "events_per_task", cfg.events_per_task)
    k, since = F.col("__k"), F.unix_seconds("created_at_utc")
    span = F.greatest(F.unix_seconds(_ts(cfg.end)) - since, F.lit(0))
    event_at = F.timestamp_seconds(since + F.floor(uniform(cfg, "event_time", k) * span))
    entity = F.element_at(
        F.array(F.lit("account"), F.lit("project"), F.lit("task")), (F.floor(uniform(cfg, "entity_type", k) * 3) + 1).cast("int")
    )
    events = fanned.select(
        k.alias("event_id"), "account_id", entity.alias("entity_type"),
        F.when(entity == "task", F.col("task_id")).when(entity == "project", F.col("project_id")).otherwise(
            F.col("account_id")
        ).alias("entity_id"),
        _name_for(cfg, entity, F.col("task_status"), k).alias("event_name"),
        event_at.alias("event_at_utc"),
        "__k",
    )
    key = F.col("__k")
    u = uniform(cfg, "delay_band", key)
    delay = None
    total = 0.0
    for i, (share, (lo, hi)) in enumerate(cfg.delays):
        total += share
        draw = integer(cfg, f"delay_{i}", key, lo, hi)
        if i == len(cfg.delays) - 1:
            delay = delay.otherwise(draw)
        else:
            delay = F.when(u < total, draw) if delay is None else delay.when(u < total, draw)
    events = events.withColumn("ingested_at_utc", _cap(_plus_days(F.col("event_at_utc"), delay), cfg))
    events = events.withColumn("ingested_at_utc", F.greatest("ingested_at_utc", "event_at_utc"))
    acted = pick_member(events, account_members(users), cfg, "event_actor", key, "user_id")
    return acted.select(
        "event_id", "account_id", "user_id", "event_name", "entity_type", "entity_id", "event_at_utc", "ingested_at_utc"
    )


def generate_dataset(spark: SparkSession, cfg: GeneratorConfig = DEFAULT_CONFIG, partitions: int | None = None) -> dict[str, DataFrame]:
    """The five related tables, lazily chained."""
    accounts = generate_accounts(spark, cfg.n_accounts, cfg, partitions)
    users = generate_users(accounts, cfg)
    projects = generate_projects(accounts, users, cfg)
    tasks = generate_tasks(projects, users, cfg)
    events = generate_events(tasks, users, cfg)
    return {"accounts": accounts, "users": users, "projects": projects, "tasks": tasks, "product_events": events}


def write_dataset(spark: SparkSession, cfg: GeneratorConfig, out_dir: str, partitions: int | None = None) -> None:
    """Generate and write each table as ``<out_dir>/<name>.parquet``, replacing earlier output.

    Each table is written before its children are generated from the written
    copy, so no step recomputes its parents and lineage stays short.
    """

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    accounts = store("accounts", generate_accounts(spark, cfg.n_accounts, cfg, partitions))
    users = store("users", generate_users(accounts, cfg))
    projects = store("projects", generate_projects(accounts, users, cfg))
    tasks = store("tasks", generate_tasks(projects, users, cfg))
    store("product_events", generate_events(tasks, users, cfg))
