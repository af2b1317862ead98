"""The models as tables and views that SQL finds by name."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaspulse.operators.trusted import judge_events
from saaspulse.plans import marts
from saaspulse.plans.model import Model
from saaspulse.plans.tables import register_table, store_table
from saaspulse.plans.upsert import table_exists
from saaspulse.session import run_folder
from saaspulse.settings import DEFAULT, Settings, resolve_as_of
from saaspulse.sources import RawTables

TRUSTED, QUARANTINE = "trusted_events", "quarantined_events"
#: Models that are computed when they are read.
VIEWS = (
    "stage_accounts", "stage_users", "stage_projects", "stage_tasks", "stage_events",
    "enrich_users", "enrich_events", "enrich_tasks", "user_week_activity", "user_retention_w4_users",
)


def build_model_catalog(
    spark: SparkSession, raw: RawTables, out_dir: str | None = None, as_of: datetime | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Make the ten views and the four marts queryable by name, and list them with their sizes.

    The marts are stored tables of the session's catalogue, in ``<out_dir>/<name>`` or in a new folder
    of the shared one; a run replaces those of the one before. Views last as long as the session. All
    models share one ``as_of``. A step that fails raises ``ModelError`` naming the model.
    """
    out_dir = out_dir or run_folder(spark, "marts")
    model = Model(raw, resolve_as_of(as_of), settings)
    marts.refresh_marts(spark, model, out_dir, run_folder(spark, "build_marts"))
    for name in VIEWS:
        marts.step(name, lambda n=name: getattr(model, Model.VIEWS[n]).createOrReplaceTempView(n))
    kinds = [(name, "view") for name in VIEWS] + [(name, "table") for name in marts.MART_NAMES]
    return reduce(DataFrame.unionByName, [_size(spark, name, kind) for name, kind in kinds])


def _size(spark: SparkSession, name: str, kind: str) -> DataFrame:
    rows = spark.table(name)
    return rows.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("model_name"), F.lit(kind).alias("model_kind"), "row_count", F.lit(len(rows.columns)).alias("column_count")
    )


def load_trusted_events(model: Model, out_dir: str | None = None) -> DataFrame:
    """Replace the tables ``trusted_events`` and ``quarantined_events``, and return the rows of both.

    Each event is judged once and written once, into the folder of the table it belongs to.
    """
    spark = model.raw.accounts.sparkSession
    path = f"{(out_dir or run_folder(spark, 'trusted_events')).rstrip('/')}/events"
    judged = judge_events(model.events, model.users, model.accounts)
    table = F.when(F.col("reject_reason").isNull(), TRUSTED).otherwise(QUARANTINE)
    judged.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(path)
    both = []
    for name in (TRUSTED, QUARANTINE):
        folder = f"{path}/table={name}"
        if table_exists(spark, folder):
            both.append(register_table(spark, name, folder, judged.schema))
        else:
            both.append(store_table(spark.createDataFrame([], judged.schema), name, folder))
    return both[0].unionByName(both[1])
