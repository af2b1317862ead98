"""Week-partitioned Parquet tables that are updated in place, one week at a time.

Stored user-weeks and weekly marts are partitioned by their week column. An
update names the rows it changes; only the weeks those rows fall in are
rewritten (dynamic partition overwrite), and every other week's files are
left alone. The new content of a touched week is first written to a staging
folder, because Spark does not overwrite a path it is reading in the same job;
that write also cuts the lineage. Re-applying the same update gives the same
table, so a retried batch does no harm.

Spark removes a week's old files before it moves the new ones in. A note beside
the table names the staged content until all weeks are in place. Meanwhile
``read_table`` takes the weeks in question from there, so readers find every week
whole, and all of an update or nothing of it. The next update first completes
what a note leaves open, so a crash loses no rows. A query that began before an
update and needs a file replaced since fails, and can be run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a week-partitioned table with its column order and types, every week whole even during an update."""
    columns = [f.name for f in schema.fields]
    before, seen = _last_replacement(spark, path), False
    while before != seen:  # files listed while an update began or ended may be of both states
        table = spark.read.schema(schema).parquet(path).select(*columns)
        before, seen = _last_replacement(spark, path), before
    if not before or not before.is_open:
        return table
    staged = spark.read.schema(schema).parquet(before.staging_path).select(*columns)
    replaced = in_weeks(before.week_col, touched_weeks(staged, before.week_col))
    return table.where(~F.coalesce(replaced, F.lit(False))).union(staged)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_table(df: DataFrame, path: str, week_col: str) -> None:
    """Write ``df`` as the full content of a new (or replaced) week-partitioned table."""
    last = _last_replacement(df.sparkSession, path)
    if last and last.is_open:  # of the earlier table, so there is nothing left to complete
        _note_replacement(df.sparkSession, path, last.staging_path, last.week_col, is_open=False)
    df.hint("rebalance", week_col).write.mode("overwrite").partitionBy(week_col).parquet(path)


def upsert_weeks(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    week_col: str,
    staging_path: str,
) -> None:
    """Replace the rows of ``updates`` by key, inserting new keys, rewriting only touched weeks.

    Keys compare null-safely. ``updates`` must hold the final values of the rows
    it names; the key includes ``week_col``.
    """
    schema = updates.schema
    complete_replacement(spark, path, week_col)
    if not table_exists(spark, path):
        create_table(updates.limit(0), path, week_col)
    weeks = touched_weeks(updates, week_col)
    if not weeks:
        return
    stored = read_table(spark, path, schema)
    # A literal list of weeks prunes the stored table's partitions statically.
    stored_touched = stored.filter(in_weeks(week_col, weeks))
    kept = stored_touched.join(
        updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys]),
        [F.col(k).eqNullSafe(F.col(f"__u_{k}")) for k in keys],
        "left_anti",
    )
    merged = kept.unionByName(updates.select(*stored.columns))
    merged.write.mode("overwrite").parquet(staging_path)
    replace_weeks(spark, staging_path, path, week_col)


def in_weeks(week_col: str, weeks: list) -> Column:
    """Whether a row is of one of these weeks; None stands for rows without a week."""
    known = F.col(week_col).isin([w for w in weeks if w is not None])
    return known | F.col(week_col).isNull() if None in weeks else known


def touched_weeks(df: DataFrame, week_col: str) -> list:
    """The distinct weeks in ``df``: at most one value per calendar week, so a short list."""
    return [r[0] for r in df.select(week_col).distinct().collect()]


def replace_weeks(spark: SparkSession, staging_path: str, path: str, week_col: str) -> None:
    """Make the rows of a finished staging folder the whole content of each week they hold; other weeks stay."""
    _note_replacement(spark, path, staging_path, week_col, is_open=True)
    complete_replacement(spark, path, week_col)


def complete_replacement(spark: SparkSession, path: str, week_col: str) -> None:
    """Put weeks in place whose replacement has begun but not ended; do nothing if there are none."""
    last = _last_replacement(spark, path)
    if last and last.is_open:
        staged = spark.read.parquet(last.staging_path).hint("rebalance", week_col)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(week_col).parquet(path)
        _note_replacement(spark, path, last.staging_path, week_col, is_open=False)


def _note_path(path: str) -> str:
    return path.rstrip("/") + "_last_replacement"


def _last_replacement(spark: SparkSession, path: str) -> Row | None:
    """The staged content that last replaced weeks of the table, and whether that is still going on."""
    note = _note_path(path)
    return spark.read.option("ignoreMissingFiles", True).parquet(note).first() if table_exists(spark, note) else None


def _note_replacement(spark: SparkSession, path: str, staging_path: str, week_col: str, is_open: bool) -> None:
    note = spark.createDataFrame([(staging_path, week_col, is_open)], "staging_path string, week_col string, is_open boolean")
    note.coalesce(1).write.mode("overwrite").parquet(_note_path(path))


def write_marker(spark: SparkSession, path: str, name: str, value) -> None:
    """Record a value (such as the ingestion cutoff reached) beside a table."""
    spark.createDataFrame([(name, value)], "name string, value timestamp").write.mode("overwrite").parquet(path)


def read_marker(spark: SparkSession, path: str):
    if not table_exists(spark, path):
        return None
    row = spark.read.parquet(path).select(F.unix_micros("value").alias("us")).first()
    return None if row is None else row.us
