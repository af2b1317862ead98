"""Intermediate tables written once under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saaspulse.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, so later steps survive lost executors without repeating
    the work, and gives Spark the true size of the table when it picks a join.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
