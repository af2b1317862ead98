"""The five raw tables as Spark reads them from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saaspulse.sources.schemas import TABLE_NAMES, conform


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet``, conformed to its schema by name."""
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables, typed but not cleaned."""

    accounts: DataFrame
    users: DataFrame
    projects: DataFrame
    tasks: DataFrame
    product_events: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the five raw tables of one folder."""
    return RawTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
