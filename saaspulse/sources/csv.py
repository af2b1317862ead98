"""Raw tables as headered CSV folders: export and typed ingestion by column name.

Export writes one folder per table, replacing earlier output. Timestamps are
written as ``yyyy-MM-dd HH:mm:ss[.ffffff]+00:00`` (microseconds only when not
zero), fields holding a comma, quote or line break are quoted with inner quotes
doubled, and spaces at the ends of values are kept.

Ingestion reads every column as text, matches columns by header name, and
casts each to its raw type; a missing column fails at once and a value that
does not cast fails the job, naming the table and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, conform

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def timestamp_text(c) -> F.Column:
    """UTC text with an explicit offset; fractional seconds only when present."""
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    fine = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    body = F.when(F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(fine)
    return F.concat(body, F.lit("+00:00"))


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Render timestamps as offset text; other columns are written as they are."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(timestamp_text(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def export_table(df: DataFrame, path: str) -> None:
    """Write one table as a headered CSV folder, replacing earlier output."""
    to_csv_columns(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def export_raw_csv(tables, out_dir: str) -> DataFrame:
    """Write each raw table to ``<out_dir>/<table>`` and return rows written per table."""
    counts = []
    for name, df in tables.items():
        export_table(df, f"{out_dir.rstrip('/')}/{name}")
        counts.append(df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a field of the folder's files goes on in the next line.

    Quotes within a field are doubled, so a line with an odd number of them ends inside a field.
    A carriage return within a line counts too.
    """
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.instr(line, "\r").between(1, F.length(line) - 1)
    return bool(spark.read.text(path, lineSep="\n").agg(F.bool_or(broken)).first()[0])


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV folder conformed to the table's raw schema by header name.

    Spark takes the column order of a folder from one file, so a file whose header
    differs fails the job instead of filling the wrong columns.

    Large files are read in parts by several tasks. Only where a field holds a line
    break, so that a part could begin inside it, does one task read each whole file.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).schema
    options = CSV_READ_OPTIONS | {"enforceSchema": "false", "multiLine": str(has_line_breaks_in_fields(spark, path)).lower()}
    text = spark.read.options(**options).schema(header).csv(path)
    return conform(text, table, RAW_SCHEMAS[table])


def ingest_raw_csv(
    spark: SparkSession, csv_root: str, typed_dir: str, register_views: bool = True
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read ``<csv_root>/<table>`` for the five tables into typed Parquet under ``typed_dir``.

    Writing the typed rows evaluates every value, so a value that does not
    cast fails the job with the table and column named; later jobs then read
    typed Parquet instead of parsing text again. Returns the typed tables and a
    DataFrame of rows read per table. With ``register_views`` each table is
    also a temporary view under its name.
    """
    tables = {}
    counts = []
    for name in TABLE_NAMES:
        path = f"{typed_dir.rstrip('/')}/{name}"
        read_csv_table(spark, f"{csv_root.rstrip('/')}/{name}", name).write.mode("overwrite").parquet(path)
        df = spark.read.parquet(path)
        tables[name] = df
        if register_views:
            df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return tables, out
