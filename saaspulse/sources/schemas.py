"""Typed schemas of the five raw tables, and by-name conformance to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _B, _TS = T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", _S), ("account_name", _S), ("plan_tier", _S), ("region", _S),
        ("seats_purchased", _I), ("account_status", _S), ("created_at_utc", _TS),
    ),
    "users": _schema(
        ("user_id", _S), ("account_id", _S), ("user_first_name", _S), ("user_last_name", _S),
        ("role_type", _S), ("user_status", _S), ("created_at_utc", _TS), ("activated_at_utc", _TS),
        ("deactivated_at_utc", _TS),
    ),
    "projects": _schema(
        ("project_id", _S), ("account_id", _S), ("owner_user_id", _S), ("project_status", _S),
        ("created_at_utc", _TS), ("completed_at_utc", _TS),
    ),
    "tasks": _schema(
        ("task_id", _S), ("account_id", _S), ("project_id", _S), ("created_by_user_id", _S),
        ("assignee_user_id", _S), ("task_status", _S), ("priority", _S), ("has_blocker", _B),
        ("created_at_utc", _TS), ("start_at_utc", _TS), ("due_at_utc", _TS), ("completed_at_utc", _TS),
    ),
    "product_events": _schema(
        ("event_id", _S), ("account_id", _S), ("user_id", _S), ("event_name", _S),
        ("entity_type", _S), ("entity_id", _S), ("event_at_utc", _TS), ("ingested_at_utc", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Text timestamps carry an offset such as +00:00 or +02:00, and optional microseconds.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


class SchemaError(ValueError):
    """A raw table lacks a required column."""


def _parse_text(col, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(col, F.lit(TIMESTAMP_TEXT_FORMAT))
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(col)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return col.try_cast(dtype)


def _same_value(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """The value in another type if nothing is lost or made up, else NULL.

    Numbers are not times or truth values, and a fraction is not a whole number.
    """
    if isinstance(source, (T.NumericType, T.BooleanType)) and isinstance(target, (T.TimestampType, T.TimestampNTZType, T.BooleanType)):
        return F.lit(None).cast(target)
    if isinstance(source, T.BooleanType) and isinstance(target, T.NumericType):
        return F.lit(None).cast(target)
    parsed = col.try_cast(target)
    return F.when(parsed.try_cast(source) == col, parsed)


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Select the table's columns by name and give each its schema type.

    Extra columns are dropped and column order does not matter. A missing column
    raises ``SchemaError`` at once; a value that does not fit its type fails the
    job when the rows are read, with a message naming the table and column.
    Empty text becomes NULL in non-string columns.
    """
    schema = schema or RAW_SCHEMAS[table]
    actual = df.schema
    if [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = {f.name: f.dataType for f in actual.fields}
    out = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name not in present:
            raise SchemaError(f"{table}: required column {name} is missing")
        source = present[name]
        col = F.col(f"`{name}`")
        if source == target:
            out.append(col.alias(name))
            continue
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)) and isinstance(target, T.TimestampType):
            out.append(col.cast(target).alias(name))
            continue
        if isinstance(source, T.StringType):
            raw = F.nullif(col, F.lit("")) if not isinstance(target, T.StringType) else col
            parsed = _parse_text(raw, target)
        else:
            raw = col
            parsed = _same_value(col, source, target)
        message = F.concat(
            F.lit(f"{table}: column {name} has a value that is not {target.simpleString()}: "),
            raw.cast("string"),
        )
        out.append(F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed).alias(name))
    return df.select(*out)
