"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Start times are delivered as HH:mm:ss with a valid hour, minute and second.
START_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def load_time(clock: Column | None = None) -> Column:
    """The load time stamped on rows; a fixed clock can be passed for reproducible runs."""
    return clock if clock is not None else F.current_timestamp()


def with_audit_columns(df: DataFrame, data_source: str | None, file_date: str | None,
                       clock: Column | None = None) -> DataFrame:
    """Adds ``ingestion_date`` and, when given, ``data_source`` and ``file_date``."""
    cols = {"ingestion_date": load_time(clock)}
    if data_source is not None:
        cols["data_source"] = F.lit(data_source).cast("string")
    if file_date is not None:
        cols["file_date"] = F.lit(file_date).cast("string")
    return df.withColumns(cols)


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (no trimming)."""
    return F.concat(F.col(forename) if isinstance(forename, str) else forename, F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def timestamp_from_parts(date_col: Column | str, time_col: Column | str) -> Column:
    """A DATE plus an ``HH:mm:ss`` text read as a UTC timestamp.

    Placeholders (``\\N``), malformed text and out-of-range times give NULL,
    never an error, whatever the session's ANSI setting.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    return F.when(t.rlike(START_TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def position_score(position: Column | str = "position", places: int = 10) -> Column:
    """Score of a finish: ``places + 1 - position`` (11 - position for a top ten)."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(places + 1) - p).cast("int")


def truncate_to_int(value: Column | str) -> Column:
    """FLOAT to INT truncating toward zero (4.5 gives 4, -4.5 gives -4)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("int")


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns in order, each cast explicitly to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def lower_median(column: str) -> Column:
    """The value at position ceil(n/2) in ascending order (an exact aggregate)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
