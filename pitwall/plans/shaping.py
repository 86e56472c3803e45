"""Turning one delivery of a raw feed into processed rows.

Shared by the incremental loads (one delivery at a time) and by the
state-as-of views (all deliveries at once, grouped by ``file_date``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, timestamp_from_parts, with_audit_columns
from pitwall.operators import merge as M
from pitwall.sources import feeds as FD

DEFAULT_SOURCE = "racing_feed"


def rename(feed: FD.Feed, df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Selects the feed's processed columns under their snake_case names."""
    cols = []
    for raw, new in feed.renames:
        if feed is FD.DRIVERS and raw == "name":
            cols.append(full_name("name.forename", "name.surname").alias("name"))
        else:
            cols.append(F.col(raw).alias(new))
    if feed is FD.RACES:
        cols.append(timestamp_from_parts("date", "time").alias("race_timestamp"))
    return df.select(*cols, *extra)


def reduce_delivery(feed: FD.Feed, raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Applies the feed's within-delivery rules to raw rows.

    ``per`` lists extra grouping columns (``file_date``) when several
    deliveries are reduced at once.  Results keep the lowest ``resultId`` per
    (race, driver); the other facts drop exact repeated lines and reject two
    different rows for one key.
    """
    df = raw
    if feed.dedupe_by:
        df = M.dedupe_by_key(df, (*per, *feed.dedupe_by), feed.dedupe_order)
    elif feed.reject_conflicts:
        df = M.distinct_lines(df, (*feed.raw_keys, *per), what=f"{feed.name} delivery")
    elif feed.load == "upsert":
        df = M.distinct_rows(df)
    return df


def processed_rows(feed: FD.Feed, raw: DataFrame, data_source: str | None, file_date: str | Column | None,
                   clock: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Processed rows of one delivery, with audit columns.

    ``file_date`` may be a literal delivery date or, for several deliveries at
    once, the raw ``file_date`` column.  ``tasks`` fixes the number of tasks that facts are dealt to, for
    rows that go straight into a partitioned table; otherwise adaptive execution joins small ones.
    """
    if feed.load == "upsert":
        # One shuffle on the race: every later per-key step (repeated lines,
        # conflicting keys, latest delivery per key) groups by a superset of it,
        # and so do the per-race reports downstream.
        raw = raw.repartition(*[tasks] * bool(tasks), feed.cluster_by)
    reduced = reduce_delivery(feed, raw, ("file_date",) if isinstance(file_date, Column) else ())
    out = rename(feed, reduced, ("file_date",) if isinstance(file_date, Column) else ())
    if not feed.audit:
        return with_audit_columns(out.drop("file_date"), None, None, clock)
    if isinstance(file_date, Column):
        return with_audit_columns(out, data_source, None, clock).withColumn("file_date", file_date)
    return with_audit_columns(out, data_source, file_date, clock)


def processed_columns(feed: FD.Feed) -> list[str]:
    """Column order of a processed table."""
    cols = list(feed.processed_columns)
    if feed is FD.RACES:
        return ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", "ingestion_date"]
    return cols + ["ingestion_date", "data_source", "file_date"]
