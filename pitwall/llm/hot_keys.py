"""A join for many rows that look up few: keys shared by a large part of the rows do not end up in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each value of ``key`` at most once.

    A key is hot when more than one in ``share`` rows holds it.  There are fewer than ``share`` such keys, however
    large the tables, so their rows of ``table`` are broadcast, and only the others are shuffled.  ``rows`` are read
    three times and should be stored.
    """
    total = rows.count()
    hot = rows.groupBy(key).count().filter(F.col("count") * share > total).select(key)
    return rows.join(F.broadcast(table.join(F.broadcast(hot), key)), key).unionByName(
        rows.join(F.broadcast(hot), key, "left_anti").join(table, key))
