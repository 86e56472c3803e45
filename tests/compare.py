"""Multiset comparison of a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, int):
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (dt.date, dt.time)):
        return value.isoformat()
    if type(value).__name__ == "Decimal":
        return round(float(value), digits)
    return value


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df, duck_rows, columns=None, digits: int = 6):
    got = normalize(spark_rows(spark_df, columns), digits)
    want = normalize(duck_rows, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"expected but missing: {missing}\nunexpected: {extra}")


def duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
