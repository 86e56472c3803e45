"""Driver records kept as a versioned table.

A driver record holds the id, birth date and the two name parts.  Daily
merges update the names and dates of known drivers (stamping ``updatedDate``)
and insert new ones (stamping ``createdDate``); the table keeps every version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.history.versioned import VersionedTable

DRIVER_RECORD_DDL = ("driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, "
                     "updatedDate DATE")
DRIVER_RECORD_COLUMNS = ["driverId", "dob", "forename", "surname", "createdDate", "updatedDate"]


def driver_records(drivers: DataFrame) -> DataFrame:
    """Raw driver rows flattened to id, birth date and name parts."""
    return drivers.select("driverId", F.col("dob").cast("date").alias("dob"),
                          F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"))


def upper_names(records: DataFrame) -> DataFrame:
    """Names upper-cased (Unicode-aware: accented letters too)."""
    return records.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})


def create_driver_table(spark, root: str) -> VersionedTable:
    """Version 0: the empty typed driver-record table, keyed by ``driverId``."""
    return VersionedTable(spark, root, keys=["driverId"]).create(DRIVER_RECORD_DDL)


def merge_driver_day(table: VersionedTable, day: DataFrame, day_date: dt.date | str) -> int:
    """Merges one day's records: known drivers get new names and birth date and
    ``updatedDate``; new drivers are inserted with ``createdDate``.  A NULL in
    the day's record overwrites."""
    stamp = F.lit(str(day_date)).cast("date")
    update = {"dob": F.col("s.dob"), "forename": F.col("s.forename"), "surname": F.col("s.surname"),
              "updatedDate": stamp}
    insert = {"driverId": F.col("s.driverId"), "dob": F.col("s.dob"), "forename": F.col("s.forename"),
              "surname": F.col("s.surname"), "createdDate": stamp, "updatedDate": F.lit(None).cast("date")}
    return table.merge(day, update, insert)


def create_keyless_driver_log(spark, root: str) -> VersionedTable:
    """An empty driver-record table without a key: appends keep every copy."""
    return VersionedTable(spark, root, keys=None).create(DRIVER_RECORD_DDL)
