"""Raw catalog tables: typed external tables over a delivery's files.

Each feed of a delivery folder is registered under its feed name in a raw
database with its declared columns and its file format's options.  The
tables are external: dropping or re-registering them never deletes the
delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources import feeds as FD


def feed_location(landing_root: str, file_date: str, feed: FD.Feed) -> str:
    return f"{landing_root.rstrip('/')}/{file_date}/{feed.path}"


def register_feed_table(spark: SparkSession, database: str, feed: FD.Feed, location: str) -> str:
    """Drops any earlier registration (files stay) and registers the feed at ``location``."""
    name = f"{database}.{feed.name}"
    options = [f"path '{location}'"]
    if feed.file_format == "csv":
        options += [f"header '{str(feed.header).lower()}'", """escape '"'""", r"lineSep '\n'", r"nullValue '\0'"]
    if feed.multiline or feed.header and feed.file_format == "csv":
        options.append("multiLine 'true'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({feed.ddl}) USING {feed.file_format.upper()} "
              f"OPTIONS ({', '.join(options)})")
    return name


def register_delivery(spark: SparkSession, database: str, landing_root: str, file_date: str) -> DataFrame:
    """Registers all eight feeds of one delivery; returns rows and columns each table gives."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = None
    for feed in FD.ALL_FEEDS:
        name = register_feed_table(spark, database, feed, feed_location(landing_root, file_date, feed))
        part = spark.table(name).agg(F.lit(feed.name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                     F.lit(len(feed.columns)).cast("int").alias("column_count"))
        out = part if out is None else out.unionByName(part)
    return out
