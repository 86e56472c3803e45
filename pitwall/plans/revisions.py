"""Revisions of the published standings: what each delivery changed, in old seasons too."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables as TB
from pitwall.plans import presentation as P
from pitwall.plans.layers import Layers
from pitwall.sources.readers import FeedStore

REVISIONS = "standings_revisions"
ENTRY = ["kind", "race_year", "name", "driver_nationality"]
VALUES = ["points", "wins", "rank"]
REVISIONS_DDL = ("file_date string, kind string, race_year int, name string, driver_nationality string, old_points double, new_points double, "
                 "old_wins bigint, new_wins bigint, old_rank int, new_rank int")
COLUMNS = [column.split()[0] for column in REVISIONS_DDL.split(", ")]


def standings(drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Driver and team standings in one table of ``kind, race_year, name, driver_nationality, points, wins, rank``."""
    values = [F.col("total_points").alias("points"), "wins", "rank"]
    return drivers.select(F.lit("driver").alias("kind"), "race_year", F.col("driver_name").alias("name"), "driver_nationality", *values).unionByName(
        teams.select(F.lit("team").alias("kind"), "race_year", F.col("team").alias("name"), F.lit(None).cast("string").alias("driver_nationality"), *values))


def published(revisions: DataFrame) -> DataFrame:
    """The standings that the revisions lead to: each entry's last new values, unless it is gone."""
    last = revisions.groupBy(ENTRY).agg(F.max_by(F.struct(*[F.col(f"new_{v}").alias(v) for v in VALUES]), "file_date").alias("last"))
    return last.filter("last.rank is not null").select(*ENTRY, "last.*")


def revised(before: DataFrame, after: DataFrame, file_date: str) -> DataFrame:
    """Entries that are new, gone or changed between two standings."""
    same = reduce(and_, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ENTRY])
    both = before.withColumn("there", F.lit(True)).alias("b").join(after.withColumn("there", F.lit(True)).alias("a"), same, "full")
    equal = reduce(and_, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in (*VALUES, "there")])
    entry = [F.when(F.col("a.there"), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in ENTRY]
    return both.filter(~equal).select(
        F.lit(file_date).alias("file_date"), *entry, *[F.col(f"{side}.{v}").alias(f"{age}_{v}") for v in VALUES for age, side in (("old", "b"), ("new", "a"))])


def extend_revisions_into(layers: Layers, file_date: str) -> None:
    """Adds what the stored standings, refreshed for a delivery, changed since the last revision; doing it twice adds nothing."""
    spark, name = layers.spark, layers.presentation(REVISIONS)
    if not TB.table_exists(spark, name):
        TB.overwrite_table(spark.createDataFrame([], REVISIONS_DDL), name)
    now = standings(spark.table(layers.presentation(P.DRIVER_RANKINGS)), spark.table(layers.presentation(P.CONSTRUCTION_STANDINGS)))
    TB.insert_select(revised(published(spark.table(name)), now, file_date).select(COLUMNS), name)


def standings_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every revision of the standings, from refreshing them for each delivery in date order."""
    store, layers = FeedStore(spark, source_dir), Layers.fresh(spark, "revisions")
    for file_date in store.delivery_dates():
        P.refresh_race_results(layers, P.FeedInputs(store), file_date)
        P.refresh_standings(layers, file_date)
        extend_revisions_into(layers, file_date)
    return spark.table(layers.presentation(REVISIONS))
