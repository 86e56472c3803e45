"""Writing DataFrames to catalog tables and paths.

The partitioned writes only touch the partitions that change: new rows go in
with dynamic partition overwrite, partitions a change leaves empty are dropped
together with their rows, also where the table is only registered at a location.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import operator
import threading
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import merge as M
from pitwall.session import new_run_dir

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Partition overwrites of several threads run side by side.  Their sessions are switched back when the last one has ended, and
# writes that replace every partition of a kept folder run while there is none.
_OVERWRITES = threading.Condition()
_running: list[SparkSession] = []
_switched: list[tuple[SparkSession, str]] = []

# Fact tables are partitioned by race in ranges of ids, named by the lowest id of each.  A folder for every race would hold
# a few small rows, and making, listing and opening the folders would take nearly all of a load.
RACE_RANGE = "race_id_from"
RACES_PER_RANGE = 1000
_FILES_PER_RANGE = 4
_TASK = "_pw_write_task"


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Sets the session to replace only the partitions present in a write.

    ``insertInto`` ignores the writer option (a static overwrite would wipe
    every other partition), so the session setting is used, and restored when
    no thread needs it any more.
    """
    with _OVERWRITES:
        previous = spark.conf.get(_OVERWRITE_MODE)
        if previous.lower() != "dynamic":
            spark.conf.set(_OVERWRITE_MODE, "dynamic")
            _switched.append((spark, previous))
        _running.append(spark)
    try:
        yield
    finally:
        with _OVERWRITES:
            _running.remove(spark)
            while _switched and not _running:
                session, previous = _switched.pop()
                session.conf.set(_OVERWRITE_MODE, previous)
            _OVERWRITES.notify_all()


@contextlib.contextmanager
def _no_partition_overwrites() -> Iterator[None]:
    """Waits until no thread overwrites single partitions, and lets none begin."""
    with _OVERWRITES:
        _OVERWRITES.wait_for(lambda: not _running)
        yield


def write_tasks(spark: SparkSession) -> int:
    """How many tasks share the folders of a partitioned write."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def race_range(race: str = "race_id") -> Column:
    """The partition of a fact table that a race belongs to."""
    return (F.col(race) - F.pmod(F.col(race), F.lit(RACES_PER_RANGE))).cast("bigint").alias(RACE_RANGE)


def race_partition(spark: SparkSession, name: str) -> str:
    """The column that partitions a fact table: the range of races, or the race in tables stored with a folder for each."""
    return "race_id" if table_exists(spark, name) and RACE_RANGE not in spark.table(name).columns else RACE_RANGE


def with_race_range(rows: DataFrame) -> DataFrame:
    """Adds the column that a fact table is partitioned by."""
    return rows.select("*", race_range())


def clustered_for_write(df: DataFrame, partition_column: str, large_partitions: bool = False) -> DataFrame:
    """Rows of each output partition gathered for the write, over all write slots.

    Each partition is written by one task, as one file; a range of races is shared among a few tasks by race, and
    the shares are dealt to the tasks in turn, so that each task gets as many.  The shuffle gets an explicit
    partition count: adaptive execution would otherwise coalesce a small input
    into a couple of tasks, each writing thousands of partition files one
    after another.  Spark leaves the shuffle of other partitions out if the rows are dealt by the partition column already, so such rows need
    a fixed count of :func:`write_tasks` themselves.  With ``large_partitions`` (seasons, which grow with the data, unlike races) adaptive execution instead splits a
    partition over several tasks, and joins small ones, by their size.
    """
    df = partition_column_last(df, partition_column)
    n = write_tasks(df.sparkSession)
    if large_partitions:
        return df.hint("rebalance", n, partition_column)
    return _dealt_by_race(df).drop(_TASK) if partition_column == RACE_RANGE else df.repartition(n, partition_column)


def _dealt_by_race(df: DataFrame) -> DataFrame:
    """Shuffles rows to the tasks that write their race, named in a column: those of one range take turns with its races, the next range follows on."""
    n = write_tasks(df.sparkSession)
    share = F.col(RACE_RANGE) / RACES_PER_RANGE * _FILES_PER_RANGE + F.pmod("race_id", F.lit(_FILES_PER_RANGE))
    return df.withColumn(_TASK, F.coalesce(F.pmod(share.cast("bigint"), F.lit(n)), F.lit(0)).cast("int")).repartitionById(n, _TASK)


def partition_column_last(df: DataFrame, partition_column: str) -> DataFrame:
    """Moves the partition column to the end, the order positional inserts expect."""
    return df.select(*[c for c in df.columns if c != partition_column], partition_column)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("NULL partition values cannot be dropped by value")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _registered_location(spark: SparkSession, name: str) -> str | None:
    """Where an external table lies; None for a managed table or none."""
    if not table_exists(spark, name):
        return None
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return about["Location"] if about["Type"] == "EXTERNAL" else None


def _default_location(spark: SparkSession, name: str) -> str:
    database, _, table = name.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}"


def _holds_table(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def overwrite_table(df: DataFrame, name: str, partition_column: str | None = None,
                    path: str | None = None, large_partitions: bool = False) -> None:
    """Replaces a table's contents (creating it if needed), optionally partitioned.

    Rows are clustered by the partition column first, see :func:`clustered_for_write`.  A table
    registered at a location stays there.  A new table takes over a folder in which a stopped write left nothing but unfinished
    files.  A folder with a finished table that the catalog does not know is an error; see :func:`register_location`.
    """
    spark = df.sparkSession
    path = path or _registered_location(spark, name)
    writer_df = clustered_for_write(df, partition_column, large_partitions) if partition_column else df
    writer = writer_df.write.mode("overwrite").format("parquet")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    if path:
        writer = writer.option("path", path)
    try:
        # A managed table's folder goes with the old table; partitions in a given folder only go if the write replaces them all.
        with _no_partition_overwrites() if path and partition_column else contextlib.nullcontext():
            writer.saveAsTable(name)
    except PySparkException as error:
        if path or error.getCondition() != "LOCATION_ALREADY_EXISTS" or _holds_table(spark, _default_location(spark, name)):
            raise
        with _no_partition_overwrites():
            writer.option("path", _default_location(spark, name)).saveAsTable(name)


def create_table(df: DataFrame, name: str, partition_column: str | None = None,
                 path: str | None = None) -> None:
    """Saves a new table; fails if one of that name exists."""
    writer_df = clustered_for_write(df, partition_column) if partition_column else df
    writer = writer_df.write.mode("errorifexists").format("parquet")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def insert_select(df: DataFrame, name: str) -> None:
    """Appends by column position, keeping duplicates."""
    df.write.insertInto(name, overwrite=False)


def overwrite_partitions(df: DataFrame, name: str, partition_column: str, large_partitions: bool = False, clustered: bool = False) -> None:
    """Replaces only the partitions present in ``df``; creates the table on first use.  ``clustered`` rows are written where they are."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        overwrite_table(df, name, partition_column, large_partitions=large_partitions)
        return
    target_cols = spark.table(name).columns
    ordered = df.select(*target_cols) if clustered else clustered_for_write(df.select(*target_cols), partition_column, large_partitions)
    with dynamic_partition_overwrite(spark):
        ordered.write.insertInto(name, overwrite=True)


def drop_partitions(values: DataFrame, name: str, partition_column: str, at_once: int = 500) -> None:
    """Drops the partitions whose value is in ``values``, and their rows (missing ones are ignored).

    The catalog needs each value by name, so they pass through in turn, ``at_once`` per statement.  For a table
    registered at a location the catalog would only forget a partition, and its rows would be back once the
    location is registered again.  There, each partition is first overwritten with nothing.
    """
    spark = values.sparkSession
    registered = _registered_location(spark, name) is not None
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(name).schema if f.name != partition_column)
    rows = values.select(partition_column).distinct().toLocalIterator()
    for batch in itertools.batched(rows, at_once):
        specs = [f"PARTITION ({partition_column} = {_sql_literal(r[0])})" for r in batch]
        for spec in specs if registered else ():
            spark.sql(f"INSERT OVERWRITE TABLE {name} {spec} SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")


def drop_partitions_append(df: DataFrame, name: str, partition_column: str) -> None:
    """Drops every partition present in ``df``, then appends ``df``.

    Creates the table on first use.  Equal in outcome to replacing those
    partitions with ``df``'s rows.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        overwrite_table(df, name, partition_column)
        return
    drop_partitions(df, name, partition_column)
    target_cols = spark.table(name).columns
    clustered_for_write(df.select(*target_cols), partition_column).write.insertInto(name, overwrite=False)


def _within(values: DataFrame, column: str, at_most: int = 64) -> Column:
    """A filter of ``at_most`` ranges, and NULL if need be, that together hold all ``values``.

    The span from the lowest to the highest value is cut into equal bands, and each band that holds values gives the range of
    those.  A few outlying values thus do not bring in all that lies between.  Values that are not whole numbers share one range.
    """
    low, high, unnamed = values.agg(F.min(column), F.max(column), F.bool_or(F.col(column).isNull())).first()
    bands = [] if low is None else [(0, low, high)]
    if bands and low != high and isinstance(values.schema[column].dataType, T.IntegralType):
        band = F.floor((F.col(column).cast("double") - low) * at_most / (high - low + 1))
        bands = values.filter(F.col(column).isNotNull()).groupBy(band).agg(F.min(column), F.max(column)).collect()
    ranges = [F.col(column).between(F.lit(low), F.lit(high)) for _, low, high in sorted(bands)]
    return functools.reduce(operator.or_, ranges + [F.col(column).isNull()] * bool(unnamed), F.lit(False))


def read_partitions(table: DataFrame, partition_column: str, values: DataFrame) -> DataFrame:
    """The rows of ``table`` in the partitions that ``values`` names in its column ``partition_column``.

    A bounded number of value ranges decides which folders are listed; within them the
    values themselves, one row per partition, prune the scan when it runs.  ``values`` are read several times and should be stored.
    """
    column = F.col(partition_column)
    within = _within(values, partition_column)
    named = table.filter(within & column.isNotNull()).join(
        values.select(partition_column).filter(within & column.isNotNull()).distinct(), partition_column, "left_semi")
    return named.select(table.columns).unionByName(table.filter(within & column.isNull()))


def _stored(rows: DataFrame, what: str) -> DataFrame:
    """The rows as they are now, before the table they are read from changes."""
    path = new_run_dir(rows.sparkSession, what)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stored_values(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, settled now."""
    return _stored(rows.select(column).distinct(), "partition-values")


def _emptied(touched: DataFrame, new_rows: DataFrame, partition_column: str) -> DataFrame:
    """Touched partitions without any new row."""
    return _stored_values(touched.filter(F.col(partition_column).isNotNull()).join(
        new_rows.select(partition_column).distinct(), partition_column, "left_anti"), partition_column)


def upsert_into_table(source: DataFrame, name: str, keys: Sequence[str], partition_column: str,
                      partition_follows_key: bool = False, replaced: Column | None = None, large_partitions: bool = False) -> None:
    """Update-all upsert of ``source`` into a partitioned table.

    The first call creates the table.  Later calls read only the partitions
    the source touches (plus, when the key does not contain the partition
    column, the partitions where matched keys live now), merge them with
    :func:`pitwall.operators.merge.upsert_all`, and overwrite just those.
    A key that moves to another partition leaves its old one; a partition left
    empty by that is dropped.  ``partition_follows_key`` declares that the
    partition value is a function of the key (a race's season), so matched
    rows always live in the source's partitions and no lookup is needed.
    Rows of the touched partitions for which ``replaced`` is true go as well: a
    repeated load names its own earlier rows without a key there, which no key can match.
    """
    spark = source.sparkSession
    if not table_exists(spark, name):
        overwrite_table(M.fail_on_duplicate_keys(source, keys), name, partition_column, large_partitions=large_partitions)
        return
    # The source feeds the partition list, the anti join and the union: keep it
    # (memory, spilling to disk; lost blocks are recomputed from the plan).
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = source.select(partition_column)
        moved_keys = partition_column not in keys and not partition_follows_key
        if moved_keys:
            touched = touched.unionByName(spark.table(name).select(*keys, partition_column)
                                          .join(source.select(*keys), list(keys), "left_semi").select(partition_column))
            touched = _stored_values(touched, partition_column)
        current = read_partitions(spark.table(name), partition_column, touched)
        if replaced is not None:
            current = M.delete_where(current, replaced)
        dealt = partition_column == RACE_RANGE and "race_id" in keys
        merged = (M.upsert_all_dealt(current, source, keys, _dealt_by_race, (RACE_RANGE, _TASK)) if dealt
                  else M.upsert_all(current, source, keys))
        emptied = _emptied(touched, merged, partition_column) if moved_keys else None
        overwrite_partitions(merged, name, partition_column, large_partitions, clustered=dealt)
        if emptied is not None:
            drop_partitions(emptied, name, partition_column)
    finally:
        source.unpersist()


def rewrite_changed_partitions(spark: SparkSession, name: str, partition_column: str,
                               condition: Column, update: dict[str, Column] | None = None,
                               delete: bool = False) -> None:
    """Applies an update or a delete to the rows matching ``condition``.

    One pass finds the partitions that hold a matching row, and whether they hold others; only those are read again and
    rewritten.  Partitions a delete empties are dropped.
    """
    hit = F.coalesce(condition, F.lit(False))
    found = spark.table(name).groupBy(partition_column).agg(F.bool_or(hit).alias("_pw_hit"), F.bool_and(hit).alias("_pw_emptied"))
    touched = _stored(found.filter("_pw_hit"), "partition-values")
    if delete:
        kept = read_partitions(spark.table(name), partition_column, touched.filter("NOT _pw_emptied"))
        overwrite_partitions(M.delete_where(kept, condition), name, partition_column)
        drop_partitions(touched.filter(F.col("_pw_emptied") & F.col(partition_column).isNotNull()), name, partition_column)
    else:
        current = read_partitions(spark.table(name), partition_column, touched)
        overwrite_partitions(M.update_where(current, condition, update or {}), name, partition_column)


def register_location(spark: SparkSession, name: str, path: str, partitions: dict[str, str] | None = None,
                      file_format: str = "parquet") -> DataFrame:
    """Registers existing files as an external table, taking their schema.

    ``partitions`` gives the type of each partition column.  The partitions
    are discovered and recorded, so a new session can query and change
    tables written by an earlier one.
    """
    partitions = partitions or {}
    schema = spark.read.format(file_format).load(path).schema
    columns = ", ".join(f"`{f.name}` {partitions.get(f.name, f.dataType.simpleString())}" for f in schema)
    by = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {file_format} {by} LOCATION '{path}'")
    if partitions:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def write_path(df: DataFrame, path: str, mode: str = "overwrite", file_format: str = "parquet") -> None:
    """Writes files with no catalog entry (``overwrite`` or ``errorifexists``)."""
    df.write.mode(mode).format(file_format).save(path)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The table's partitions as ``column=value`` strings."""
    return spark.sql(f"SHOW PARTITIONS {name}")
