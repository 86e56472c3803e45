"""Versioned tables on plain Parquet: row-level changes with queryable history.

A versioned table is three Parquet tables under one folder:

* ``changes`` holds one row per changed row per version: the row's columns,
  ``_version`` and ``_op`` (``upsert`` or ``delete``), partitioned by version,
  so a commit appends one folder and never rewrites earlier ones;
* ``commits`` holds one row per version: time, operation and row count;
* ``meta`` says where the changes are; the row with the highest number counts, and rows are only added.

The table at version *n* is, per key, the latest change at or before *n*,
without deletes: one shuffle on the key.  Changes are written before their
commit row and reads ignore uncommitted versions, so a failed write leaves
the table as it was.  A single writer per table is assumed.

Rows without a key (in tables that have none, or with a NULL in it) match nothing.  They get a surrogate ``_row_id``, so that
every copy is versioned separately.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import operator
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators import merge as M

ROW_ID = "_row_id"
VERSION = "_version"
OP = "_op"
NEW = "_new"
META = "number bigint, changes_path string, readable_from bigint, schema_json string, keys string"


class VersionError(ValueError):
    """A version or time that was never committed, or whose data was expired."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys or ())
        self.identity = (*self.keys, ROW_ID)

    # ------------------------------------------------------------ storage

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def meta_path(self) -> str:
        return f"{self.root}/meta"

    def _all_meta(self) -> DataFrame:
        return self.spark.read.schema(META).parquet(self.meta_path)

    def _meta(self):
        """Read each time: another process may have expired versions since."""
        return self._all_meta().orderBy(F.desc("number")).first()

    def _write_meta(self, number: int, changes_path: str, readable_from: int, schema_json: str) -> None:
        self.spark.createDataFrame([(number, changes_path, readable_from, schema_json, ",".join(self.keys))], META).coalesce(1).write.mode(
            "append").parquet(self.meta_path)

    def _columns(self, meta) -> list[T.StructField]:
        return T.StructType.fromJson(json.loads(meta.schema_json)).fields

    def _changes(self, up_to: int, meta=None) -> DataFrame:
        meta = meta or self._meta()
        schema = T.StructType([*self._columns(meta), T.StructField(ROW_ID, T.StringType()), T.StructField(OP, T.StringType()),
                               T.StructField(VERSION, T.LongType())])
        return self.spark.read.schema(schema).parquet(meta.changes_path).filter(F.col(VERSION) <= F.lit(up_to))

    def _live_rows(self, version: int, meta=None) -> DataFrame:
        """Rows live at ``version``, surrogate ids included."""
        latest = M.latest_per_key(self._changes(version, meta), self.identity, VERSION)
        return latest.filter(F.col(OP) == "upsert").drop(VERSION, OP)

    def commits(self) -> DataFrame:
        return self.spark.read.parquet(self.commits_path)

    def _last_commit(self):
        return self.commits().orderBy(F.desc("version")).first()

    def _commit(self, operation: str, changes: DataFrame, first: bool = False) -> int:
        """Writes the changes, then their commit row; the new row count follows from what the write itself observed."""
        last = None if first else self._last_commit()
        version = 0 if first else last.version + 1
        seen = Observation()
        grown = F.sum(F.when(F.col(OP) == "delete", -1).when(F.col(NEW), 1).otherwise(0))
        # Replacing just this version's folder makes a retried commit idempotent.
        (changes.observe(seen, F.coalesce(grown, F.lit(0)).alias("grown")).drop(NEW)
         .withColumn(VERSION, F.lit(version).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION).parquet(self._meta().changes_path))
        now = dt.datetime.fromtimestamp(max(time.time(), 0.0 if first else last.committed_at.timestamp() + 0.001), dt.timezone.utc)
        count = seen.get["grown"] + (0 if first else last.row_count)
        self.spark.createDataFrame(
            [(version, now, operation, count)],
            "version bigint, committed_at timestamp, operation string, row_count bigint").coalesce(1).write.mode("append").parquet(self.commits_path)
        return version

    def _identified(self, rows: DataFrame) -> DataFrame:
        """Gives rows without a whole key a surrogate id."""
        keyed = functools.reduce(operator.and_, [F.col(k).isNotNull() for k in self.keys], F.lit(bool(self.keys)))
        return rows.withColumn(ROW_ID, F.when(~keyed, F.expr("uuid()")))

    # ------------------------------------------------------------ creation

    def create(self, schema: T.StructType | str) -> "VersionedTable":
        """Version 0: an empty table with this schema."""
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        return self._first("CREATE TABLE", self.spark.createDataFrame([], schema))

    def _first(self, operation: str, rows: DataFrame) -> "VersionedTable":
        self._write_meta(0, f"{self.root}/changes-{uuid.uuid4().hex[:8]}", 0, rows.schema.json())
        self._commit(operation, self._identified(rows).withColumns({OP: F.lit("upsert"), NEW: F.lit(True)}), first=True)
        return self

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "VersionedTable":
        """Opens an existing versioned table (for example from another session)."""
        keys = cls(spark, root)._meta()["keys"]
        return cls(spark, root, keys.split(",") if keys else None)

    @classmethod
    def adopt(cls, spark: SparkSession, df: DataFrame, root: str,
              keys: Sequence[str] | None = None) -> "VersionedTable":
        """Turns existing rows (a Parquet table or folder) into version 0 of a new versioned table.

        The rows are copied; the source is left in place.
        """
        return cls(spark, root, keys)._first("CONVERT", M.fail_on_duplicate_keys(df, keys) if keys else df)

    # ------------------------------------------------------------ reads

    def version(self) -> int:
        return self._last_commit().version

    def read(self) -> DataFrame:
        """The current rows."""
        return self.read_version(self.version())

    def read_version(self, version: int) -> DataFrame:
        """The rows as they stood after commit ``version``."""
        meta, current = self._meta(), self.version()
        if version < 0 or version > current:
            raise VersionError(f"version {version} was never committed (latest is {current})")
        if version < meta.readable_from:
            raise VersionError(f"version {version} was expired and can no longer be read")
        return self._live_rows(version, meta).select(*[f.name for f in self._columns(meta)])

    def version_at(self, when: dt.datetime) -> int:
        """The last version committed at or before ``when``."""
        row = self.commits().filter(F.col("committed_at") <= F.lit(when)).agg(F.max("version")).first()
        if row[0] is None:
            raise VersionError(f"no version was committed at or before {when}")
        return int(row[0])

    def read_timestamp(self, when: dt.datetime) -> DataFrame:
        return self.read_version(self.version_at(when))

    def history(self) -> DataFrame:
        """Every version with its commit time, operation and row count."""
        return self.commits().select("version", "committed_at", "operation", "row_count").orderBy("version")

    def readable_versions(self) -> DataFrame:
        """Every version, whether it can still be read, and the rows it then returns."""
        readable = F.col("version") >= self._meta().readable_from
        return self.commits().select("version", readable.alias("readable"), F.when(readable, F.col("row_count")).alias("row_count"))

    # ------------------------------------------------------------ changes

    def merge(self, source: DataFrame, update: Mapping[str, Column], insert: Mapping[str, Column]) -> int:
        """Merge on the key updating listed columns of matched rows and inserting the rest.

        Expressions refer to the source as ``s.`` and the current row as ``t.``.  Source rows with a NULL in the key match
        nothing and are inserted; several source rows for one key fail the merge and leave the table as it was.
        """
        source = M.fail_on_duplicate_keys(source, self.keys)
        matched = self.read().join(source.select(*self.keys), list(self.keys), "left_semi")
        changed = M.upsert_columns(matched, source, self.keys, update, insert, inserted=NEW)
        return self._commit("MERGE", self._identified(changed).withColumn(OP, F.lit("upsert")))

    def insert_missing_from(self, version: int) -> int:
        """Insert-only merge from an older version: rows missing now come back as they were."""
        self.read_version(version)
        old, current = self._live_rows(version).alias("old"), self._live_rows(self.version()).alias("current")
        same = functools.reduce(operator.and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"current.{c}")) for c in self.identity])
        return self._commit("MERGE", old.join(current, same, "left_anti").withColumns({OP: F.lit("upsert"), NEW: F.lit(True)}))

    def delete(self, condition: Column) -> int:
        """Deletes the rows where ``condition`` is true (NULL counts as false)."""
        gone = self._live_rows(self.version()).filter(F.coalesce(condition, F.lit(False)))
        return self._commit("DELETE", gone.withColumns({OP: F.lit("delete"), NEW: F.lit(False)}))

    def append(self, df: DataFrame) -> int:
        """Appends rows by column position, keeping duplicates; a table with a key takes new keys only through :meth:`merge`."""
        if self.keys:
            raise ValueError("rows are merged, not appended, into a table with a key")
        rows = df.toDF(*[f.name for f in self._columns(self._meta())])
        return self._commit("WRITE", self._identified(rows).withColumns({OP: F.lit("upsert"), NEW: F.lit(True)}))

    # ------------------------------------------------------------ expiry

    def expire_before(self, when: dt.datetime) -> None:
        """Discards the versions committed before ``when``, except the current one, and frees what only they used.

        The state at the oldest version kept and every later change go to a new folder, to which the table then
        points.  Only after that is the earlier folder emptied, so the table can be read
        at any moment.  After a stop, expiring again completes the work, and another time it changes nothing.  No version is added.
        """
        meta, current = self._meta(), self.version()
        kept = self.commits().filter(F.col("committed_at") >= F.lit(when)).agg(F.min("version")).first()[0]
        horizon = current if kept is None else kept
        if horizon > meta.readable_from:
            base = self._live_rows(horizon, meta).withColumns({OP: F.lit("upsert"), VERSION: F.lit(horizon).cast("bigint")})
            later = self._changes(current, meta).filter(F.col(VERSION) > F.lit(horizon))
            path = f"{self.root}/changes-{uuid.uuid4().hex[:8]}"
            base.unionByName(later).write.partitionBy(VERSION).parquet(path)
            self._write_meta(meta.number + 1, path, horizon, meta.schema_json)
            meta = self._meta()
        nothing = self._changes(current, meta).drop(VERSION).limit(0)
        for row in self._all_meta().filter(F.col("number") < meta.number).select("changes_path").collect():  # one row per expiry
            if not self.spark.read.schema(nothing.schema).parquet(row.changes_path).isEmpty():
                nothing.write.mode("overwrite").parquet(row.changes_path)

    def expire(self, retention_hours: float = 168.0, now: dt.datetime | None = None) -> DataFrame:
        """Discards versions committed more than ``retention_hours`` ago that are not current; returns the current rows, which stay."""
        now = now or dt.datetime.now(dt.timezone.utc)
        self.expire_before(now - dt.timedelta(hours=retention_hours))
        return self.read()
