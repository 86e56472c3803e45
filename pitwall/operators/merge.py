"""Row-level change operators on DataFrames: upserts, updates, deletes, dedupes.

They follow SQL ``MERGE`` semantics without needing a transactional table
format: a NULL key never matches, several source rows for one key are an
error, unmatched source rows are inserted.  Each operator maps the current
rows of a target to its next rows; ``pitwall.operators.tables`` writes them
back, rewriting only the partitions that changed.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T = "_pw_in_target"
_S = "_pw_in_source"


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]   # plain equality: NULL keys never match
        cond = c if cond is None else cond & c
    return cond


def _known_key(keys: Sequence[str]) -> Column:
    return functools.reduce(operator.and_, [F.col(k).isNotNull() for k in keys])


def _repeated_key(keys: Sequence[str], what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"several {what} rows for one key ("),
                                  F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]), F.lit(")")))


def fail_on_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Passes ``df`` through, failing the job if two rows share a non-NULL key.

    The check runs inside the job that consumes the rows (``raise_error``), so
    it costs no extra pass; its shuffle on the key is the one a later join on
    that key reuses.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    checked = df.withColumn("_pw_key_rows", n)
    return (checked
            .withColumn("_pw_key_rows", F.when(_known_key(keys) & (F.col("_pw_key_rows") > 1), _repeated_key(keys, what))
                        .otherwise(F.col("_pw_key_rows")))
            .filter(F.col("_pw_key_rows").isNotNull())
            .drop("_pw_key_rows"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drops exact repeated lines (map-side combined before the shuffle)."""
    return df.dropDuplicates()


def distinct_lines(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Drops exact repeated lines; two different rows for one non-NULL key fail the job.

    Gives what :func:`distinct_rows` and :func:`fail_on_duplicate_keys` give one after the other, without a hash table of all rows:
    a single sort by key puts equal lines next to each other, and serves later steps on that key.
    """
    others = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*others or keys)
    before = {f"_pw_before_{c}": F.lag(c).over(w) for c in others}
    repeated = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_pw_before_{c}")) for c in others], F.lit(True))
    stays = (F.when(F.col("_pw_first"), True).when(repeated, False)
             .when(_known_key(keys), _repeated_key(keys, what).cast("boolean")).otherwise(True))
    return df.withColumns({"_pw_first": F.lag(F.lit(True)).over(w).isNull(), **before}).filter(stays).select(df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keeps one row per key: the first by ``order`` (e.g. the lowest id).

    Rows whose key is NULL are grouped together, as SQL grouping does.
    """
    ordering = [F.col(o).asc() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_pw_rn", F.row_number().over(w)).filter(F.col("_pw_rn") == 1).drop("_pw_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str = "file_date",
                   tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The state a table reaches by applying versions in order with update-all upserts.

    Per key the row of the highest version wins.  This is one shuffle on the
    key instead of one merge per version, and gives the same rows as a
    sequential replay when each version holds at most one row per key.
    """
    ordering = [F.col(version_col).desc()] + [F.col(t).asc() if isinstance(t, str) else t for t in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_pw_rn", F.row_number().over(w)).filter(F.col("_pw_rn") == 1).drop("_pw_rn")


def last_per_key(df: DataFrame, keys: Sequence[str], version_col: str = "file_date") -> DataFrame:
    """The rows of :func:`latest_per_key` for rows that lie sorted by key and version, which are not sorted again."""
    later = F.lead(F.lit(True)).over(Window.partitionBy(*keys).orderBy(version_col))
    return df.withColumn("_pw_later", later).filter(F.col("_pw_later").isNull()).drop("_pw_later")


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows take every source column, unmatched source rows are inserted,
    other target rows stay.

    Written as ``target ANTI JOIN source-keys UNION source``: the target never
    has to be shuffled when the source keys are small enough to broadcast, and
    a NULL key never matches, so such target rows stay and such source rows
    are inserted.  Several source rows for one key fail the job.
    """
    source_keys = source.select(*keys)
    kept = target.join(source_keys, _key_condition(target, source_keys, keys), "left_anti")
    return kept.unionByName(fail_on_duplicate_keys(source, keys).select(*target.columns))


def upsert_all_dealt(target: DataFrame, source: DataFrame, keys: Sequence[str], deal: Callable[[DataFrame], DataFrame],
                     dealt_by: Sequence[str]) -> DataFrame:
    """The rows of :func:`upsert_all` with a single shuffle, whatever the size of the source.

    ``deal`` shuffles the rows of both as they are to be written; rows of one key must agree in the columns
    ``dealt_by``, by which it does so.  Each key is then settled where its rows are.
    """
    rows = deal(target.withColumn(_S, F.lit(False)).unionByName(source.select(*target.columns).withColumn(_S, F.lit(True))))
    sent = F.count_if(_S).over(Window.partitionBy(*dealt_by, *keys))
    stays = (F.when(~_known_key(keys), True).when(F.col(_S) & (F.col("_pw_sent") > 1), _repeated_key(keys, "source").cast("boolean"))
             .otherwise(F.col(_S) | (F.col("_pw_sent") == 0)))
    return rows.withColumn("_pw_sent", sent).filter(stays).select(*target.columns)


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   update: Mapping[str, Column], insert: Mapping[str, Column], inserted: str | None = None) -> DataFrame:
    """Merge that updates only listed columns and inserts listed columns.

    ``update`` maps target columns to expressions over the source (``s.``) and
    target (``t.``) rows; unlisted columns of a matched row keep their value.
    ``insert`` maps target columns to expressions over the source row;
    unlisted columns of an inserted row are NULL.  Presence flags, not
    ``coalesce``, decide what matched, so a NULL source value does overwrite.
    ``inserted`` names a column to add that tells the inserted rows.
    """
    t = target.withColumn(_T, F.lit(True)).alias("t")
    s = source.withColumn(_S, F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    matched = F.col(f"t.{_T}").isNotNull() & F.col(f"s.{_S}").isNotNull()
    source_only = F.col(f"t.{_T}").isNull()
    out = []
    for name in target.columns:
        keep = F.col(f"t.{name}")
        upd = update.get(name, keep)
        ins = insert.get(name, F.lit(None))
        out.append(F.when(matched, upd).when(source_only, ins).otherwise(keep)
                   .cast(target.schema[name].dataType).alias(name))
    return joined.select(*out, *([source_only.alias(inserted)] if inserted else []))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assigns expressions where ``condition`` is true; NULL counts as false."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Removes rows where ``condition`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))
