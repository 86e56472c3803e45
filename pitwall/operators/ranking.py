"""Ranking operators that stay distributed.

Per-group ranks use window functions partitioned by the group.  A rank over a
whole table would pull every row into one task, so :func:`global_rank` ranks
range partitions locally and adds each partition's offset instead, and
:func:`top_k_with_ties` filters on the k-th best value, found by a distributed
top-k, instead of ranking at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_partition(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank",
                      dense: bool = False) -> DataFrame:
    """``rank`` (ties leave gaps: 1, 1, 3) or ``dense_rank`` (1, 1, 2) within each group."""
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w).cast("int"))


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole table by one numeric column, computed in parallel.

    Rows are range-partitioned on the value (equal values share a partition),
    ranked within their partition, and shifted by the number of rows in the
    partitions ahead.  The per-partition counts are one row per partition,
    so joining them back is a broadcast of a bounded table.  The ranked rows
    are checkpointed so the partition ids used for the offsets stay fixed if
    a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranged = df.repartitionByRange(n, order).withColumn("_pw_pid", F.spark_partition_id())
    local = (ranged
             .withColumn("_pw_local", F.rank().over(Window.partitionBy("_pw_pid").orderBy(order)))
             .withColumn("_pw_count", F.count(F.lit(1)).over(Window.partitionBy("_pw_pid"))))
    from pitwall.session import checkpoint_root
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    offsets = (local.select("_pw_pid", "_pw_count").distinct()
               .withColumn("_pw_offset", F.coalesce(
                   F.sum("_pw_count").over(Window.orderBy("_pw_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    ranked = local.join(F.broadcast(offsets.select("_pw_pid", "_pw_offset")), "_pw_pid")
    return (ranked.withColumn(name, (F.col("_pw_local") + F.col("_pw_offset")).cast("int"))
            .drop("_pw_pid", "_pw_local", "_pw_count", "_pw_offset"))


def kth_best(df: DataFrame, value: str, k: int, descending: bool = True) -> Column:
    """The k-th best value counting repeats, as a scalar subquery (distributed top-k)."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    top = df.select(value).filter(F.col(value).isNotNull()).orderBy(order).limit(k)
    return (top.agg(F.min(value)) if descending else top.agg(F.max(value))).scalar()


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k``; ties can give more than k rows.

    rank <= k exactly when the value is at least the k-th best value.
    """
    threshold = kth_best(df, value, k, descending)
    cond = F.col(value) >= threshold if descending else F.col(value) <= threshold
    return df.filter(cond)
