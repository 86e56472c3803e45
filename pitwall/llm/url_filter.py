"""Filtering of page captures by dated domain lists.

List entries say from when on a domain is blocked or allowed.  They become
validity intervals, and every capture is judged by the entries in force when it
was fetched.  The entry for the longest matching domain suffix decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.hot_keys import look_up
from pitwall.llm.store import stored

#: Tasks over which the captures under one listed domain and month are spread.
SPREAD = 32
HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#\s]+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(domain, action, valid_from, valid_to)`` from dated entries ``(domain, action, listed_at)``.

    An entry is in force until the next entry of its domain, which ends it exclusively; the
    last one has no end.  Of entries with the same domain and time, the smallest action counts (so
    ``allow`` wins over ``block``).  Entries without a domain or time are void.
    """
    domain = F.lower(F.regexp_replace("domain", r"^\.+|\.+$|\s", ""))
    dated = entries.select(domain.alias("domain"), "action", F.col("listed_at").cast("timestamp").alias("valid_from")).filter(
        "domain != '' and valid_from is not null").groupBy("domain", "valid_from").agg(F.min("action").alias("action"))
    return dated.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from")))


def judge_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``matched_domain``, ``action`` and ``blocked``, replacing columns of those names.

    A capture without a readable host or time, or that no entry in force
    covers, has no action and is not blocked.  Repeated captures stay.  Distinct hosts and
    times are judged once, so a host with very many captures costs no more than its fetch times.
    Hosts first meet the listed domains, so that endings like ``com``, which most hosts share and no list has, go at once.
    Intervals are then matched month by month, and the hosts of a month are spread over several tasks.
    """
    own = ["host", "matched_domain", "action", "blocked"]
    captures = captures.drop(*own)
    host = F.lower(F.nullif(F.regexp_extract(url_column, HOST, 1), F.lit("")))
    rows = captures.select(F.struct(*captures.columns).alias("capture"), host.alias("host"), F.col(time_column).cast("timestamp").alias("at"))
    asked = stored(rows.select("host", "at").filter("host is not null and at is not null").distinct(), "captured-hosts")
    last = asked.agg(F.max("at")).first()[0]
    month = lambda at: F.trunc(at, "month")
    intervals = stored(validity_intervals(entries).filter(F.col("valid_from") <= F.lit(last)), "list-intervals")
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    endings = stored(asked.select("host").distinct().select("host", F.explode(suffixes).alias("domain")), "host-endings")
    listed = look_up(endings, intervals.select("domain").distinct(), "domain")
    intervals = intervals.withColumn("month", F.explode(F.sequence(
        month("valid_from"), month(F.least("valid_to", F.lit(last).cast("timestamp"))), F.expr("interval 1 month")))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    found = asked.join(listed, "host").select("host", "at", "domain", month("at").alias("month"), F.pmod(F.hash("host", "at"), F.lit(SPREAD)).alias("part")).join(
        intervals, ["domain", "month", "part"]).filter("at >= valid_from and (valid_to is null or at < valid_to)")
    best = found.groupBy("host", "at").agg(F.max(F.struct(F.length("domain").alias("chars"), "domain", "action")).alias("best"))
    return rows.join(best, ["host", "at"], "left").select(
        "capture.*", "host", F.col("best.domain").alias("matched_domain"),
        F.col("best.action").alias("action"), F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"))
