"""Exact deduplication of texts by merging sorted runs of digests in a tree.

Every input partition is one run of ``(digest, smallest row, count)``.  In each
round, ``fan_in`` neighbouring runs merge into one, keeping for every digest
the smallest row and the sum of the counts, until a single run (spread over all
tasks) is left.  Copies are combined before each shuffle, so a text that makes
up a large part of the corpus arrives as one row per task.  A text's length is
compared along with its SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.store import stored


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after each run of ASCII white space became
    one space; null counts as empty.  The row with the smallest id stays, a null
    id last; among rows that share that id exactly one stays.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("bytes"),
        F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")), "digests")
    runs = rows.select("run", "digest", "bytes", F.lit(1).cast("long").alias("copies"),
                       F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("first"))
    last = rows.agg(F.max("run")).first()[0] or 0
    while True:
        last //= fan_in
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).groupBy("run", "digest", "bytes").agg(
            F.sum("copies").alias("copies"), F.min("first").alias("first"))
        if not last:
            break
    return rows.join(runs.drop("run"), ["digest", "bytes"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
