"""Removal of lines that many documents repeat, with line counts kept in levelled sorted runs.

Documents arrive in batches.  A batch's lines are anti-joined with the lines
already known to be repeated often enough; the rest are counted and written as
a sorted run.  When a level holds ``fan_in`` runs, they merge into one run of
the next level, and lines whose merged count reaches the limit are settled.
Once all batches are in, the remaining runs merge and every document loses its
settled lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.store import stored

SPACE = b" \t\n\v\f\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit key for each line, None for lines too short to count.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased.
    """
    out = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(SPACE)
        long_enough = len(line) >= min_chars and (min_chars < 2 or len(line.decode()) >= min_chars)
        out.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return out


class LineRuns:
    """Counts of documents per line key, in levels of sorted runs."""

    def __init__(self, min_documents: int, fan_in: int = 2):
        self.min_documents, self.fan_in = min_documents, fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: DataFrame | None = None

    def add(self, keys: DataFrame) -> None:
        """Add a batch: a column ``key`` with one row for each document that holds the line."""
        counts = keys.groupBy("key").agg(F.count("*").alias("documents"))  # before the join: a common line is one row per task
        self._write(counts if self.settled is None else counts.join(self.settled, "key", "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            self._merge(self.levels[level], level + 1)
            self.levels[level] = []
            level += 1

    def frequent(self) -> DataFrame:
        """Keys held by at least ``min_documents`` documents of all batches."""
        runs = [run for level in self.levels for run in level]
        if len(runs) > 1:
            self._merge(runs, len(self.levels))
            self.levels = [[] for _ in self.levels[:-1]] + [self.levels[-1]]
        return self.settled

    def _write(self, counts: DataFrame, level: int) -> None:
        run = stored(counts.sortWithinPartitions("key"), f"line-run-{level}")
        done = run.filter(F.col("documents") >= self.min_documents).select("key")
        self.settled = done if self.settled is None else self.settled.union(done)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run.filter(F.col("documents") < self.min_documents))

    def _merge(self, runs: list[DataFrame], level: int) -> None:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        rows = rows.join(self.settled, "key", "left_anti")
        self._write(rows.groupBy("key").agg(F.sum("documents").alias("documents")), level)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 10,
                        min_chars: int = 1, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` of its rows hold.

    Texts are split at ``\\n`` and the remaining lines are joined by it again; a
    null text is one empty line.  Lines of fewer than ``min_chars`` characters
    always stay.  The columns ``n_lines`` (before) and ``n_dropped`` are added,
    replacing columns of those names.  Every row counts as a document of its own, also where
    ids repeat or are null.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn(text_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    identity = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"),
                        F.octet_length(text_column).alias("bytes"))

    def keys(batches):
        for batch in batches:
            found = [list({k for k in line_keys(t, min_chars) if k}) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["row", "keys"])

    lines = docs.select(identity.alias("row"), F.col(text_column).alias("text"))
    schema = T.StructType([lines.schema["row"], T.StructField("keys", T.ArrayType(T.BinaryType()))])
    lines = stored(lines.mapInArrow(keys, schema), "line-keys").select(
        F.pmod(F.col("row.hash"), F.lit(batches)).alias("batch"), "row", F.explode("keys").alias("key"))
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch).select("key"))
    dropped = lines.join(runs.frequent(), "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), identity.alias("identity"))  # keeps the names of docs to itself
    joined = whole.join(dropped, F.col("identity").eqNullSafe(F.col("row")), "left").select("doc", "keys")
    place = docs.columns.index(text_column)

    def cut(batches):
        for batch in batches:
            texts, before, gone = [], [], []
            columns = batch.column(0).flatten()
            for text, drop in zip(columns[place].to_pylist(), batch.column(1).to_pylist()):
                parts, drop = text.split("\n"), set(drop or ())
                kept = [p for p, k in zip(parts, line_keys(text, min_chars)) if k not in drop] if drop else parts
                texts.append("\n".join(kept))
                before.append(len(parts))
                gone.append(len(parts) - len(kept))
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(np.array(before, dtype=np.int64)), pa.array(np.array(gone, dtype=np.int64))], names=schema.names)

    schema = T.StructType(docs.schema.fields + [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(cut, schema)


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each of the ``documents`` and a digest of the text that stays."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
