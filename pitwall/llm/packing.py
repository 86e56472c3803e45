"""Packing of tokenised documents into training sequences of fixed capacity.

Documents are cut into pieces no longer than a sequence and packed by best fit,
longest first.  Pieces of one length are interchangeable, and so are sequences
with the same gap, so the matching runs in bulk steps over the sorted lengths
and gaps: all pieces of a length go to the smallest gaps that hold them, the
k-th piece to the k-th such gap, the gaps shrink, and the next length follows.
The steps need only the number of pieces of each length, whatever the corpus size.  Each piece
then finds its sequence from its length and its rank among the pieces of that
length, which the tasks count on their own.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.store import stored
from pitwall.llm.wordhash import NOT_SPACE, find_words, text_blocks


#: ASCII letters and digits are on side 1, ASCII signs but the apostrophe on side 2.
_SIDES = np.zeros(256, dtype=np.uint8)
_SIDES[33:127] = 2
_SIDES[48:58] = _SIDES[65:91] = _SIDES[97:123] = 1
_SIDES[39] = 0


#: Byte-level vocabularies write bytes that don't print as the characters from 256 on, in order.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordTokenizer:
    """Token ids of many texts, for byte-level tokenizers that lower-case and never join letters with signs or white space.

    Each distinct run of letters or signs is tokenised once and remembered, up to ``remember`` of them.
    """

    def __init__(self, path: str, remember: int = 300_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remember = Tokenizer.from_file(path), remember
        # texts with these are tokenised whole: special tokens keep their case, and a capital sigma's small form depends on what follows
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()] + ["Σ".encode()]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids(self, word: str) -> list[int]:
        """Ids of one run; the vocabulary itself is asked for Latin letters, which need no normalising or splitting."""
        word = word.lower()
        if word.isalpha() and max(word) < "ɐ":
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            return [t.id for t in self.tokenizer.model.tokenize(word)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = [self._ids(w) for w in words]
        lengths = np.array([len(i) for i in found], dtype=np.int64)
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, np.array([i for own in found for i in own], dtype=np.uint32)))

    def encode(self, column: pa.Array):
        """The ids of each text of an Arrow string column, in order."""
        for block in text_blocks(column):
            words = find_words(block, NOT_SPACE, _SIDES)
            data = block.data.tobytes()
            if len(self.known) > self.remember:
                self.forget()
            which, hashes = pd.factorize(words.hashes)
            first = np.searchsorted(np.maximum.accumulate(which), np.arange(len(hashes)))
            new = [(h, data[words.starts[i]:words.ends[i]].decode()) for h, i in zip(hashes.tolist(), first.tolist())
                   if h not in self.known]
            if new:
                self._learn(*map(list, zip(*new)))
            known = np.array([self.known[h] for h in hashes.tolist()], dtype=np.int64)[which] if len(hashes) else which
            lengths = self.lengths[known]
            ends = np.cumsum(lengths)
            ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[known] - ends + lengths, lengths)]
            bounds = np.concatenate(([0], ends))[words.bounds]
            marked = any(s in data for s in self.special)
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = data[block.bounds[i]:block.bounds[i + 1]] if marked else b""
                if marked and any(s in text for s in self.special):
                    yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield ids[a:b]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer, loaded once."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, unless ``with_ids`` is false, ``ids`` of every document's pieces.

    A document's ids end with ``end_id``, so a null or empty text is one piece of length 1.  Only documents longer than
    ``capacity`` are cut.  ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    end = np.array([end_id], dtype=np.uint32)

    def cut(batches):
        for batch in batches:
            doc_ids, rows, held = batch.column(0).to_pylist(), [], 0

            def out():
                columns = [list(c) for c in zip(*rows)] or [[]] * (5 + with_ids)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                       names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])
            for doc_id, ids in zip(doc_ids, word_tokenizer(tokenizer_path).encode(batch.column(1))):
                ids = np.concatenate((ids, end)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())) + ((own.astype(np.int32),) if with_ids else ()))
                held += len(ids)
                if held > 2_000_000:
                    yield out()
                    rows, held = [], 0
            if rows:
                yield out()
        word_tokenizer(tokenizer_path).forget()  # the process outlives the task, and other steps need its memory
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit-decreasing packing of ``counts[n]`` pieces of every length n.

    Rows ``(length, rank, sequence, offset)``, sorted: pieces of that length from that rank on, up to the next row's, go to the
    sequences from that number on, one each, at that offset.
    """
    steps, gaps, by_gap, opened = [], [], {}, 0

    def keep(gap, first, many):
        if gap and many:
            if gap not in by_gap:
                insort(gaps, gap)
                by_gap[gap] = []
            by_gap[gap].append((first, many))

    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = by_gap[gap].pop()
                if not by_gap[gap]:
                    del by_gap[gap], gaps[at]
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            fit = gap // length  # a sequence takes equal pieces until its gap is too small
            full = min(many, left // fit)
            for i in range(fit if full else 0):
                steps.append((length, rank, first, capacity - gap + i * length))
                rank += full
            keep(gap - fit * length, first, full)
            left -= full * fit
            if full < many and left:
                last = min(fit, left)
                for i in range(last):
                    steps.append((length, rank, first + full, capacity - gap + i * length))
                    rank += 1
                left -= last
                keep(gap - last * length, first + full, 1)
                full += 1
            keep(gap, first + full, many - full)
    return np.array(steps, dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset`` added, replacing columns of those names.

    Sequences are filled from offset 0 without gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")
    placed = stored(pieces.select(F.struct(*pieces.columns).alias("piece"), F.col("length").cast("long").alias("length"),
                                  F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "placed-pieces")
    counted = placed.groupBy("length", "part").count()
    totals = counted.groupBy("length").agg(F.sum("count")).collect()  # at most one row per length
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in totals:
        counts[length] = count
    plan = placed.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))
    before = counted.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).select(
        "length", "part", F.coalesce("before", F.lit(0)).alias("before"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))).join(
        before, ["length", "part"]).select("piece", "length", F.col("rank") + F.col("before") - 1)
    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def assign(batches):
        steps = plan.value
        key = steps[:, 0] << 44 | steps[:, 1]
        order = np.argsort(key)
        steps, key = steps[order], key[order]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                batch.column(0).flatten() + [pa.array(steps[at, 2] + rank - steps[at, 1]), pa.array(steps[at, 3])], names=schema.names)
    return ranked.mapInArrow(assign, schema)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of the ``documents`` lies in sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), path, with_ids=False))
