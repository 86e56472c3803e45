"""Removal of benchmark passages from training texts.

Benchmark items become windows of neighbouring words.  The words of each shard
of training texts, as far as benchmarks use them, are put in an FM-index; all
windows are searched in it backwards, and the places found merge into spans.
Words that no benchmark has, and stretches shorter than the shortest window,
cannot take part in a match and are left out of the index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.fm_index import FMIndex
from pitwall.llm.store import stored
from pitwall.llm.wordhash import ALPHANUMERIC, find_words, text_blocks

#: Benchmark text that is broadcast at once; a larger benchmark is searched for in parts.
PART_BYTES = 4 << 20
SHARD_BYTES = 2 << 20


class Windows(NamedTuple):
    """Benchmark windows by length: an array of ``patterns``, of which pattern i is in the items ``owners[bounds[i]:bounds[i + 1]]``."""

    vocabulary: np.ndarray
    patterns: list[np.ndarray]
    bounds: list[np.ndarray]
    owners: list[np.ndarray]
    items: list[str]


def benchmark_windows(items: list[tuple[str, str | None]], width: int) -> Windows:
    """All runs of ``width`` words of ``(item, text)`` pairs; a shorter item that has words is one window."""
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    found = [(number[items[texts.first + i][0]], words.hashes[a:b])
             for texts in text_blocks(pa.array([t for _, t in items], pa.string()))
             for words in [find_words(texts, ALPHANUMERIC)]
             for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])) if b > a]
    vocabulary = np.unique(np.concatenate([h for _, h in found])) if found else np.zeros(0, dtype=np.uint64)
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, hashes in found:
        by_size.setdefault(min(width, len(hashes)), []).append((item, hashes))
    patterns, bounds, owners = [], [], []
    for size, own in by_size.items():
        symbols = np.searchsorted(vocabulary, np.concatenate([h for _, h in own])).astype(np.int32) + 1
        ends = np.cumsum([len(h) for _, h in own])
        inside = np.ones(len(symbols), dtype=bool)
        for back in range(1, size):
            inside[ends - back] = False  # a window does not run into the next item
        places = np.flatnonzero(inside)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, size)
        item = np.repeat([i for i, _ in own], [len(h) for _, h in own])[places]
        # equal windows next to each other, and within them equal items
        order = np.lexsort((item, *(symbols[places + i] for i in range(size))))
        places, item = places[order], item[order]
        fresh = np.concatenate(([True], (windows[places[1:]] != windows[places[:-1]]).any(axis=1)))
        kept = fresh | np.concatenate(([True], item[1:] != item[:-1]))
        patterns.append(windows[places[fresh]])
        bounds.append(np.append(np.flatnonzero(fresh[kept]), kept.sum()))
        owners.append(item[kept])
    return Windows(vocabulary, patterns, bounds, owners, names)


def find_passages(words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard are hit, and the ``(text, item)`` pairs that met."""
    count = len(words.hashes)
    hit, pairs = np.zeros(count, dtype=bool), np.zeros((0, 2), dtype=np.int64)
    if not count or not windows.patterns:
        return hit, pairs
    at = np.minimum(np.searchsorted(windows.vocabulary, words.hashes), len(windows.vocabulary) - 1)
    known = windows.vocabulary[at] == words.hashes
    text = np.searchsorted(words.bounds, np.arange(count), side="right") - 1
    shortest = min(p.shape[1] for p in windows.patterns)
    cuts = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (text[1:] != text[:-1]), [True])))
    lengths = np.diff(cuts)
    stretch = known[cuts[:-1]] & (lengths >= shortest)
    if not stretch.any():
        return hit, pairs
    first, lengths = cuts[:-1][stretch], lengths[stretch]
    ends = np.cumsum(lengths + 1)  # one separator behind each stretch
    place = np.arange(ends[-1]) + np.repeat(first - ends + lengths + 1, lengths + 1)
    symbols = np.where(np.isin(np.arange(ends[-1]), ends - 1), 0, at[np.minimum(place, count - 1)] + 1)
    index = FMIndex(symbols)
    change, met = np.zeros(count + 1, dtype=np.int64), []
    for patterns, bounds, owners in zip(windows.patterns, windows.bounds, windows.owners):
        low, high = index.search(patterns)
        which = np.flatnonzero(high > low)
        if not len(which):
            continue
        times = (high - low)[which]
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low[which], times)
        starts = place[index.locate(rows)]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + patterns.shape[1], -1)
        for pattern, own in zip(which.tolist(), np.split(text[starts], np.cumsum(times)[:-1])):
            own = np.unique(own)
            met += [np.stack((own, np.full(len(own), item)), axis=1) for item in owners[bounds[pattern]:bounds[pattern + 1]]]
    return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(met), axis=0) if met else pairs


def _without(data: bytes, spans: list[tuple[int, int]]) -> str:
    at, out = 0, []
    for start, end in spans:
        out.append(data[at:start])
        at = end
    return b"".join(out + [data[at:]]).decode()


#: What earlier parts of the benchmark found: word ranges, as numbers of their first word and of the first behind them, and items.
_FOUND = [T.StructField("_ranges", T.ArrayType(T.LongType())), T.StructField("_items", T.ArrayType(T.StringType()))]


def _search(docs: DataFrame, place: int, windows, last: bool) -> DataFrame:
    """Look for one part of the benchmark in the column at ``place``, adding to what the last two columns hold.

    The ``last`` part cuts the texts and leaves the result columns instead.
    """
    fields = docs.schema.fields[:-2]
    schema = T.StructType(fields + ([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                                     T.StructField("items", T.ArrayType(T.StringType()))] if last else _FOUND))

    def run(batches):
        for batch in batches:
            column, before, met = batch.column(place), batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            texts, n_words, n_hit, ranges, items = {}, [], [], [], []
            for block in text_blocks(column, SHARD_BYTES):
                words = find_words(block, ALPHANUMERIC)
                hit, pairs = find_passages(words, windows.value)
                own = [set(met[block.first + i].as_py() or ()) for i in range(len(words.bounds) - 1)]
                for text, item in pairs.tolist():
                    own[text].add(windows.value.items[item])
                items += map(sorted, own)
                n_words += np.diff(words.bounds).tolist()
                for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    for start, end in zip(*[iter(before[block.first + i].as_py() or ())] * 2):
                        hit[a + start:a + end] = True
                    if not hit[a:b].any():
                        n_hit.append(0)
                        ranges.append(None)
                        continue
                    n_hit.append(int(hit[a:b].sum()))
                    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
                    ranges.append(edge)
                    if last:
                        data = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
                        spans = zip((words.starts[a + edge[::2]] - block.bounds[i]).tolist(), (words.ends[a + edge[1::2] - 1] - block.bounds[i]).tolist())
                        texts[block.first + i] = _without(data, list(spans))
            columns = batch.columns[:-2]
            if last:
                if texts:
                    columns[place] = pa.array([texts.get(i, t) for i, t in enumerate(column.to_pylist())], pa.string())
                columns += [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())]
            else:
                columns.append(pa.array(ranges, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns + [pa.array(items, pa.list_(pa.string()))], names=schema.names)
    return docs.mapInArrow(run, schema)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                              item_text_column: str = "text", width: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without the passages they share with ``benchmark``.

    Words are runs of letters, digits and non-ASCII characters, compared with
    A-Z lower-cased.  Every word inside an occurrence of ``width`` neighbouring
    words of an item goes, together with what stands between such words.  Null texts have no words and stay null; repeated rows are
    treated alike.  Added, replacing
    columns of those names: ``n_words``, ``n_hit`` and ``items`` (the ids met, as
    sorted strings; a null id reads "null").

    A benchmark of more than ``part_bytes`` is dealt over parts of about that size by item.  Each part is searched for in the
    original texts, in a pass of its own, and the texts are cut when all parts have been.
    """
    docs = docs.drop("n_words", "n_hit", "items").withColumn(text_column, F.col(text_column).cast("string"))
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("null")).alias("item"),
                             F.col(item_text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item") + 16)).first()[0] or 0
    parts = size // part_bytes + 1
    place = docs.columns.index(text_column)
    state = docs.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND])
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part) if parts > 1 else items
        windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows([tuple(r) for r in own.collect()], width))
        state = _search(state, place, windows, last=part == parts - 1)
        if part < parts - 1:
            state = stored(state, "benchmark-hits")
            windows.unpersist()
    return state


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of the ``benchmark`` table, and how many of their words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = remove_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
