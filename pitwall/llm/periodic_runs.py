"""Passages that repeat themselves: every periodic run of words in a text, found with a dictionary of basic factors.

A run is a longest stretch whose words recur at a fixed distance, its period, several times over.  The
dictionary names every factor (word sequence) of 1, 2, 4, 8, ... words, each from the names of its halves; equal factors have equal names.  Where
a factor occurs again within a window of twice its length, the distance to that
successor is the period of both, and the occurrences along a run form an arithmetic progression.  Consecutive places with one distance therefore
propose a run, which extends to the end of the last successor.  Each period is taken from the shortest factor that is
as long, so no run is proposed twice.  A factor that occurs once in its text is left out of all longer ones, which keeps the dictionary of
ordinary prose small.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.wordhash import text_blocks

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of several texts, by start, then period.

    ``words`` holds the word numbers of all texts in a row, of which text i has ``bounds[i]:bounds[i + 1]``.  A run is as
    long as ``min_length`` words and ``min_repeats`` (at least 3) of its smallest periods.
    """
    lengths = np.diff(bounds)
    longest, factor = int(lengths.max(initial=0)), 1
    places = np.arange(len(words))
    names = pd.factorize(np.repeat(np.arange(len(lengths)) << 32, lengths) | words)[0]
    named = np.full(len(words), -1)
    found = []
    while len(places) and factor * min_repeats < 2 * longest:
        keys = np.sort(names << 32 | places)
        names, places = keys >> 32, keys & 0xFFFFFFFF
        again = names[1:] == names[:-1]
        distance = np.diff(places)
        near = np.flatnonzero(again & (distance <= factor) & (2 * distance > factor))
        at, period = places[near], distance[near]
        order = np.argsort(at)
        at, period = at[order], period[order]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(period) != 0)))[:len(at)])
        last = np.append(first[1:], len(at))[:len(first)] - 1
        start, period = at[first], period[first]
        length = at[last] - start + factor + period
        whole = length >= np.maximum(min_length, min_repeats * period)
        found.append(np.stack((start, length, period), axis=1)[whole])
        repeated = np.zeros(len(places), dtype=bool)
        repeated[1:] = again
        repeated[:-1] |= again
        names, places = names[repeated], places[repeated]
        named[places] = names
        both = places + factor < len(words)
        names, places = names[both], places[both]
        other = named[places + factor]
        named[:] = -1
        both = other >= 0
        places, names = places[both], pd.factorize(names[both] << 32 | other[both])[0]
        factor *= 2
    runs = np.concatenate(found or [np.zeros((0, 3), dtype=np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, text_column: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with all ``runs`` of every whole text, the ``strongest`` run, and the ``collapsed`` text.

    Words are what ASCII white space separates, compared exactly and numbered from 0.  The strongest run has the most
    repeats; of equals, the one that starts first, then the one with the smaller period.  It is null if there is no run.  The
    collapsed text joins the words by one space and keeps only the first period of every run.  A null or empty text has no
    runs and collapses to an empty text.  Repeated rows are treated alike, and columns of the three names are replaced.
    """
    docs = docs.drop("runs", "strongest", "collapsed").withColumn(text_column, F.col(text_column).cast("string"))
    place = docs.columns.index(text_column)
    schema = T.StructType(docs.schema.fields + [T.StructField("runs", T.ArrayType(RUN)), T.StructField("strongest", RUN),
                                                T.StructField("collapsed", T.StringType())])

    def search(column: pa.Array):
        for block in text_blocks(column):
            data = block.data.tobytes()
            words = [data[a:b].split() for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())]
            bounds = np.cumsum([0] + [len(own) for own in words])
            numbers = pd.factorize(np.array([w for own in words for w in own] + [None], dtype=object)[:-1])[0]
            runs = find_runs(numbers, bounds, min_length, min_repeats)
            change = np.zeros(len(numbers) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            of_text = np.searchsorted(runs[:, 0], bounds)
            for i, own in enumerate(words):
                mine = runs[of_text[i]:of_text[i + 1]] - [bounds[i], 0, 0]
                if len(mine):
                    own = compress(own, kept[bounds[i]:bounds[i + 1]].tolist())
                yield mine, b" ".join(own).decode()

    def fill(batches):
        for batch in batches:
            runs, texts = zip(*search(batch.column(place))) if batch.num_rows else ((), ())
            rows = np.concatenate(runs or [np.zeros((0, 3), dtype=np.int64)])
            strongest = [min(own.tolist(), key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if len(own) else None for own in runs]
            structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=RUN.names)
            ends = pa.array(np.cumsum([0] + [len(own) for own in runs]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.ListArray.from_arrays(ends, structs),
                                 pa.array([r and dict(zip(RUN.names, r)) for r in strongest], structs.type),
                                 pa.array(texts, pa.string())], names=schema.names)
    return docs.mapInArrow(fill, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
