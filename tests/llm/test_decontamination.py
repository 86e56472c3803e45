"""The FM-index against scanning, and passage removal against comparing all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitwall.llm.decontamination import remove_benchmark_passages
from pitwall.llm.fm_index import FMIndex


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    symbols = np.append(rng.integers(0, 4, 3000), 0)
    symbols[500:900] = symbols[100:500]
    index = FMIndex(symbols)
    for size in (1, 3, 6):
        patterns = rng.integers(1, 5, (40, size))
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            places = [i for i in range(len(symbols) - size + 1) if (symbols[i:i + size] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high))) == places


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, width):
    own, hit, met = words(text), set(), set()
    for item, body in items:
        body = words(body)
        size = min(width, len(body))
        for i in range(len(body) - size + 1) if size else ():
            for j in range(len(own) - size + 1):
                if own[j:j + size] == body[i:i + size]:
                    hit |= set(range(j, j + size))
                    met.add(str(item))
    return len(own), len(hit), sorted(met)


def test_hits_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "a", "né", "x1", "blue", "Sea"]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.randrange(5, 16))) for i in range(8)] + [(8, None), (9, "--"), (10, "Blue sea, OF of the")]
    texts = [say(rng.randrange(0, 40)) for _ in range(60)] + [items[0][1].upper() + "!", f"start, {items[1][1]}. The end",
                                                              None, "", "...", "zz " * 50_000 + items[2][1]]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    got = remove_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"), width=6).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [brute_force(t, items, 6) for t in texts]
    assert got[61].text.startswith("start, ") and got[61].text.endswith(". The end")
    assert got[62].text is None
    in_parts = remove_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"), width=6, part_bytes=150).collect()
    assert sorted(in_parts, key=lambda r: r.doc_id) == got


@pytest.mark.parametrize("items", [[], [(1, "some words here")]])
def test_empty_tables(spark, items):
    docs = spark.createDataFrame([(1, "some words here")][:1 - len(items)], "doc_id long, text string")
    got = remove_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.n_words, r.n_hit) for r in got] == [(3, 0)] * (1 - len(items))
