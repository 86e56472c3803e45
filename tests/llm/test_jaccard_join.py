"""The near-duplicate join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm import jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows, percent=80):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return sorted(((d, len(s), lowest.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([4, 30, 80, 200, 420]))
        for _ in range(rng.choice([1, 2, 6, 25])):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy) + (" " + passage if base % 3 == 0 else ""))
    rows += [None, "", " \t\n", "One", "one", "ONE two", "Äpfel äpfel", passage, passage.upper(), "a b c d e " * 5000]
    rows = [(i, t) for i, t in enumerate(rows)]
    return rows + [(3, rows[40][1]), (None, rows[5][1]), (None, "of its own"), (7, rows[7][1])]


@pytest.mark.parametrize("tile", [jaccard_join.TILE_CLASSES, 3])
def test_components_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_CLASSES", tile)
    rows = made_up_rows()
    df = spark.createDataFrame([(d, t, 0, 1) for d, t in rows], "doc_id long, text string, n int, component_id int")
    got = sorted((tuple(r) for r in jaccard_join.near_duplicates(df).collect()), key=str)
    assert got == brute_force(rows)


def test_low_similarity_reaches_over_sizes(spark):
    rng = random.Random(9)
    rows = []
    for base in range(30):
        words = [f"{base}-{i}" for i in range(rng.choice([30, 84, 150]))]
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(words[:int(len(words) * rng.uniform(0.3, 0.6))])),
                 (None, " ".join(words[len(words) // 2:]))]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=40).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 40)


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
