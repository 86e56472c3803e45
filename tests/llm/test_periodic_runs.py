"""Periodic runs against a search over all periods in plain Python."""

from __future__ import annotations

import hashlib
import random

from pitwall.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words, min_length=6, min_repeats=4):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_length, min_repeats * q):
                found.setdefault((i, j - i + q), q)  # a smaller period of the same stretch came first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    pick = random.Random(12)
    made = [None, "", " \n", "a", "A a " * 3, "x " * 5, "x " * 6, "x\t x " * 4, "no no no no no no yes", "ab " * 40_000]
    for _ in range(400):
        words = []
        while len(words) < pick.choice([5, 30, 120]):
            part = pick.choices("abc" if pick.random() < .5 else "abcdefghijklm", k=pick.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17]))
            words += (part * 7)[:pick.randint(1, 7 * len(part))]
        made.append(pick.choice([" ", "\n", "  "]).join(words))
    return made + made[-3:]


def test_runs_equal_plain_search(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(df).collect()}
    assert len(got) == len(rows)
    several = 0
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        several += len(want) > 1
        assert [tuple(r) for r in got[i].runs] == want, text
        assert got[i].collapsed == collapse(words, want) and got[i].period == 1
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (got[i].strongest and tuple(got[i].strongest)) == best
    assert several > 20


def test_report(spark):
    df = spark.createDataFrame([(1, "so so so so so so x y x y x y x y x"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in run_report(df).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, 0, 6, 1, 6000, sha("0,6,1\n6,9,2\n"), sha("so x y")), None: (0, None, None, None, None, sha(""), sha(""))}


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
