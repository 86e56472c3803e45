"""Line removal against counting all lines in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pitwall.llm.line_dedup import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def test_drops_equal_plain_python(spark):
    rng = random.Random(5)
    pool = [f"Line {i}" for i in range(60)] + ["", " ", "É", "é", " ", "x\r"]
    texts = ["\n".join(rng.choices(pool, [1 + 9 * (i % 7 == 0) for i in range(len(pool))], k=rng.randrange(1, 9)))
             for _ in range(150)] + [None, "", "\n", "  LINE 0 \n" * 3000, "LINE 7"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, "Line 7"), (None, "line 7\nown"), (None, None)]
    counts = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    want = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 1 and counts[key(x)] >= 10)]
        want.append((i, "\n".join(kept), 7, len(lines), len(lines) - len(kept)))
    df = spark.createDataFrame([(i, t, 7, 0) for i, t in rows], "doc_id long, text string, key int, n_lines int")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
