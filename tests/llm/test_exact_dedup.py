"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re

from pitwall.llm.exact_dedup import exact_duplicates


def test_groups_equal_plain_python(spark):
    texts = ["a  b", "a\tb", "a b", "A b", "", None, " ", "\n\n", "é x", "é x", "long " * 40_000, "long\n" * 40_000]
    rows = [(i, t) for i, t in enumerate(texts * 7)] + [(2, "a b"), (None, "a b"), (None, "only here")]
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, run int").repartition(11)
    got = exact_duplicates(df, fan_in=2).collect()
    assert len(got) == len(rows)
    want = {}
    for (i, _), t in zip(rows, norm):
        want.setdefault(hashlib.sha256(t.encode()).hexdigest(), []).append(i)
    for digest, ids in want.items():
        own = [r for r in got if r.text_sha256 == digest]
        lowest = min((i for i in ids if i is not None), default=None)
        assert sorted((r.doc_id for r in own), key=str) == sorted(ids, key=str)
        assert {(r.keep_id, r.group_size) for r in own} == {(lowest, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [lowest]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
