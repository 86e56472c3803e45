"""Personal data: the plain patterns applied as they read, and disguises that must be found where they stand.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm.personal_data import KINDS, find_disguised, find_identifiers, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(number[::-1])) % 10 == 0


def by_pattern(text):
    found = []
    for place, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, m.end()))
    return sorted(found)


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "+1", "12", "255", "256", "0", ".", ".", "(", ") ", "4111 1111 1111 1111", "é", "x@y.z", "\n", "7"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert find_identifiers(text) == by_pattern(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("write to jane.roe [at] example [dot] com today", "email", "jane.roe [at] example [dot] com"),
    ("write to jane at example dot com today", "email", "jane at example dot com"),
    ("see jаne@exаmple.com now", "email", "jаne@exаmple.com"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
    ("call plus one five five five two three four five six seven, ok", "phone",
     "plus one five five five two three four five six seven"),
    ("host one nine two dot one six eight dot one dot two here", "ip", "one nine two dot one six eight dot one dot two"),
])
def test_disguises_are_found_in_place(text, kind, found):
    got = [(KINDS[k], text[a:b]) for a, k, b in find_disguised(text, find_identifiers(text))]
    assert got == [(kind, found)]


@pytest.mark.parametrize("text, plain, found", [
    ("write to jane dot doe@example.com today", ["doe@example.com"], ["jane dot doe@example.com"]),
    ("see jаne@example.com now", ["ne@example.com"], ["jаne@example.com"]),
    ("jane@example.co dot uk", ["jane@example.co"], ["jane@example.co dot uk"]),
    ("call +1 (555) 010-9999 – ask for Jane", ["+1 (555) 010-9999"], []),
])
def test_disguised_parts_around_a_plain_identifier_count(text, plain, found):
    own = find_identifiers(text)
    assert [text[a:b] for a, _, b in own] == plain
    assert [text[a:b] for a, _, b in find_disguised(text, own)] == found


def test_prose_is_left_alone():
    for text in ["They met at one. Dot said no at the time.", "Οδός и улица at home", "one two three", "the dot at the end (at) least"]:
        assert find_identifiers(text) == find_disguised(text, []) == []


def test_table(spark):
    rows = [(1, "a@b.cd and x (at) y (dot) org"), (2, None), (None, ""), (2, "1" * 100_000 + "@"), (3, "😀 10.0.0.1")]
    got = personal_data(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, plain int")).collect()
    assert [(r.doc_id, [tuple(s) for s in r.plain], [tuple(s) for s in r.disguised]) for r in got] == [
        (1, [("email", 0, 6)], [("email", 11, 29)]), (2, [], []), (None, [], []), (2, [], []), (3, [("ip", 2, 10)], [])]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
