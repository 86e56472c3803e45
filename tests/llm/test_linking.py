"""Tool-call linking and dated URL lists on small made-up rows."""

from __future__ import annotations

import json

from pitwall.llm.tool_calls import link_tool_calls
from pitwall.llm.url_filter import judge_captures

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after string"


RESULTS = "conv_id long, call_id string, turn long, content string"
PARAMETERS = "name string, parameter string, type string, required boolean"


def test_tool_calls(spark):
    # calls and results made up for the test
    calls = [(1, 0, "a", "find", '{"q":"x","n":1}', None), (1, 5, "a", "find", '{"q":"z"}', None), (1, 2, "b", "find", '{ "n" : 2.5, "q":"y", "z":{"b":1,"a":[1,2]}}', "a"),
             (1, 4, "c", "nope", "[1]", "b"), (1, 5, "d", "find", "{bad", "e"), (1, 6, "e", "find", None, "d"), (2, 0, None, "find", '{"q":"x"}', None),
             (2, 1, "a", "find", '{"n":3}', "elsewhere"), (None, 1, "a", "find", '{"q":"x"}', None)] + [(3, i, f"g{i}", "find", '{"q":"x"}', f"g{i - 1}") for i in range(20)]
    results = [(1, "a", 1, 'he said "hi"\n'), (1, "a", 9, "later"), (1, "b", 3, None), (None, None, 1, "x"), (None, "a", 2, "ok"), (2, "c", 2, "stray")]
    results += [(3, f"g{i}", i, "ok") for i in range(20)]
    parameters = [("find", "q", "string", True), ("find", "n", "integer", False), (None, "x", "string", True)]
    df = spark.createDataFrame([(*c, "clash", "clash") for c in calls], CALLS + ", row string, depth string")
    found = link_tool_calls(df, spark.createDataFrame(results, RESULTS), spark.createDataFrame(parameters, PARAMETERS)).collect()
    assert len(found) == len(calls) + 3
    assert sorted(((r.conv_id, r.call_id, r.turn, r.depth, r.linked, r.problems) for r in found if r.conv_id != 3), key=str) == sorted([
        (1, "a", 0, 0, True, []), (1, "a", 5, 0, False, ["no result", "repeated identifier"]), (1, "b", 2, 1, True, ["unexpected z", "wrong type n"]),
        (1, "c", 4, 2, False, ["no result", "unknown tool", "unreadable arguments"]),
        (1, "d", 5, None, False, ["cyclic reference", "no result", "unreadable arguments"]),
        (1, "e", 6, None, False, ["cyclic reference", "no result", "unreadable arguments"]),
        (2, None, 0, 0, False, ["no identifier", "no result"]), (2, "a", 1, 0, False, ["missing q", "no result"]), (None, "a", 1, 0, True, []),
        (1, "a", 9, None, False, ["no call", "repeated identifier"]), (None, None, 1, None, False, ["no call", "no identifier"]),
        (2, "c", 2, None, False, ["no call"])], key=str)
    got = {(r.conv_id, r.call_id): r for r in found if r.linked}
    assert all(got[3, f"g{i}"].depth == i and got[3, f"g{i}"].valid for i in range(20))
    assert got[1, "a"].record == json.dumps({"arguments": {"n": 1, "q": "x"}, "call_id": "a", "name": "find", "result": 'he said "hi"\n'}, separators=(",", ":"))
    assert got[1, "b"].record == '{"arguments":{"n":2.5,"q":"y","z":{"a":[1,2],"b":1}},"call_id":"b","name":"find","result":null}'


def test_very_long_and_empty_tool_tables(spark):
    parameters = spark.createDataFrame([("find", "q", "string", True)], PARAMETERS)
    calls = spark.createDataFrame([(1, 0, "a", "find", '{"q":"x"}', None)], CALLS)
    size = 20_500_000
    results = spark.createDataFrame([(1, "a", 1)], "conv_id long, call_id string, turn long").selectExpr("*", f"repeat('x', {size}) AS content")
    row = link_tool_calls(calls, results, parameters).selectExpr("valid", "length(record) AS chars", "right(record, 4) AS ending").first()
    assert row.valid and row.chars == size + len('{"arguments":{"q":"x"},"call_id":"a","name":"find","result":""}') and row.ending == 'xx"}'
    assert link_tool_calls(calls.limit(0), results.limit(0), parameters.limit(0)).collect() == []


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    captures = [(1, "http://a.b.example.com/x", "2023-03-01"), (2, "https://u@B.example.com:80?x", "2023-01-05"), (3, "bad", "2023-03-01"),
                (4, "http://b.example.com", "2023-06-01"), (5, None, None), (6, "http://example.com", "2022-12-31"), (7, "http://notexample.com", "2023-03-01"),
                (4, "http://b.example.com", "2023-06-01"), (8, "http://example.com/" + "long/" * 400_000, "2023-03-01")]
    entries = [("example.com", "block", "2023-01-01"), (".b.Example.com", "allow", "2023-02-10"), ("b.example.com", "block", "2023-06-01"),
               ("b.example.com", "block", "2023-02-10"), (None, "block", "2023-01-01"), ("example.com", "block", None)]
    captures = spark.createDataFrame([(*c, "mine", "kept") for c in captures], "page_id long, url string, fetched_at string, action string, at string")
    entries = spark.createDataFrame(entries, "domain string, action string, listed_at string")
    got = judge_captures(captures, entries)
    assert sorted((r.page_id, r.matched_domain, r.action) for r in got.collect()) == [
        (1, "b.example.com", "allow"), (2, "example.com", "block"), (3, None, None), (4, "b.example.com", "block"), (4, "b.example.com", "block"),
        (5, None, None), (6, None, None), (7, None, None), (8, "example.com", "block")]
    assert got.filter("blocked").count() == 4 and got.filter("at = 'kept'").count() == len(got.collect())
    assert judge_captures(captures.limit(0), entries).collect() == []
    assert judge_captures(captures, entries.limit(0)).filter("blocked").count() == 0
