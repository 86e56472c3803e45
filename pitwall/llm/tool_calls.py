"""Linking of tool calls with their results for chat training data.

Calls and results meet by conversation and call identifier, get a depth from the call each one
builds on, are checked against the tools' parameter schemas, and end as one
canonical JSON record per call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import stored

#: Names of parameter types and the start of the matching value types in a parsed document.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL|FLOAT", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT"}


def call_depths(calls: DataFrame) -> DataFrame:
    """``(row, depth)``: how many calls stand before each one in its chain of ``up`` references.

    ``up`` holds the ``row`` of another call or null.  The distance covered doubles
    in each round, so a chain of n calls takes log2(n) rounds,
    and calls that reached their chain's start sit out the rest.  Calls on or behind a cycle have a null depth.
    """
    state = stored(calls.select("row", "up", F.col("up").isNotNull().cast("long").alias("depth")), "call-depths")
    count, covered = state.count(), 1
    while covered <= count and state.filter("up is not null").limit(1).count():
        above = state.select(F.col("row").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = state.filter("up is not null").join(above, "up").select(
            "row", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = stored(state.filter("up is null").unionByName(moved), "call-depths")
        covered *= 2
    return state.select("row", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _earliest(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, stored, with a number ``row`` and whether each is the ``earliest`` with its conversation and identifier."""
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), name)
    first = rows.filter("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "row")).alias("first"))
    return rows.join(first.select("first.row", F.lit(True).alias("earliest")), "row", "left").withColumn(
        "earliest", F.coalesce("earliest", F.lit(False)))


def _json_text(column: str) -> Column:
    """A text as a JSON string, ``null`` for null."""
    document = F.to_json(F.struct(F.col(column).alias("v")))  # {"v":"..."}
    return F.when(F.col(column).isNull(), F.lit("null")).otherwise(F.substring(document, F.lit(6), F.length(document) - 6))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, and per result without a call: ``conv_id, call_id, depth, turn, linked, valid, problems, record``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text) and
    ``after`` (the call of the same conversation whose result it uses, or null), ``results`` has
    ``conv_id, call_id, turn, content``, and ``parameters`` has ``name, parameter, type,
    required``; other columns are ignored.  Identifiers count within their conversation, and rows without a conversation form one.
    Of several calls or results with one identifier the earliest are linked.  The others stay as rows of their own, and so do
    rows without an identifier.

    Ordering a conversation by ``depth, turn, call_id`` puts every call behind
    what it builds on; unknown references count as none.  ``problems`` lists, sorted, a missing or repeated identifier, a missing result or
    call, an unknown tool, unreadable arguments (JSON with a text of more than 20 million characters included), a cyclic reference, and
    missing, unexpected or wrongly typed parameters.  ``record`` is JSON with sorted keys and no spaces.
    """
    calls = stored(_earliest(calls.select("conv_id", "turn", "call_id", "name", "arguments", "after"), "tool-calls"), "tool-calls")
    results = _earliest(results.select("conv_id", "turn", "call_id", "content"), "tool-results")
    same = lambda a, b: F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col(a) == F.col(b))

    known = calls.filter("earliest").select("conv_id", "call_id", F.col("row").alias("up"))
    chain = calls.select("conv_id", "row", "after").alias("a").join(known.alias("b"), same("a.after", "b.call_id"), "left").select("row", "up")
    schemas = parameters.filter("name is not null and parameter is not null").groupBy("name").agg(
        F.collect_set(F.struct("parameter", "type", "required")).alias("schema"))
    linked = calls.filter("earliest").alias("a").join(results.filter("earliest").alias("b"), same("a.call_id", "b.call_id"), "full").select(
        F.coalesce("a.conv_id", "b.conv_id").alias("conv_id"), F.coalesce("a.call_id", "b.call_id").alias("call_id"),
        F.coalesce("a.turn", F.when(F.col("a.row").isNull(), F.col("b.turn"))).alias("turn"), "a.row", "a.name", "a.arguments", "b.content",
        F.col("a.row").isNotNull().alias("is_call"), F.col("b.row").isNotNull().alias("is_result"), F.lit(True).alias("earliest"))
    apart = lambda rows, call: rows.filter("not earliest").withColumns({"is_call": F.lit(call), "is_result": F.lit(not call)})
    rows = linked.unionByName(apart(calls.drop("after"), True), allowMissingColumns=True).unionByName(
        apart(results.drop("row"), False), allowMissingColumns=True)
    rows = rows.join(call_depths(chain), "row", "left").join(schemas, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    rows = rows.withColumn("given", F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.col("parsed").cast(
        "map<string,variant>"))).withColumn("kinds", F.transform_values("given", lambda _, v: F.schema_of_variant(v)))

    kind = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wrong = F.when(F.col("given").isNotNull(), F.transform("schema", lambda p: F.when(
        ~F.map_contains_key("kinds", p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))).when(
        ~F.coalesce(F.regexp_like(F.element_at("kinds", p["parameter"]), F.concat(F.lit("^("), F.element_at(kind, p["type"]), F.lit(")"))),
                    F.lit(False)), F.concat(F.lit("wrong type "), p["parameter"]))))
    extra = F.transform(F.array_except(F.map_keys("kinds"), F.transform("schema", lambda p: p["parameter"])),
                        lambda k: F.concat(F.lit("unexpected "), k))
    call = F.col("is_call")
    general = F.array(F.when(F.col("call_id").isNull(), F.lit("no identifier")).when(~F.col("earliest"), F.lit("repeated identifier")),
                      F.when(call & ~F.col("is_result"), F.lit("no result")), F.when(~call, F.lit("no call")),
                      F.when(call & F.col("schema").isNull(), F.lit("unknown tool")),
                      F.when(call & F.col("given").isNull(), F.lit("unreadable arguments")),
                      F.when(call & F.col("depth").isNull(), F.lit("cyclic reference")))
    nothing = F.array().cast("array<string>")
    rows = rows.withColumn("problems", F.array_sort(F.array_compact(F.concat(
        general, F.coalesce(wrong, nothing), F.coalesce(extra, nothing)))))
    record = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), _json_text("arguments")), F.lit(',"call_id":'), _json_text("call_id"),
                      F.lit(',"name":'), _json_text("name"), F.lit(',"result":'), _json_text("content"), F.lit("}"))
    return rows.select("conv_id", "call_id", "depth", "turn", (call & F.col("is_result")).alias("linked"), (F.size("problems") == 0).alias("valid"),
                       "problems", record.alias("record"))
