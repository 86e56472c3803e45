"""The tree of all conversation prefixes, to see what a model would read again and again.

Every turn gets an identifier, a digest of its role and text, and every conversation a row with the identifiers of its first turns
in columns of their own.  One ROLLUP over these columns then aggregates the
prefixes of every length together.  Longer conversations continue in further
rows, one for each block of columns, grouped also by a digest of everything before
the block.

A node belongs to the smallest conversation that passes through it, so each
conversation owns the end of its path, from some depth on.  What is summed over a subtree can
therefore be summed by owner first, and a second ROLLUP adds the owners up: no
pass climbs the tree level by level, however long a conversation is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.hot_keys import look_up
from pitwall.llm.store import stored

#: Turns per block, and the names of their columns.
WIDTH = 4
TURNS = [f"t{i}" for i in range(WIDTH)]

_BLOCK = "conv_id long, block int, before binary, size int, " + ", ".join(f"{t} struct<digest: binary, bytes: long>" for t in TURNS)
_STRUCT = pa.struct([("digest", pa.binary()), ("bytes", pa.int64())])


def _short_digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _prefix(level: Column) -> Column:
    """The digest of everything up to the ``level``-th turn of a block."""
    turns = [F.when(level > i, F.col(t)["digest"]).otherwise(F.lit(b"")) for i, t in enumerate(TURNS)]
    return F.when(level == 0, F.col("before")).otherwise(_short_digest(F.concat("before", *turns)))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Rows of up to ``WIDTH`` turns of each conversation, in order.

    ``before`` is the digest of all turns before the block, and ``size`` the number of turns in it, or one more than ``WIDTH`` if
    the conversation goes on.  One task reads a conversation's turns, as digests, one after the other.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", _short_digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))

    def fill(batches):
        conv, own, rows = None, [], []

        def close(goes_on: bool) -> None:
            rows.append((conv, block, before, WIDTH + 1 if goes_on else len(own), *own, *[None] * (WIDTH - len(own))))

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * (4 + WIDTH)
            rows.clear()
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32()] + [_STRUCT] * WIDTH
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "block", "before", "size"] + TURNS)

        for batch in batches:
            for conv_id, digest, size in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != conv:
                    if own:
                        close(False)
                    conv, block, before, own = conv_id, 0, b"", []
                elif len(own) == WIDTH:
                    close(True)
                    before = hashlib.sha256(before + b"".join(t["digest"] for t in own)).digest()[:16]
                    block, own = block + 1, []
                own.append({"digest": digest, "bytes": size})
            yield out()
        if own:
            close(False)
            yield out()
    return turn.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest").mapInArrow(fill, _BLOCK)


def _rollup(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix in ``blocks``, with its ``level`` in the block and its ``depth`` in the conversation."""
    columns = ", ".join(TURNS)
    nodes = blocks.sparkSession.sql(f"""
        SELECT block, before, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, {measures}
        FROM {{blocks}} GROUP BY block, before, ROLLUP ({columns})""", blocks=blocks)
    # shorter conversations have no turn in the last columns, and a block's start is the end of the block before
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get(F.array(*TURNS), F.col("level") - 1).isNotNull())
    return nodes.filter(real).withColumn("depth", F.col("block").cast("long") * WIDTH + F.col("level"))


def id_list_digests(members: DataFrame, id_count: int = 1 << 16) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    Ids are sorted and written out in ranges of all rows, so a node with very many of them takes many tasks.  Only the
    checksum itself is taken in one, from pieces of text.
    """
    def write(batches):
        node, ids = None, []
        for batch in batches:
            pieces = []
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if own != node or len(ids) == id_count:
                    pieces.append((node, ids))
                    node, ids = own, []
                ids.append(conv_id)
            yield piece_batch(pieces)
        yield piece_batch([(node, ids)])

    def piece_batch(pieces):
        nodes, ids = zip(*[p for p in pieces if p[1]] or [((), ())]) if any(p[1] for p in pieces) else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array([i[0] for i in ids], pa.int64()),
                                           pa.array([",".join(map(str, i)) for i in ids], pa.string())], names=["node", "first", "ids"])

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            done = []
            for own, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own != node:
                    done.append((node, sha))
                    node, sha = own, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield digest_batch(done)
        yield digest_batch([(node, sha)])

    def digest_batch(done):
        done = [d for d in done if d[1]]
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([s.hexdigest() for _, s in done], pa.string())],
                                          names=["node", "ends_sha256"])

    pieces = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        write, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow their ``turn`` number, null first; equal numbers
    follow a digest of role and text.  A null role or text is empty, repeated rows are turns of their own, and rows without a ``conv_id``
    are left out.  ``conversations`` may name further ``conv_id`` values, which have no turns.

    A node is named by ``conv_id``, the smallest of its ``n_convs`` conversations, and its ``depth``.  ``parent_conv_id``
    is the ``conv_id`` of the node one turn shorter.  ``n_children`` counts nodes one turn longer, ``n_leaves`` nodes below it (or
    itself) that no conversation continues.  ``saved_tokens`` is what a cache of prefixes would save from here on, in UTF-8
    bytes: for the node and all below it, the last text for every conversation but the first.  ``ends_sha256`` is
    the digest of the conversations that end here.  No conversation at all gives no rows.
    """
    blocks = turn_blocks(turns)
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(
            turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.withColumns({"block": F.lit(0), "before": F.lit(b""), "size": F.lit(0)}), allowMissingColumns=True)
    blocks = stored(blocks, "turn-blocks")

    level = F.col("level")
    last = F.coalesce(F.get(F.array(*TURNS), level - 1)["bytes"], F.lit(0))
    nodes = _rollup(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(size) AS size").select(
        "conv_id", "depth", "n_convs", _prefix(level).alias("node"), F.when(level > 0, _prefix(level - 1)).alias("parent"),
        (F.col("size") == level).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * last).alias("saved"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    nodes = stored(nodes.withColumns({
        "saved_above": F.coalesce(F.sum("saved").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "first": F.lag("depth").over(path).isNull(), "goes_on": F.lead("depth").over(path).isNotNull().cast("long")}), "prefixes")

    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max("leaf").alias("leaf"), F.min("depth").alias("first"))
    branches = ", ".join(f"count_if(first = block * {WIDTH} + {i + 1})" for i in range(WIDTH + 1))
    below = _rollup(blocks.join(owners, "conv_id"),
                    f"min(conv_id) AS conv_id, sum(saved) AS saved_below, sum(leaf) AS n_leaves, array({branches}) AS branches").select(
        "conv_id", "depth", "saved_below", "n_leaves", F.get("branches", level).alias("branches"))

    ends = id_list_digests(blocks.filter(F.col("size") <= WIDTH).select(_prefix(F.col("size")).alias("node"), "conv_id"))
    parents = look_up(nodes.filter("first and depth > 0").select("conv_id", "depth", "parent"),
                      nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("parent")
    return nodes.join(below, ["conv_id", "depth"]).join(parents, ["conv_id", "depth"], "left").join(ends, "node", "left").select(
        "conv_id", "depth", F.when(F.col("first"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + F.col("goes_on")).alias("n_children"), "n_leaves", (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
