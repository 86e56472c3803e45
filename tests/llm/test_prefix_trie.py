"""The tree of conversation prefixes against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

from pitwall.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows of all prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members, ends = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n, m in members.items())


def test_nodes_equal_plain_tree(spark):
    # turns made up for the test
    pick, conversations = random.Random(13), {}
    for conv_id in range(300):
        length = pick.choice([0, 1, 2, 3, 4, 5, 8, 9, 12, 13])
        turns = [(pick.choice(["user", ""]), pick.choice(["a", "é" * 3])) for _ in range(length)]
        if conv_id and pick.random() < .5:
            turns = (conversations[pick.randrange(conv_id)][:pick.randint(0, 9)] + turns)[:14]
        conversations[conv_id] = turns
    conversations[-5] = [("user", "a")] * 90
    conversations[301] = conversations[302] = [("user", "a")] * 70
    rows = [(c, i if i else None, r or None, t, "clash", "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows + [(None, 1, "user", "a", "", "")], "conv_id long, turn int, role string, text string, node string, before string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]] * 2, "conv_id long")
    got = prefix_trie(df.repartition(5), ids)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(conversations), key=str)
    spoken = {c: turns for c, turns in conversations.items() if turns}
    assert sorted(map(tuple, prefix_trie(df).collect()), key=str) == sorted(plain_trie(spoken), key=str)


def test_tied_and_long_turns(spark):
    # turns made up for the test
    rows = [(1, 0, "user", "x"), (1, 0, "user", "y"), (2, 0, "user", "y"), (2, 0, "user", "x"), (2, 0, "user", "x" * 3_000_000)]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")).collect()
    assert sum(r.n_children == 0 for r in got) <= 2 and max(r.depth for r in got) == 3


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
