"""The tree of conversations' beginnings on small rows.  All turns are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerlake.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


@pytest.fixture(scope="module")
def turns(spark):
    said = {1: "ab", 2: "abc", 3: "abd", 4: "ab", 5: "x", 6: "abcdefghijk", 7: "abcdefghijk", 8: "abcdefgz"}
    rows = [(c, i, "user", t * 3, "own", "own") for c, text in said.items() for i, t in enumerate(text)]
    rows += [(9, 2, "user", "late", "", ""), (9, None, None, None, "", ""), (None, 1, "user", "lost", "", ""), (10, 0, "useraaa", "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(convs):
    """(conversation, depth) -> (parent, conversations, children, leaves, saved) by sets of beginnings."""
    begin = {turns[:d]: [c for c, other in convs.items() if other[:d] == turns[:d]] for turns in convs.values()
             for d in range(len(turns) + 1)}
    found = {}
    for node, members in begin.items():
        below = [x for x in begin if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:len(x)] == x and y != x for y in below)]
        saved = sum((len(begin[x]) - 1) * len(x[-1][1]) for x in below if x)
        found[min(members), len(node)] = (min(begin[node[:-1]]) if node else None, len(members), len(children), len(leaves), saved)
    return found


@pytest.mark.parametrize("block_turns", [1, 4, 30])
def test_tree_equals_plain_version(spark, turns, block_turns):
    convs = prefixes.conversations(turns)
    silent = spark.createDataFrame([(0, None), (11, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    convs = convs.unionByName(silent)
    want = plain({r.conv_id: tuple(tuple(t) for t in r.turns or []) for r in convs.collect()})
    tree, ends = prefixes.prefix_tree(convs, block_turns)
    rows = tree.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows}
    assert got == want and len(rows) == len(want)
    node = {r.node: (r.conv_id, r.depth) for r in rows}
    at = {r.conv_id: node[r.node] for r in ends.collect()}
    assert at[4] == (1, 2) and at[7] == (6, 11) and at[0] == at[11] == (0, 0) and len(at) == convs.count()


def test_order_and_nulls(turns):
    said = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.conversations(turns).collect()}
    assert said[9] == [("", ""), ("user", "late")] and None not in said
    tree, ends = prefixes.prefix_tree(prefixes.conversations(turns.limit(0)))
    assert tree.count() == 0 and ends.count() == 0
