"""Trees of shared beginnings of chats made up here, against a plain walk over all beginnings."""

import hashlib
from collections import defaultdict

import pytest

from reelwright.llm.prefix_trie import trie_report

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


def plain_tree(chats):
    """``chats`` maps conversations to tuples of (role, text)."""
    members = defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[chats[conv][:depth]].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if chats[c] == node)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                  sum(1 for n in below if len(n) == len(node) + 1), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def report(spark, chats, extra=()):
    rows = [(c, k, *turn, 0) for c, turns in chats.items() for k, turn in enumerate(turns)] + list(extra)
    return trie_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in chats], "conv_id bigint"))


@pytest.mark.parametrize("deepest", [1, 13])
def test_tree_equals_a_plain_walk(spark, deepest):
    # Made-up chats that part after different numbers of turns.
    line = [("user" if k % 2 == 0 else "assistant", f"line {k} " + "so " * (k % 4)) for k in range(deepest)]
    chats = {7 + cut: tuple(line[:cut] + [("user", f"part {cut % 3}")] * (cut % 2)) for cut in range(deepest + 1)}
    chats |= {100: tuple(line), 101: tuple(line), 102: (), 103: (("", ""),), 104: (("us", "er line"),)}
    got = report(spark, chats)
    assert {tuple(r) for r in got.collect()} == plain_tree(chats)
    assert got.count() == len(plain_tree(chats))


def test_nulls_repeats_and_nothing(spark):
    # Made-up turns without number, role, text or conversation.
    extra = [(1, None, None, None, 0), (2, None, "", "", 0), (None, 1, "user", "lost", 0), (3, 5, "user", "twice", 0),
             (3, 5, "user", "twice", 0)]
    chats = {1: (("user", "a b"),), 2: (("user", "a b"),), 3: ()}
    whole = {1: (("", ""), ("user", "a b")), 2: (("", ""), ("user", "a b")), 3: (("user", "twice"),) * 2}
    assert {tuple(r) for r in report(spark, chats, extra).collect()} == plain_tree(whole)
    assert trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
