"""Prefix tree of conversations: equal to a plain dictionary of prefixes."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from agriprice.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def plain_trie(conversations, words_of):
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].add(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * len(words_of(p[-1][1]) if p else ()) + sum(saved[k] for k in children[p])
    ends = {p: [c for c in m if len(conversations[c]) == len(p)] for p, m in members.items()}
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children[p]), leaves[p], saved[p], ends[p])
                   for p, m in members.items()), key=str)


def test_nodes_equal_plain_prefixes(spark, words_of, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", 7)
    r = random.Random(5)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["hello there", "a b  c", "", None, "é中 x"]))
    own = {c: [turn() for _ in range(r.choice([0, 1, 2, 3, 9]))] for c in range(-20, 60)}
    own |= {c: [("user", "same words")] * 40 for c in range(100, 130)}
    rows = [(c, i if i else None, *t, 1, "x") for c, ts in own.items() for i, t in enumerate(ts) if t != (None, None) or i]
    own = {c: [((a or ""), (b or "")) for i, (a, b) in enumerate(ts) if (a, b) != (None, None) or i] for c, ts in own.items()}
    rows += [(c, None, None, None, 1, "x") for c in own]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6))
    ends = trie.ends.groupBy("node").agg(F.flatten(F.array_sort(F.collect_list("ends"))).alias("ends"))
    nodes = trie.nodes.join(ends, "node", "left").select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)).alias("parent"), "n_convs",
                                                         "n_children", "n_leaves", "saved_words", F.coalesce("ends", F.array()).alias("ends"))
    got = sorted((tuple(n) for n in nodes.collect()), key=str)
    want = plain_trie(own, words_of)
    assert got == want


def test_empty_table_has_no_nodes(spark):
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0
