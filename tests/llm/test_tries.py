"""Conversation tries against a plain recursive one."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rostersync.llm.tries import prefix_trie, subtree_sums


def _brute(conversations):
    """Rows of the trie for {conv_id: [(role, text), ...]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children[node]), *sums[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items())


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_trie_of_odd_conversations(spark):
    # Made-up turns: shared beginnings, copies, a long conversation, null and repeated turns.
    rng = random.Random(7)
    turns = [("user", "a b"), ("user", ""), ("", "a b"), ("bot", "c\n\nd  e")]
    conversations = {i: [rng.choice(turns[:2 + i % 3]) for _ in range(rng.randint(1, 5))] for i in range(60)}
    conversations |= {i: turns[:3] for i in range(100, 1300)} | {77: turns * 15, 5000: [], -3: [("user", "a b")] * 9}
    rows = [(c, i, role or None, text or None, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, place int, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(5000,), (77,)], "conv_id long")
    assert _found(prefix_trie(table, ids)) == _brute(conversations)
    assert prefix_trie(table.limit(0)).count() == 0


def test_sums_over_a_chain_with_side_branches(spark):
    tree = spark.range(200).select(
        F.col("id").alias("node"), F.when(F.col("id") > 0, F.when(F.col("id") % 10 == 9, F.col("id") - 9).otherwise(F.greatest(F.lit(0), F.col("id") - F.when(F.col("id") % 10 == 0, 2).otherwise(1)))).alias("parent"),
        (F.col("id") * 3).alias("n"))
    parents = {r.node: r.parent for r in tree.collect()}
    want = {node: 0 for node in parents}
    for node in parents:
        at = node
        while at is not None:
            want[at] += node * 3
            at = parents[at]
    assert {r.node: r.n for r in subtree_sums(tree, ["n"]).collect()} == want
