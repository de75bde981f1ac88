"""The prefix trie against plain Python over made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from shoplane.llm.prefix_trie import prefix_trie, sums_below

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def plain_trie(turns, ids):
    talks = {c: [] for c in ids}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n],
                   saved[n], hashlib.sha256(",".join(
                       str(c) for c in m if len(talks[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def check(spark, turns, ids):
    made = prefix_trie(
        spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, "
                              "text string, depth int"),
        spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(tuple(r[c] for c in COLUMNS) for r in made.collect()) == plain_trie(turns, ids)


def test_random_conversations(spark):
    """Copies, shared beginnings, one long conversation, nulls and one without turns."""
    rng = random.Random(5)
    turns = []
    for conv in range(0, 160, 2):
        turns += [(conv, t, rng.choice(["user", "assistant"]), rng.choice(["a b", "c", "d e f"]))
                  for t in range(rng.randrange(1, 7))]
    turns += [(200 + i, t, "user", "same words") for i in range(40) for t in range(3)]
    turns += [(300, 37 * t, "user", f"turn {t % 5}") for t in range(150)]
    turns += [(301, 37 * t, "user", f"turn {t % 5}") for t in range(90)]
    turns += [(400, None, None, None), (400, 5, "user", ""), (400, 5, "user", ""), (401, 1, None, "")]
    check(spark, turns, {t[0] for t in turns} | {999})


def test_few_conversations(spark):
    check(spark, [], {7})
    check(spark, [(1, 1, "user", "hello there")], {1})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string")).collect() == []


def test_sums_below():
    rng = random.Random(3)
    for n in (1, 2, 3, 10, 300):
        for reach in (1, 3, n):
            parent = [-1 if not i or rng.random() < 0.05 else rng.randrange(max(0, i - reach), i)
                      for i in range(n)]
            values = np.array([[rng.randrange(9), 1] for _ in range(n)])
            want = values.copy()
            for i in reversed(range(n)):
                if parent[i] >= 0:
                    want[parent[i]] += want[i]
            assert (sums_below(parent, values) == want).all()
