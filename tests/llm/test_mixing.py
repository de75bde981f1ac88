"""Mixing: leaf budgets against repeated sharing in plain Python, and what each leaf gets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplane.llm.mixing import leaf_budgets, mix


def shared_out(budget, nodes):
    """Deal the budget by weight; what a full node cannot take is dealt again to the others."""
    got, open_nodes = dict.fromkeys(nodes, 0.0), set(nodes)
    while budget > 1e-6 and open_nodes:
        weight = sum(nodes[k][1] for k in open_nodes)
        part = {k: min(nodes[k][0] - got[k], budget * nodes[k][1] / weight) for k in open_nodes}
        for k, x in part.items():
            got[k] += x
        budget -= sum(part.values())
        open_nodes = {k for k in open_nodes if nodes[k][0] - got[k] > 1e-6}
    return got


@pytest.mark.parametrize("budget", [10, 500, 3000, 10**6])
def test_budgets(spark, budget):
    rng = random.Random(budget)
    sizes = {(a, b): rng.choice([1, 10, 100, 900]) for a in "xyz" for b in "pqrs"}
    weights = {"a": {"x": 3.0}, "b": {"p": 0.5, "q": 2.0}}
    top = shared_out(budget, {a: (2 * sum(v for k, v in sizes.items() if k[0] == a),
                                  weights["a"].get(a, 1)) for a in "xyz"})
    rows = leaf_budgets(spark.createDataFrame([(*k, v) for k, v in sizes.items()],
                                              "a string, b string, tokens long"),
                        ["a", "b"], weights, budget, 2).collect()
    for a in "xyz":
        own = shared_out(top[a], {b: (2 * sizes[a, b], weights["b"].get(b, 1)) for b in "pqrs"})
        for r in rows:
            if r.a == a:
                assert abs(r.budget - own[r.b]) < 1e-3


def test_leaves_fill_their_budgets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["en", "en", "en", "de", None]), rng.choice("st"),
             " ".join("w" * rng.randint(0, 60)), 5) for i in range(2000)]
    rows += [(9000, "en", "s", None, 5), (9001, "en", None, "w", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, epoch int")
    tree = {"lang": F.col("lang"), "source": F.col("source")}
    got = mix(docs, tree, {"lang": {"de": 5.0}}, share=0.9, max_epochs=3).collect()
    words = {r[0]: len((r[3] or "").split()) for r in rows}
    total, had = Counter(), Counter()
    times = defaultdict(set)
    for r in rows:
        had[r[1] or "", r[2] or ""] += words[r[0]]
    for r in got:
        total[r.lang or "", r.source or ""] += words[r.doc_id]
        assert words[r.doc_id] and r.epoch not in times[r.doc_id]
        times[r.doc_id].add(r.epoch)
    sizes = spark.createDataFrame([(*k, v) for k, v in had.items()], "lang string, source string, tokens long")
    for r in leaf_budgets(sizes, ["lang", "source"], {"lang": {"de": 5.0}},
                          0.9 * sum(had.values()), 3).collect():
        assert r.budget - 1e-3 <= total[r.lang, r.source] < r.budget + 61
    assert max(map(len, times.values())) == 3
    assert mix(docs.where("false"), tree, {}).count() == 0
