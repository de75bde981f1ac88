"""Collocations against a plain count of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplane.llm import collocations as module
from shoplane.llm.collocations import collocations, frequent_phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in known.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        found = []
        for p, a in known.items():
            if 100 * longest[p] >= 50 * a:
                continue
            s, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                             for k in range(1, len(p)))
            found.append((-s, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up(seed, words, n):
    rng = random.Random(seed)
    def text():
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"])
                       for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "de", None]), text()) for _ in range(n)]


@pytest.mark.parametrize("route, small", [(1_000_000, 1 << 15), (300, 4)])
def test_equals_a_plain_count(spark, monkeypatch, route, small):
    """The second case spreads frequent leading words over routes and sorts down to small parts."""
    monkeypatch.setattr(module, "ROUTE_SUFFIXES", route)
    monkeypatch.setattr(module, "SMALL", small)
    rows = made_up(1, ["The", "the", "cat", "É", "日本", "on", "mat", "x" * 50, "a-b", "#"], 300)
    rows += [("en", "ice cream van. " * 40), ("en", None), (None, ""), ("fr", "  \n ."), ("en", "one")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "lang string, text string, phrase string")
    got = sorted(tuple(r) for r in collocations(docs).collect())
    assert got == plain(rows) and len(got) > 100
    assert sorted(tuple(r) for r in collocations(docs, top=3).collect()) == plain(rows, top=3)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []


@pytest.mark.parametrize("small", [2, 1 << 15])
def test_counts_of_sorted_parts(monkeypatch, small):
    monkeypatch.setattr(module, "SMALL", small)
    rng = np.random.default_rng(2)
    keys = [rng.integers(1, 6, 500).astype(np.uint64) for _ in range(3)]
    keys[2][rng.random(500) < 0.3] = 0
    weight = rng.integers(1, 4, 500)
    want = Counter()
    for a, b, c, w in zip(*keys, weight):
        want[a, b, 0] += w
        if c:
            want[a, b, c] += w
    got = {}
    for *phrase, n in frequent_phrases(keys, weight, [10, 10, 10]):
        for *key, count in zip(*phrase, n):
            assert tuple(key) not in got
            got[tuple(key)] = count
    assert got == {k: n for k, n in want.items() if n >= 10}
