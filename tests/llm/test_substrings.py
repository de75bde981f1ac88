"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

from shoplane.llm.substrings import remove_repeats

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, min_words):
    first = {}
    words = [(i, WORD.findall(text or "")) for i, text in rows]
    for i, w in words:
        for s in range(len(w) - min_words + 1) if i is not None else ():
            key = tuple(w[s:s + min_words])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - min_words + 1) if i is not None else ():
            if first[tuple(w[s:s + min_words])] < i:
                gone.update(range(s, s + min_words))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Made-up texts: shared passages of all lengths around the limit, copies, odd rows."""
    rng = random.Random(5)
    vocabulary = ["ab", "cd", "é", "fgh", "x", "漢字", "-", "q r"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (9, 11, 12, 13, 20, 60, 200)]
    rows = []
    for i in range(120):
        w = []
        for _ in range(rng.randint(0, 5)):
            w += rng.choice(passages)[rng.randint(0, 4):]
            w += [rng.choice(vocabulary) + str(rng.randint(0, 99)) for _ in range(rng.randint(0, 9))]
        rows.append((rng.randint(-9, 10**12), rng.choice([" ", "\n", " \t"]).join(w)))
    rows += [(i + 10**13, t) for i, t in rows[:9]]
    rows += [(1, None), (2, ""), (3, " \n "), (None, rows[0][1]), (None, None), rows[5], rows[5],
             (4, "same " * 500), (5, "same " * 40)]
    return rows


def test_equals_comparison_of_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows],
                                 "doc_id long, text string, start string, n int").repartition(5)
    got = remove_repeats(docs, min_words=12).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got),
                  key=str) == brute_force(rows, 12)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
