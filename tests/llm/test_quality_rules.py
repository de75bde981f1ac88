"""Text statistics against plain counting, and the learned list's accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shoplane.llm.quality_rules import cover, learn_rules, text_statistics
from shoplane.llm.samples import fold


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(re.findall("[A-Z]", text)))


def test_statistics(spark, sf0001):
    """Made-up odd texts, and documents."""
    rng = random.Random(6)
    bits = ["a", "b c", "\n", " ", "\t", "é#", "漢", "a b a b a b a", "*|*", "\r\n", " "]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 30)))) for i in range(500)]
    rows += [(-1, None), (-2, ""), (3, "x y " * 9000)]
    rows += [(r.doc_id + 1000, r.text) for r in
             spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain(t)) for i, t in rows)


def test_rules_are_found():
    rng = np.random.default_rng(50)
    x = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (x["a"] > 0.8) | ((x["a"] < 0.2) & (x["b"] < 0.5))
    made = cover(x, bad, 0.9)
    got = np.zeros(3000, bool)
    for rule in made.rules:
        hit = np.ones(3000, bool)
        for name, at_least, limit in rule:
            hit &= (x[name] >= limit) == at_least
        got |= hit
    assert (got == bad).mean() > 0.98


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rules = learn_rules(docs, labels.where(fold("doc_id") != 0))
    rows = (text_statistics(docs.where(fold("doc_id") == 0)).join(labels, "doc_id")
            .select("quality", rules.kept().alias("kept")).collect())
    good = [r.kept for r in rows if r.quality == 1]
    assert sum(good) > 0.98 * len(good)
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.95 * len(rows)
    empty = learn_rules(docs, labels.where("false"))
    assert not empty.rules and docs.limit(1).select(empty.kept()).first()[0]
