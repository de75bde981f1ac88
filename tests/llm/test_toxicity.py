"""Toxicity: held-out accuracy, the gradient against differences, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplane.llm import toxicity as T
from shoplane.llm.samples import fold
from shoplane.llm.wordcodes import raw_texts


def test_gradient_equals_differences():
    v = T.Vocabulary(*raw_texts(pa.array(["some words of a text", "and others, é", "x"])))
    windows, _ = v.windows()
    rng = np.random.default_rng(1)
    net = T.Network.new(rng.normal(size=T.BUCKETS), rng.normal(size=T.BUCKETS))
    net.p = {k: x.astype(np.float64) for k, x in net.p.items()}
    d, keep = rng.normal(size=len(windows)), {}
    x = net.inputs(v)
    net.read(x, windows, keep)
    g = net.gradient(x, windows, v, keep, d)
    for name, at in (("in_f", (3, 5)), ("state_b", (2, 20)), ("look", (4,)), ("out", (1,)),
                     ("word", (v.word[0], 1)), ("gram", (v.gram[2], 2)), ("in_bias_b", (9,))):
        old, made = net.p[name][at], []
        for move in (1e-2, -1e-2):
            net.p[name][at] = old + move
            made.append(net.read(net.inputs(v), windows) @ d)
        net.p[name][at] = old
        assert abs((made[0] - made[1]) / 2e-2 - g[name][at]) < 1e-3 + 0.02 * abs(g[name][at]), name


def test_held_out_ranking(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    known = docs.join(labels, "doc_id")
    model = T.learn_toxicity(docs, labels.where(fold("doc_id") != 0))
    rows = (model.score(known.where(fold("doc_id") == 0)).join(labels, "doc_id").collect())
    toxic = np.array([r.toxic for r in rows])
    score = np.array([r.score for r in rows])
    rank = np.argsort(np.argsort(score))
    area = ((rank[toxic == 1].sum() - toxic.sum() * (toxic.sum() - 1) / 2)
            / (toxic.sum() * (toxic == 0).sum()))
    wrong = (score[toxic == 0] >= 0.5).mean()
    print("area", area, "found", (score[toxic == 1] >= 0.5).mean(), "wrong", wrong)
    assert area > 0.85 and wrong < 0.03


def test_odd_rows(spark):
    rows = [(i, text, i % 2) for i, text in enumerate(["good words", "bad idiot"] * 20)]
    odd = [(90, None, 1), (91, "", 0), (92, "...", None), (93, "x" * 100_000, 0), (None, "idiot", 1),
           (94, "idiot " * 30_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in T.learn_toxicity(docs.select("doc_id", "text"), docs).score(docs).collect()}
    assert len(got) == len(rows + odd) and all(0 <= s <= 1 for s in got.values())
    assert got[1] > 0.5 > got[0] and got[94] > 0.5 and max(got[90], got[91], got[92]) < 0.1
    none = docs.where(F.lit(False))
    assert T.learn_toxicity(none, none).score(none).count() == 0
