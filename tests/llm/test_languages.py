"""Language profiles: held-out accuracy, and text vectors against their definition."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplane.llm import languages as L
from shoplane.llm.samples import fold
from shoplane.llm.wordcodes import text_slices


def test_text_vector_is_the_sum_of_trigram_products():
    text = "Él, dé!"
    data = np.frombuffer(("xx" + text).encode(), np.uint8)
    vectors, found = L.text_vectors(data, np.array([0, 2, len(data)]))
    code = [ord(c) for c in "él"] + [0] + [ord(c) for c in "dé"] + [0]
    expected = sum(np.roll(L.letter_vector(a), 2) * np.roll(L.letter_vector(b), 1)
                   * L.letter_vector(c) for a, b, c in zip(code, code[1:], code[2:]))
    assert found.tolist() == [2, 4]
    assert np.allclose(vectors[1], expected) and not vectors[0].any()


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = L.learn_profiles(docs.where(fold("doc_id") != 0))
    rows = (profiles.predict(docs.where((fold("doc_id") == 0) & (F.length("text") > 40)))
            .join(docs.select("doc_id", "lang"), "doc_id").collect())
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "the house and the tree", "en"), (2, "das haus und der baum", "de"), (3, None, "en"),
            (4, "", "de"), (5, "123 !", None), (6, "a", "en"), (6, "a", None), (None, "the tree", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {(r.doc_id, r.lang_pred) for r in L.learn_profiles(docs).predict(docs).collect()}
    assert {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en")} <= got
    none = docs.where("doc_id = 0")
    assert L.learn_profiles(none).predict(docs).where("lang_pred = 'und'").count() == len(rows)
    assert L.learn_profiles(docs).predict(none).count() == 0


def test_memory_does_not_grow_with_a_batch():
    """A worker holds a slice of its texts at a time, also where they have many different trigrams."""
    made = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz "), (1500, 2000))  # made up
    texts = pa.array(["".join(t) for t in made])
    L.letters()
    tracemalloc.start()
    for _, _, data, offsets in text_slices(texts, L.SLICE_BYTES):
        L.text_vectors(data, offsets)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40e6
