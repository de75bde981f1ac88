"""Items found in documents against exact containment of all pairs."""

from __future__ import annotations

import random
import re

from shoplane.llm.decontamination import find_items


def shingle_set(text):
    w = [x for x in re.split(r"[\W_]+", (text or "").lower()) if x]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_equals_all_pairs(spark):
    """Made-up items of all lengths, whole or cut inside made-up documents of all lengths."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in
             enumerate([5, 6, 7, 9, 12, 20, 30, 60, 90] * 3)] + [(90, None), (91, ""), (92, "a b c")]
    docs = [(90, None), (91, ""), (92, "w1 w2")]
    for i in range(90, 400):
        text = rng.choices(words, k=rng.choice([0, 3, 40, 300, 5000]))
        for _, item in rng.sample(items[:27], 2):
            part = item.split()[rng.choice([0, 0, 1, 3]):]
            at = rng.randint(0, len(text))
            text[at:at] = part
        docs.append((i, ", ".join(text).title()))
    docs += [docs[-1], docs[-2]]
    sets = [(i, shingle_set(t)) for i, t in docs]
    expected = {(i, k): len(own & held) / len(own) for k, t in items if (own := shingle_set(t))
                for i, held in sets if len(own & held) >= 0.8 * len(own)}
    got = find_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(expected) > 300
    assert all(abs(expected[r.doc_id, r.item_id] - r.contained) < 1e-9 for r in got)


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([
        (1, "So: Name the Capital!"), (2, "the capital name"), (3, "x who wrote this book y"),
        (4, "我们问:水在几度时沸腾?请回答"), (5, "水在沸腾"), (6, None), (7, "name the")],
        "doc_id long, text string")
    items = spark.createDataFrame([
        (1, "name the capital"), (2, "Who wrote this book?"), (3, "水在几度时沸腾"), (4, "the"), (5, "")],
        "item_id long, text string")
    whole = [(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)]
    got = find_items(docs, items).collect()
    assert sorted(map(tuple, got)) == sorted([*whole, (1, 4, 1.0), (2, 4, 1.0), (7, 4, 1.0)])
    assert sorted(map(tuple, find_items(docs, items, fewest_words=3).collect())) == whole


def test_long_item_and_repeated_ids(spark):
    """An item of 5000 made-up words, in rows that share ids and in one that holds half of it."""
    words = [f"w{i}" for i in range(5000)]
    item = " ".join(words)
    docs = spark.createDataFrame(
        [(1, f"so {item} on"), (1, f"so {item} on"), (2, " ".join(words[:2500])),
         (2, " ".join(words[2500:])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item)], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(1, 7, 1.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert find_items(docs.where("false"), items).count() == 0
    assert find_items(docs, items.where("false")).count() == 0
