"""Near duplicates against the exact similarity of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from shoplane.llm import near_duplicates as N
from shoplane.llm.components import components
from shoplane.llm.near_duplicates import near_duplicates


def made_up_rows():
    """Made-up texts: groups of edited copies, one of them large, exact copies and odd rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for group in range(60):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 150, 600]))
        for _ in range(700 if group == 7 else rng.randint(1, 6)):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3, rng.choice([" ", "\n"]).join(text)))
    return rows + [(-5, None), (-6, ""), (-7, None), (-8, " "), rows[3], (-9, rows[4][1])]


def test_equals_all_pairs(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    texts = {i: tuple((t or "").split()) for i, t in rows}
    sets = {w: {w[i:i + 5] for i in range(max(1, len(w) - 4))} for w in texts.values() if w}
    names, owners = list(sets), defaultdict(list)
    for i, w in enumerate(names):
        for x in sets[w]:
            owners[x].append(i)
    common = np.zeros((len(names), len(names)), np.int64)
    for own in owners.values():
        common[np.ix_(own, own)] += 1
    size = common.diagonal()
    alike = 10 * common >= 8 * (size[:, None] + size - common)
    np.fill_diagonal(alike, False)
    links = {w: {names[j] for j in np.flatnonzero(alike[i])} for i, w in enumerate(names)}
    assert sum(r.n_links for r in got) >= 0.99 * sum(len(links.get(texts[r.doc_id], ())) for r in got)
    assert all(r.n_links <= len(links.get(texts[r.doc_id], ())) for r in got)
    root = {}
    for w in sorted(sets):
        todo = [w] if w not in root else []
        while todo:
            if (v := todo.pop()) not in root:
                root[v] = w
                todo += links[v]
    least = {}
    for i, w in texts.items():
        k = root.get(w, i)
        least[k] = min(i, least.get(k, i))
    wrong = sum(r.class_id != least[root.get(texts[r.doc_id], r.doc_id)] for r in got)
    assert wrong <= 0.01 * len(rows)


def test_recall_in_split_buckets():
    """Pairs that agree in about 80 % of their tokens still share a path after all further steps."""
    rng, pairs = np.random.default_rng(3), 4000
    one, other = rng.integers(0, 2**32, (2, pairs, N.TOKENS), np.uint32)
    tokens = np.concatenate([one, np.where(rng.random(one.shape) < 0.8, one, other)])
    sketch = (tokens >> 7).astype(np.uint8)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(range(2 * pairs)), pa.array([t.tobytes() for t in tokens], pa.binary())],
        names=["row", "tokens"])
    made = list(N.follow_paths(N.runs_for(0.99, 0.8), 0.8)([rows]))
    for _ in range(N.MORE_STEPS):
        made = list(N.follow_further(0.8)(pa.RecordBatch.from_arrays(
            [*b.columns, pa.array([sketch[r].tobytes() for r in np.asarray(b["row"])], pa.binary())],
            names=["path", "row", "sketch"]) for b in made))
    paths = [set() for _ in tokens]
    for b in made:
        for path, row in zip(b["path"].to_pylist(), b["row"].to_pylist()):
            paths[row].add(path)
    met = sum(not paths[i].isdisjoint(paths[i + pairs]) for i in range(pairs))
    assert met >= 0.98 * pairs


def test_components(spark):
    """A long chain, a star and a ring."""
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [
        (200, 203), (203, 201), (201, 200), (7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(
        [(i, 0) for i in range(1, 41)] + [(i, 100) for i in range(101, 130)] + [(201, 200), (203, 200)])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
