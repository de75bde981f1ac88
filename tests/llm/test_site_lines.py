"""Boilerplate lines against a count in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplane.llm import site_lines
from shoplane.llm.site_lines import drop_boilerplate_lines


def made_up_pages():
    """Made-up pages of a hot site, small ones and none; some lines are frequent."""
    rng = random.Random(2)
    lines = ["Home | About", "All rights reserved.", "", "  ", "a", "b", " a "]
    rows = [(i, rng.choice(["x", "x", "y", "z", None]),
             "\n".join(rng.choice([*lines, f"own {i}", f"own {rng.randint(0, 40)}"])
                       for _ in range(rng.randint(0, 7)))) for i in range(300)]
    return rows + [(300, "x", None), (301, "x", ""), (5, "x", "a"), (302, "solo", "a\na\nb")]


@pytest.mark.parametrize("keep_first, broadcast", [(False, 10**6), (True, 10**6), (True, 0)])
def test_equals_plain_count(spark, monkeypatch, keep_first, broadcast):
    monkeypatch.setattr(site_lines, "BROADCAST_LINES", broadcast)
    rows = made_up_pages()
    seen, first, pages = Counter(), {}, Counter()
    for i, site, text in rows:
        pages[site] += text is not None
        for line in {x.strip() for x in (text or "").split("\n")} - {""}:
            seen[site, line] += 1
            first[site, line] = min(i, first.get((site, line), i))
    expected = []
    for i, site, text in rows:
        kept = [x for x in (text or "").split("\n") if not (
            site and x.strip() and seen[site, x.strip()] >= 5
            and seen[site, x.strip()] > 0.05 * pages[site]
            and not (keep_first and first[site, x.strip()] == i))]
        expected.append((i, site, text if text is None else "\n".join(kept), 7,
                         len((text or "").split("\n")) - len(kept)))
    docs = spark.createDataFrame([(*r, 7) for r in rows],
                                 "doc_id long, host string, text string, frequent int")
    got = drop_boilerplate_lines(docs, "host", max_share=0.05, keep_first=keep_first)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert drop_boilerplate_lines(docs.where("false"), "host").count() == 0
