"""Rows let through by a filter with a fixed silence, against folding them one by one."""

from __future__ import annotations

import random

import pytest

from shoplane.operators.silence import let_through


@pytest.mark.parametrize("ttl", [1, 50, 100_000])
def test_equals_plain_fold(spark, ttl):
    """A hot key, a null key, quiet stretches, rows of equal time and rows without a time."""
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 6 + ["a", None]), rng.choice([0, 1000, 9000]) + rng.randrange(500), i)
            for i in range(900)]
    last, want = {}, set()
    for key, ts, i in sorted(rows, key=lambda r: r[1:]):
        if key not in last or ts - last[key] >= ttl:
            last[key] = ts
            want.add(i)
    df = spark.createDataFrame(rows + [("hot", None, 901)], "k string, ts long, at long")
    got = let_through(df, ["k"], "ts", "at", ttl, bucket_width=40)
    assert got.columns == df.columns
    assert sorted(r["at"] for r in got.collect()) == sorted(want)


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, ts long, off long")
    assert let_through(df, ["k"], "ts", "off", 5, 5).count() == 0
