"""Dimension tables that follow the change feed, one for each dimension."""

from __future__ import annotations

import tempfile

import pytest
from shoplane.streaming.dimensions import read_dimension, upsert_dimension

CELL = "id string, field string, ts long, change_offset long, value string"


def test_table_is_created_widened_and_not_set_back(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def load(columns, *cells):
        upsert_dimension(spark.createDataFrame(cells, CELL), f"{out}/shops", columns, "id")
        rows = read_dimension(spark, out, "shops")
        return rows.columns, sorted(tuple(r) for r in rows.collect())

    assert load(["id", "name"]) == (["id", "name"], [])
    first = [(i, "name", 5, 1, f"shop {i}") for i in "ab"] + [("a", "city", 5, 1, "Lyon")]
    assert load(["id", "name"], *first)[1] == [("a", "shop a"), ("b", "shop b")]
    assert load(["id", "name"], ("a", "name", 4, 9, "late"))[1] == [("a", "shop a"), ("b", "shop b")]
    assert load(["id", "name", "city"], ("b", "name", 6, 2, None)) == (
        ["id", "name", "city"], [("a", "shop a", "Lyon"), ("b", None, None)])
