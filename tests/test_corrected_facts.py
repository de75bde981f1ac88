"""Streamed facts equal the batch facts wherever the feed is split, also when it arrives backwards."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplane.functions.timefmt import utc_text, utc_text_time
from shoplane.plans.trade import ShopChanges
from shoplane.plans.traffic import TrafficLog
from shoplane.streaming.corrected import (
                                          outdated)
from shoplane.streaming.store import read_store, store_rows, write_changes


def backwards(feed):
    """The same lines, of which the latest arrive first."""
    return feed.withColumn("arrival_time", F.timestamp_micros(-F.unix_micros("arrival_time")))


def test_store_corrects_and_removes_rows(spark):
    """Versions are ordered by the time that their texts mean."""
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    def table(*rows):
        return store_rows({"sales": spark.createDataFrame(
            rows, "stt timestamp, edt timestamp, shop_id long, order_count long")})

    start, end = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 0, 0, 10)
    write_changes(table((start, end, 1, 5), (start, end, None, 7)), store, 0)
    write_changes(table((start, end, 1, 6)), store, 1)
    write_changes(table((start, end, 1, 6)), store, 2)
    row, = read_store(spark, store).collect()
    assert row.labels == {"shop_id": "1"} and row.measures == {"order_count": 6}
    assert spark.read.parquet(store).count() == 4


def test_versions_sort_by_time_not_by_text(spark):
    texts = ["2026-03-02 01:02:03.1Z", "2026-03-02 01:02:03Z", "2026-03-02 01:02:03.09Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn(
        "time", utc_text_time("t"))
    assert [r.t for r in rows.orderBy("time").collect()] == [texts[1], texts[2], texts[0]]
    assert [r.back for r in rows.select(utc_text("time").alias("back")).collect()] == texts


def test_only_messages_made_anew_are_outdated(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch, scopes in enumerate([["1", "2", "2"], ["2", "3"], ["2"]]):
        spark.createDataFrame([(s,) for s in scopes], "scope string").write.parquet(
            f"{out}/touched/batch_id={batch}")
    assert sorted(map(tuple, outdated(spark, out).collect())) == [("2", 0), ("2", 1)]
