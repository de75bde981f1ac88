"""Histories, sessions, catalogue searches and the sensor log against plain Python over the feeds."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from shoplane.operators.sequence import fill_forward
from shoplane.plans import dims, history, search, sensors, trade, traffic
from shoplane.plans.traffic import TrafficLog
from shoplane.sources.tables import BEHAVIOUR_LOG, read_table


@pytest.fixture(params=["sf001", "odd"])
def feeds(request):
    return request.getfixturevalue(request.param)


def test_fill_forward(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), t, rng.choice([None, None, t])) for t in range(200)]
    got = fill_forward(spark.createDataFrame(rows, "k string, t long, v long"), ["k"], ["t"], "v",
                       F.floor(F.col("t") / 7))
    last, want = {}, []
    for k, t, v in rows:
        last[k] = last.get(k) if v is None else v
        want.append((t, k, last[k]))
    assert sorted((r.t, r.k, r.v) for r in got.collect()) == want


def value(text):
    try:
        return Decimal(text)
    except (InvalidOperation, TypeError):
        return text


def plain_history(records):
    rows = defaultdict(lambda: defaultdict(list))
    for r in records:
        if r.id is not None:
            rows[r.sink_table, r.id][r.ts].append((r.change_offset, r.cells))
    out = {}
    for key, by_time in rows.items():
        state, opened = {}, []
        for ts in sorted(by_time):
            before = {k: value(v) for k, v in state.items()}
            for _, cells in sorted(by_time[ts], key=lambda x: x[0]):
                state |= cells
            if not opened or {k: value(v) for k, v in state.items()} != before:
                opened.append((ts, {k: value(v) for k, v in state.items()}))
        for (ts, attrs), end in zip(opened, [*[o[0] for o in opened[1:]], None]):
            out[*key, ts] = end, attrs
    return out


def test_dimension_history(spark, feeds):
    versions = history.dimension_history(spark, feeds).collect()
    got = {(r.sink_table, r.id, r.valid_from):
           (r.valid_to, {k: value(v) for k, v in r.attrs.items()}) for r in versions}
    assert len(got) == len(versions)
    assert got == plain_history(dims.dimensions(spark, feeds).routed.collect())
    current = {(r.sink_table, r.id): {k: value(v) for k, v in r.attrs.items()}
               for r in dims.sync_dimensions(spark, feeds).collect()}
    assert {k[:2]: attrs for k, (end, attrs) in got.items() if end is None} == current


def test_price_when_ordered(spark, feeds):
    prices = defaultdict(list)
    for r in history.dimension_history(spark, feeds).where("sink_table = 'dim_sku_info'").collect():
        prices[r.id].append((r.valid_from, r.valid_to, r.attrs.get("price")))
    want = {}
    lines = trade.order_placed_detail(spark, feeds).select(
        "id", "order_price", F.col("sku_id").cast("string").alias("sku"),
        F.unix_seconds("create_time").alias("t")).collect()
    for line in lines:
        price = next((p for a, b, p in prices[line.sku]
                      if line.t is not None and a <= line.t and (b is None or line.t < b)), None)
        want[line.id] = None if price is None else Decimal(price)
    rows = history.order_line_price_audit(spark, feeds).collect()
    assert {r.id: r.list_price for r in rows} == want and len(rows) == len(want)
    assert all(r.price_gap == (None if None in (r.list_price, r.order_price)
                               else r.order_price - r.list_price) for r in rows)


def test_sessions(spark, feeds):
    devices = defaultdict(list)
    for p in traffic.split_traffic_log(spark, feeds).where("mid is not null").collect():
        devices[p.mid].append(p)
    want = []
    for mid, pages in devices.items():
        sessions = []
        for p in sorted(pages, key=lambda p: (p.ts, p.log_offset)):
            if p.last_page_id is None:
                sessions.append([])
            if sessions:
                sessions[-1].append(p)
        want += [(s[0].log_offset, mid, next((p.uid for p in s if p.uid is not None), None), s[0].ts,
                  s[-1].ts, len(s), sum(p.during_time or 0 for p in s), [p.page_id for p in s])
                 for s in sessions]
    got = traffic.traffic_session_detail(spark, feeds)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def names(item, term):
    """Whether an item names a term, tried at every place."""
    def joined(a, b):
        return all(unicodedata.category(c)[0] in "LN" and not re.match(
            "[々〇㐀-鿿豈-﫿\U00020000-\U0003ffff]", c) for c in (a, b))

    at = item.find(term)
    while at >= 0:
        end = at + len(term)
        if not (at and joined(item[at - 1], item[at])) and not (
                end < len(item) and joined(item[end - 1], item[end])):
            return True
        at = item.find(term, at + 1)
    return False


def test_catalogue_searches(spark, feeds):
    terms = [r.term for r in search.catalogue_terms(dims.dimensions(spark, feeds)).collect()]
    pages = TrafficLog(read_table(spark, feeds, BEHAVIOUR_LOG)).search_pages.where(
        "item is not null").select("mid", "item", F.date_format(F.timestamp_millis(
            F.col("ts") + 8 * 3_600_000), "yyyy-MM-dd").alias("day")).collect()
    searches, devices = Counter(), defaultdict(set)
    for p in pages:
        for term in terms:
            if names(unicodedata.normalize("NFKC", p.item).lower(), term):
                searches[p.day, term] += 1
                devices[p.day, term] |= {p.mid} - {None}
    got = {(str(r.day), r.term): (r.search_ct, r.device_ct)
           for r in search.search_catalog_terms(spark, feeds).collect()}
    assert got == {k: (n, len(devices[k])) for k, n in searches.items()} and got


def test_terms_overlap_and_keep_words_whole(spark):
    texts = ["4k tv", "手机tv", "atv", "tv手机 壳", "手机壳", "", "x" * 20_000 + " tv", "\U0001F600tv"]
    terms = ["tv", "手机", "手机壳", "机壳", "4k tv", "手机 壳"]
    got = search.terms_in(spark.createDataFrame([(t,) for t in texts], "text string"),
                          spark.createDataFrame([(t,) for t in terms], "term string")).collect()
    assert sorted((r.text, r.term) for r in got) == sorted(
        (text, term) for text in texts for term in terms if names(text, term))


def test_sensor_log(spark, feeds):
    keep = ("line_offset", "arrival_time")
    arriving = [(r.arrival_time, 0, r.line_offset, r) for r in sensors.reading_rows_of(
        read_table(spark, feeds, "sensor_readings"), keep).collect()]
    arriving += [(n.arrival_time, 1, n.line_offset, n) for n in sensors.name_rows_of(
        read_table(spark, feeds, "sensor_names"), keep).collect()]
    readings, known, lone, want = [], [], set(), []
    for at, kind, offset, row in sorted(arriving, key=lambda x: x[:3]):
        near = [o for o in (readings if kind else known) if o.id == row.id and abs(o.ts - row.ts) <= 10]
        for other in near:
            r, n = (other, row) if kind else (row, other)
            if kind and r.line_offset in lone:
                lone.remove(r.line_offset)
                want.append((r.id, at, True, r.line_offset, None, None, None, None))
            want.append((r.id, at, False, r.line_offset, n.line_offset, r.vc, n.id, n.name))
        if not kind and not near:
            lone.add(offset)
            want.append((row.id, at, False, offset, None, row.vc, None, None))
        (known if kind else readings).append(row)
    got = [tuple(r) for r in sensors.sensor_upsert_log(spark, feeds).collect()]
    assert Counter(got) == Counter(want)
    withdrawn = {r[3] for r in got if r[2]}
    final = Counter((r[3], *r[5:8], r[4]) for r in got
                    if not r[2] and not (r[4] is None and r[3] in withdrawn))
    assert final == Counter((r.reading_offset, r.vc, r.id0, r.name, r.name_offset)
                            for r in sensors.sensor_left_join(spark, feeds).collect())
