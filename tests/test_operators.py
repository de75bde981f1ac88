"""Operators on small hand-built inputs, including odd rows, and against brute force."""

from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplane.functions.text import explode_json_tags, explode_keywords, explode_words
from shoplane.operators.joins import band_join, dictionary_lookup
from shoplane.operators.sequence import first_per_group, with_next
from shoplane.plans.sensors import name_rows_of, reading_rows_of
from shoplane.plans.traffic import TrafficLog


def test_first_per_group_takes_smallest_order(spark):
    df = spark.createDataFrame(
        [("a", 5, 2, "x"), ("a", 5, 1, "y"), ("a", 7, 0, "z"), ("b", 1, 9, None),
         (None, 3, 3, "n"), (None, 2, 4, "m")],
        "k string, ts long, off long, v string")
    got = {r.k: (r.ts, r.off, r.v) for r in first_per_group(df, ["k"], ["ts", "off"]).collect()}
    assert got == {"a": (5, 1, "y"), "b": (1, 9, None), None: (2, 4, "m")}


def test_with_next_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    off = 0
    for key in ["hot"] * 400 + ["k1"] * 30 + ["k2"] * 3:
        off += 1
        rows.append((key, rng.randrange(0, 100_000), off, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "k string, ts long, off long, e boolean")
    got = with_next(df, ["k"], ["ts", "off"], ["ts", "e"],
                    bucket=F.floor(F.col("ts") / F.lit(1_000)))
    actual = {r.off: (r.next_exists, r.next_ts, r.next_e) for r in got.collect()}
    expected = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else None
            expected[r[2]] = (nxt is not None, nxt[1] if nxt else None, nxt[3] if nxt else None)
    assert actual == expected


def test_band_join_matches_brute_force(spark):
    rng = random.Random(3)
    left = [(i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randrange(0, 300))
            for i in range(300)]
    right = [(j, rng.choice(["hot", "a", "b", "c"]), rng.randrange(0, 300)) for j in range(80)]
    ldf = spark.createDataFrame(left, "lid long, k string, lt long")
    rdf = spark.createDataFrame(right, "rid long, rk string, rt long")
    for how in ["inner", "left"]:
        got = sorted((r.lid, r.rid) for r in
                     band_join(ldf, rdf, ["k"], ["rk"], "lt", "rt", 10, how).collect())
        exp = []
        for lid, k, lt in left:
            matches = [rid for rid, rk, rt in right if k is not None and k == rk
                       and abs(lt - rt) <= 10]
            exp += [(lid, m) for m in matches]
            if how == "left" and not matches:
                exp.append((lid, None))
        assert sorted(got, key=str) == sorted(exp, key=str)


def test_dictionary_lookup_drops_unknown_and_null_codes(spark):
    facts = spark.createDataFrame([(1, "2401"), (2, "9999"), (3, None)], "id long, c string")
    names = spark.createDataFrame([("2401", "query")], "dic_code string, dic_name string")
    got = [(r.id, r.name) for r in dictionary_lookup(facts, names, "c", "name").collect()]
    assert got == [(1, "query")]


def python_tokens(text):
    norm = unicodedata.normalize("NFKC", text).lower()
    return re.findall(r"[^\W_]+", norm)


def test_keyword_tokens_fold_width_case_and_split_on_punctuation(spark):
    # Made-up search texts for the test.
    texts = ["ＡＢＣ手机  Case", "iphone\t15,pro", "　全角　空格", "", "!!!", "夏季连衣裙2024",
             "ﬁne ①② x²", "ΣΑΣ ΟΔΟΣ", "ｶﾞﾗｽ STRAẞE"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)],
                               "id long, item string")
    got = {}
    for r in explode_keywords(df, "item", ["id"]).collect():
        got.setdefault(r.id, []).append((r.position, r.keyword))
    expected = {i: list(enumerate(python_tokens(t), 1)) for i, t in enumerate(texts)
                if python_tokens(t)}
    assert got == expected
    assert got[0] == [(1, "abc手机"), (2, "case")]


def test_keyword_tokens_on_real_searches_match_python(spark, sf001):
    pages = TrafficLog(spark.read.parquet(f"{sf001}/app_log.parquet")).search_pages
    rows = pages.where(F.col("item").isNotNull()).select("log_offset", "item").collect()
    got = {}
    for r in explode_keywords(pages.where(F.col("item").isNotNull()), "item",
                              ["log_offset"]).collect():
        got.setdefault(r.log_offset, []).append(r.keyword)
    expected = {r.log_offset: python_tokens(r.item) for r in rows if python_tokens(r.item)}
    assert {k: v for k, v in got.items()} == expected


def test_space_words_follow_split_semantics(spark):
    texts = [(1, "a b"), (2, "a  b  "), (3, ""), (4, "   "), (5, None), (6, " x")]
    df = spark.createDataFrame(texts, "id long, item string")
    got = {}
    for r in explode_words(df, "item", ["id"]).collect():
        got.setdefault(r.id, []).append((r.word_index, r.word, r.word_length))
    assert got[1] == [(1, "a", 1), (2, "b", 1)]
    assert got[2] == [(1, "a", 1), (2, "", 0), (3, "b", 1)]
    assert got[3] == [(1, "", 0)]
    assert got[4] == [(None, None, None)]
    assert got[5] == [(None, None, None)]
    assert got[6] == [(1, "", 0), (2, "x", 1)]


def test_json_tags_keep_records_without_tags(spark):
    # Made-up tag arrays for the test, including broken and empty ones.
    rows = [(1, '[{"contentTagName":"a","contentTagId":"t1"},{"contentTagName":"b"}]'),
            (2, None), (3, "[]"), (4, '[{"contentTagName":"x"'),
            (5, '[{"contentTagName":"c","contentTagId":44,"weight":0.5}]'),
            (6, '{"contentTagName":"solo","contentTagId":"t9"}')]
    df = spark.createDataFrame(rows, "tag_offset long, content_tags string")
    got = sorted((r.tag_offset, r.tag_index, r.content_tag_name, r.content_tag_id)
                 for r in explode_json_tags(df, "content_tags", ["tag_offset"]).collect())
    assert got == [(1, 1, "a", "t1"), (1, 2, "b", None), (2, None, None, None),
                   (3, None, None, None), (4, None, None, None), (5, 1, "c", "44"),
                   (6, None, None, None)]


def test_delimited_sensor_lines(spark):
    # Made-up sensor lines for the test, including malformed ones.
    lines = [(0, " 2005, 25.4, 1772384606 "), (1, "2001,abc,32.2,1772424210"), (2, ""),
             (3, "2010,30.9"), (4, "1001,x1,17"), (5, "1001,.5,17"), (6, ",1.0,5"),
             (7, None)]
    df = spark.createDataFrame(lines, "line_offset long, line string")
    got = [(r.line_offset, r.id, r.vc, r.ts) for r in reading_rows_of(df).collect()]
    assert sorted(got) == [(0, "2005", 25.4, 1772384606), (5, "1001", 0.5, 17)]
    names = spark.createDataFrame([(0, "2002,sen_3,1772719320,extra"), (1, " 2026, sen_4, 5 "),
                                   (2, "1001,sen_1")], "line_offset long, line string")
    assert [(r.id, r.name, r.ts) for r in name_rows_of(names).collect()] == [("2026", "sen_4", 5)]


def log_line(mid, ts, page=None, last=None, is_new="0", start=False, uid=None):
    # Made-up behaviour events for the test.
    common = f'"common":{{"mid":"{mid}","uid":{("null" if uid is None else chr(34) + uid + chr(34))},"is_new":"{is_new}","vc":"v1","ch":"web","ar":"1"}}'
    body = ('"start":{"entry":"icon"}' if start else
            f'"page":{{"page_id":"{page}","last_page_id":{("null" if last is None else chr(34) + last + chr(34))},"during_time":1000}}')
    return "{" + common + "," + body + f',"ts":{ts}}}'


def test_bounces_and_new_visitor_repair(spark):
    day = 86_400_000
    t0 = 1772380800000  # 2026-03-02 00:00 +08:00
    lines = [
        log_line("m1", t0 + 1000, "home", is_new="1"),          # entry, next after 10 s
        log_line("m1", t0 + 11000, "home"),                      # entry, next is entry
        log_line("m1", t0 + 12000, "home"),                      # entry, next within 10 s
        log_line("m1", t0 + 15000, "good_detail", "home"),
        log_line("m1", t0 + day + 1000, "home", is_new="1"),     # later day: is_new -> 0
        log_line("m2", t0 + 5000, "home", is_new="0"),           # first event not new
        log_line("m2", t0 + 5000, "home", is_new="0"),           # exact repeat: one event
        log_line("m2", t0 + 6000, "search", "home", is_new="1"),
        "not json", "", None, '{"common":{"mid":"m3"},"ts":"abc"}',
    ]
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)],
                                "log_offset long, arrival_time timestamp, value string")
    t = TrafficLog(raw)
    bounced = sorted(r.log_offset for r in t.bounces.collect())
    assert bounced == [0, 1, 4]
    repaired = {r.log_offset: (r.is_new_raw, r.is_new) for r in t.repaired.collect()}
    assert repaired[0] == ("1", "1") and repaired[4] == ("1", "0")
    assert repaired[7] == ("1", "0") and 6 not in repaired
    uv = sorted((r.mid, r.log_offset) for r in t.unique_visitors.collect())
    assert uv == [("m1", 0), ("m1", 4), ("m2", 5)]
    from shoplane.sources.logs import dirty_log_lines
    assert sorted(r.log_offset for r in dirty_log_lines(raw).collect()) == [8, 9, 10, 11]


def test_dedup_with_expiry_matches_brute_force(spark):
    from shoplane.operators.sequence import dedup_with_expiry, with_previous

    rng = random.Random(17)
    rows = []
    for off in range(600):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        rows.append((key, rng.randrange(0, 5_000), off))
    df = spark.createDataFrame(rows, "k string, ts long, off long")
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected_prev, expected_pass = {}, set()
    for items in by_key.values():
        items.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(items):
            prev = items[i - 1] if i else None
            expected_prev[r[2]] = (prev is not None, prev[1] if prev else None)
            if prev is None or r[1] - prev[1] >= 50:
                expected_pass.add(r[2])
    got = with_previous(df, ["k"], ["ts", "off"], ["ts"], bucket=F.floor(F.col("ts") / 100))
    assert {r.off: (r.prev_exists, r.prev_ts) for r in got.collect()} == expected_prev
    kept = {r.off for r in dedup_with_expiry(df, ["k"], "ts", "off", 50).collect()}
    assert kept == expected_pass
