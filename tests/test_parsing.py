"""Which lines of the feeds count as records. All lines are made up for the tests."""

from __future__ import annotations

from shoplane.functions.text import explode_words
from shoplane.plans.trade import ShopChanges
from shoplane.sources.changes import change_records, dirty_change_lines, whole_records
from shoplane.sources.logs import (dirty_log_lines, events, events_beside_dirty, split_repeats,
                                   whole_events)

EVENT = '{"common":{"mid":"m1"},"page":{"page_id":"home","during_time":5},"ts":1772380800000}'
CHANGE = '{"database":"shop_db","table":"t","type":"insert","ts":1772380800,"data":{"id":1}}'


def odd_lines(line: str) -> tuple[list[str], list[str | None]]:
    """Lines that hold one object, and lines that do not."""
    good = [line, "\t" + line, "\n " + line + " \r\n"]
    bad = [line + " tail", line + line, line + "," + line, line.replace('"', "'"), line[:-1],
           "[" + line + "]", "", None, "<html></html>"]
    return good, bad


def test_event_lines(spark):
    good, bad = odd_lines(EVENT)
    raw = spark.createDataFrame([(i, v, None) for i, v in enumerate(good + bad)],
                                "log_offset long, value string, arrival_time timestamp")
    got = events(raw).select("log_offset", "mid", "page_id", "during_time").collect()
    assert sorted(map(tuple, got)) == [(i, "m1", "home", 5) for i in range(len(good))]
    assert sorted(r.log_offset for r in dirty_log_lines(raw).collect()) == list(
        range(len(good), len(good + bad)))


def test_change_lines(spark):
    good, bad = odd_lines(CHANGE)
    raw = spark.createDataFrame([(i, v, None) for i, v in enumerate(good + bad)],
                                "change_offset long, value string, arrival_time timestamp")
    got = change_records(raw).select("change_offset", "table_name", "data").collect()
    assert sorted(map(tuple, got)) == [(i, "t", {"id": "1"}) for i in range(len(good))]
    assert sorted(r.change_offset for r in dirty_change_lines(raw).collect()) == list(
        range(len(good), len(good + bad)))


def test_values_out_of_range_stop_no_job(spark):
    """A clock in nanoseconds and a quantity above the int range leave the other rows alone."""
    lines = [EVENT, EVENT.replace("1772380800000", "1772380800000000000")]
    raw = spark.createDataFrame(list(enumerate(lines)), "log_offset long, value string")
    assert 0 in [r.log_offset for r in events(raw).collect()]

    cart = CHANGE.replace('"t"', '"cart_info"').replace(
        '"id":1', '"id":1,"source_type":"2401","sku_num":%d')
    raw = spark.createDataFrame([(0, cart % 2), (1, cart % 2**40)], "change_offset long, value string")
    names = spark.createDataFrame([("2401", "search")], "dic_code string, dic_name string")
    assert [(r.change_offset, r.sku_num) for r in ShopChanges(raw, names).cart_adds.collect()] == [(0, 2)]


def test_word_before_a_final_line_break(spark):
    searches = spark.createDataFrame([(1, "abc \n")], "log_offset long, item string")
    assert explode_words(searches, "item", ["log_offset"]).count() == 2


def test_only_repeated_lines_are_set_apart(spark):
    """Lines that stand once need no shuffle, and the records are the same as with one for all."""
    def rows(df):
        return sorted(map(repr, df.collect()))

    def feed(line, offset):
        other = line.replace("17723808", "17723809")
        return spark.createDataFrame(
            [(1, line, None), (2, other, None), (3, line, None), (3, line, None), (4, "{", None),
             (5, "{", None), (6, None, None), (7, "[", None)],
            f"{offset} long, value string, arrival_time timestamp")

    log, shop = feed(EVENT, "log_offset"), feed(CHANGE, "change_offset")
    once, repeated = split_repeats(log)
    assert sorted(r.log_offset for r in once.collect()) == [2, 7]
    assert sorted(r.log_offset for r in repeated.collect()) == [1, 3, 3, 4, 5]
    assert rows(whole_events(log)) == rows(events(log))
    assert rows(whole_records(shop)) == rows(change_records(shop))
    both = events_beside_dirty(log)
    assert rows(both.where("dirty is null").drop("dirty")) == rows(events(log))
    assert rows(both.where("dirty is not null").select("dirty.*")) == rows(dirty_log_lines(log))
