"""Laws the warehouse tables obey on the given feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplane.plans import dims, sensors, trade, traffic


def test_each_line_is_dirty_or_a_page_or_start_event(spark, odd):
    raw = spark.read.parquet(f"{odd}/app_log.parquet")
    dirty = traffic.dirty_log_lines(spark, odd).select("value")
    t = traffic.TrafficLog(raw)
    events = t.pages.select("log_offset").unionByName(t.starts.select("log_offset"))
    event_values = raw.join(events, "log_offset").select("value").distinct()
    assert dirty.join(event_values, "value").count() == 0
    covered = raw.join(event_values, "value", "left_semi").count() + dirty.count()
    assert covered == raw.count()


def test_segment_counts_are_ordered(spark, sf001):
    w = traffic.traffic_segment_window(spark, sf001)
    assert w.where((F.col("uj_ct") > F.col("sv_ct")) | (F.col("sv_ct") > F.col("pv_ct"))
                   | (F.col("uv_ct") > F.col("sv_ct"))).count() == 0
    d = traffic.device_daily_traffic(spark, sf001)
    assert d.where((F.col("uj_ct") > F.col("sv_ct"))
                   | (F.col("sv_ct") > F.col("pv_ct"))).count() == 0


def test_daily_unique_windows_add_up_to_daily_distinct(spark, sf001):
    w = traffic.home_detail_window(spark, sf001)
    by_day = (w.groupBy(F.to_date(F.from_utc_timestamp("stt", "+08:00")).alias("day"))
              .agg(F.sum("home_uv_ct").alias("n")))
    pages = traffic.split_traffic_log(spark, sf001).where(
        (F.col("page_id") == "home") & F.col("mid").isNotNull())
    distinct = (pages.groupBy(F.to_date(F.from_utc_timestamp(F.timestamp_millis("ts"), "+08:00"))
                              .alias("day")).agg(F.countDistinct("mid").alias("n")))
    assert by_day.exceptAll(distinct).count() == 0 and distinct.exceptAll(by_day).count() == 0


def test_keyword_daily_equals_windows_summed(spark, sf001):
    w = traffic.keyword_window(spark, sf001)
    summed = (w.groupBy(F.to_date(F.from_utc_timestamp("stt", "+08:00")).alias("day"), "keyword")
              .agg(F.sum("keyword_count").alias("keyword_count")))
    daily = traffic.keyword_daily(spark, sf001)
    assert summed.exceptAll(daily).count() == 0 and daily.exceptAll(summed).count() == 0


def test_registered_users_have_a_dimension_row(spark, sf001):
    regs = trade.registration_detail(spark, sf001).select(F.col("user_id").alias("id"))
    users = dims.dimension_user_current(spark, sf001).select("id")
    assert regs.join(users, "id", "left_anti").count() == 0


def test_retention_join_is_left_join_without_padding(spark, sf001):
    left = sensors.sensor_left_join(spark, sf001)
    inner = sensors.sensor_retention_join(spark, sf001)
    padded = left.where(F.col("name_offset").isNull())
    assert left.exceptAll(padded).exceptAll(inner).count() == 0
    assert inner.exceptAll(left).count() == 0


def test_sending_a_change_twice_changes_nothing(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/db_changes.parquet")
    dic = spark.read.parquet(f"{sf0001}/base_dic.parquet")
    twice = raw.unionByName(raw.withColumn("change_offset", F.col("change_offset") + 10**9))
    once = trade.ShopChanges(raw, dic).latest_lines
    again = trade.ShopChanges(twice, dic).latest_lines
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_apply_deletes_removes_deleted_keys(spark):
    # Made-up change records for the test.
    bootstrap = spark.createDataFrame([
        (1, None, '{"database":"d","table":"t","type":"bootstrap-insert","ts":1,"data":{"id":1,"a":"x"}}'),
        (2, None, '{"database":"d","table":"t","type":"bootstrap-insert","ts":1,"data":{"id":2,"a":"y"}}'),
    ], "change_offset long, arrival_time timestamp, value string")
    feed = spark.createDataFrame([
        (10, None, '{"database":"d","table":"t","type":"delete","ts":5,"data":{"id":1,"a":"x"}}'),
        (11, None, '{"database":"d","table":"t","type":"delete","ts":5,"data":{"id":2,"a":"y"}}'),
        (12, None, '{"database":"d","table":"t","type":"insert","ts":6,"data":{"id":2,"b":"z"}}'),
    ], "change_offset long, arrival_time timestamp, value string")
    rule = "struct<source_table:string,sink_table:string,sink_columns:string,sink_pk:string,sink_extend:string>"
    config = spark.createDataFrame([(1, None, ("t", "dim_t", "id, a, b", None, None), "r", 0)],
                                   f"binlog_offset long, before {rule}, after {rule}, op string, ts_ms long")
    d = dims.Dimensions(bootstrap, feed, config)
    kept = {r.id: dict(r.attrs) for r in d.current.collect()}
    assert kept == {"1": {"id": "1", "a": "x"}, "2": {"id": "2", "a": "y", "b": "z"}}
    applied = {r.id: dict(r.attrs) for r in d.current_with_deletes.collect()}
    assert applied == {"2": {"id": "2", "b": "z"}}
