"""Streaming forms equal the batch jobs, also when the stream is stopped and restarted."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoplane.plans import dims, trade, traffic
from shoplane.streaming import jobs as S


def split_feed(spark, root, name, offset, parts, out):
    """Write a feed as ``parts`` files by offset range (a replay of its arrival)."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    bounds = df.agg(F.min(offset), F.max(offset)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = f"{out}/part{i}"
        df.where((F.col(offset) >= lo + i * step) & (F.col(offset) < lo + (i + 1) * step)) \
          .coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def move_parts(spark, parts, folder):
    for i, p in enumerate(parts):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


def test_change_facts_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_feed(spark, sf0001, "db_changes", "change_offset", 4, f"{d}/parts")
    feed = f"{d}/feed"
    move_parts(spark, parts[:2], feed)
    dic = f"{sf0001}/base_dic.parquet"
    S.stream_change_facts(spark, feed, dic, f"{d}/out", f"{d}/ckpt").awaitTermination()
    move_parts(spark, parts[2:], feed)
    S.stream_change_facts(spark, feed, dic, f"{d}/out", f"{d}/ckpt").awaitTermination()
    batch = trade.shop_changes(spark, sf0001)
    for name in ["cart_adds", "coupon_claims", "registrations", "status_transitions"]:
        streamed = spark.read.parquet(f"{d}/out/{name}").drop("batch_id")
        expected = getattr(batch, name)
        assert streamed.exceptAll(expected).count() == 0, name
        assert expected.exceptAll(streamed).count() == 0, name


def sentinel_line(spark, root):
    """A made-up far-future page event of a made-up device: it moves the event-time
    watermark past every real event, so the stream releases and decides all of them."""
    top = spark.read.parquet(f"{root}/app_log.parquet").agg(
        F.max("log_offset").alias("o"), F.max("arrival_time").alias("a")).first()
    ts = 4102444800000  # 2100-01-01
    value = ('{"common":{"mid":"sentinel-device","is_new":"0"},'
             '"page":{"page_id":"home","during_time":1},"ts":%d}' % ts)
    return spark.createDataFrame([(top.o + 1, top.a, value)],
                                 "log_offset long, arrival_time timestamp, value string")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_traffic_split_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_feed(spark, sf0001, "app_log", "log_offset", 3, f"{d}/parts")
    feed = f"{d}/feed"
    move_parts(spark, parts[:2], feed)
    # A delay longer than any lag in the feed, so no event is too late to be ordered.
    S.stream_traffic_split(spark, feed, f"{d}/out", f"{d}/ckpt",
                           delay="30 days").awaitTermination()
    move_parts(spark, parts[2:], feed)
    sentinel_line(spark, sf0001).coalesce(1).write.mode("append").parquet(feed)
    S.stream_traffic_split(spark, feed, f"{d}/out", f"{d}/ckpt",
                           delay="30 days").awaitTermination()

    def streamed(name):
        return (spark.read.parquet(f"{d}/out/{name}").drop("batch_id")
                .where(F.coalesce(F.col("mid") != "sentinel-device", F.lit(True))))

    t = traffic.TrafficLog(spark.read.parquet(f"{sf0001}/app_log.parquet"))
    assert same_rows(streamed("split_traffic_log"), t.pages)
    assert same_rows(streamed("start_log_detail"), t.starts)
    assert same_rows(streamed("display_log_detail"), t.displays)
    assert same_rows(streamed("unique_visitor_detail"), t.unique_visitors)
    assert same_rows(streamed("bounce_detail"), t.bounces)


def test_dimension_stream_equals_batch(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = []
    for name in ["db_bootstrap", "db_changes"]:
        parts = split_feed(spark, sf0001, name, "change_offset", 2, f"{d}/{name}_parts")
        move_parts(spark, parts, f"{d}/{name}")
        feeds.append(f"{d}/{name}")
    S.stream_sync_dimensions(spark, feeds, f"{sf0001}/table_process.parquet", f"{d}/out",
                             f"{d}/ckpt").awaitTermination()
    norm = F.to_json(F.array_sort(F.map_entries("attrs")))
    streamed = S.read_dimension_snapshot(spark, f"{d}/out").select(
        "sink_table", "id", norm.alias("a"), "updated_ts")
    expected = dims.sync_dimensions(spark, sf0001).select(
        "sink_table", "id", norm.alias("a"), "updated_ts")
    assert streamed.exceptAll(expected).count() == 0
    assert expected.exceptAll(streamed).count() == 0
    kept = S.read_dimension_snapshot(spark, f"{d}/out", apply_deletes=True).select(
        "sink_table", "id", norm.alias("a"), "updated_ts")
    assert same_rows(kept, dims.sync_dimensions_apply_deletes(spark, sf0001).select(
        "sink_table", "id", norm.alias("a"), "updated_ts"))


def sentinel_change(spark, root):
    """A made-up change record of a made-up table, received far in the future: it moves the
    arrival-time watermark past every real record, so the stream emits all final rows."""
    top = spark.read.parquet(f"{root}/db_changes.parquet").agg(
        F.max("change_offset").alias("o")).first()
    value = ('{"database":"shop_db","table":"sentinel_table","type":"insert",'
             '"ts":4102444800,"data":{"id":1}}')
    return spark.createDataFrame([(top.o + 1, value)], "change_offset long, value string") \
        .select("change_offset", F.lit("2100-01-01 00:00:00").cast("timestamp")
                .alias("arrival_time"), "value")


def test_order_facts_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_feed(spark, sf0001, "db_changes", "change_offset", 3, f"{d}/parts")
    feed = f"{d}/feed"
    dic = f"{sf0001}/base_dic.parquet"
    move_parts(spark, parts[:2], feed)
    S.stream_order_facts(spark, feed, dic, f"{d}/out", f"{d}/ckpt").awaitTermination()
    move_parts(spark, parts[2:], feed)
    sentinel_change(spark, sf0001).coalesce(1).write.mode("append").parquet(feed)
    S.stream_order_facts(spark, feed, dic, f"{d}/out", f"{d}/ckpt").awaitTermination()
    batch = trade.shop_changes(spark, sf0001)

    def flat(df):
        return df.withColumn("old", F.to_json(F.array_sort(F.map_entries("old"))))

    assert same_rows(flat(S.read_order_wide_log(spark, f"{d}/out")), flat(batch.order_wide))
    for name, expected in [("order_placed_detail", batch.placed),
                           ("order_cancel_detail", batch.cancelled)]:
        assert same_rows(spark.read.parquet(f"{d}/out/{name}").drop("batch_id"), expected)


def test_payment_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    placed = trade.order_placed_detail(spark, sf0001)
    halves = placed.randomSplit([0.5, 0.5], seed=3)
    parts = split_feed(spark, sf0001, "db_changes", "change_offset", 2, f"{d}/parts")
    dic = f"{sf0001}/base_dic.parquet"

    def run():
        S.stream_payment_facts(spark, f"{d}/placed", f"{d}/feed", dic, f"{d}/out",
                               f"{d}/ckpt", delay="30 days").awaitTermination()

    halves[0].withColumn("batch_id", F.lit(0)).write.partitionBy("batch_id") \
        .parquet(f"{d}/placed")
    move_parts(spark, parts[:1], f"{d}/feed")
    run()
    halves[1].withColumn("batch_id", F.lit(1)).write.mode("append").partitionBy("batch_id") \
        .parquet(f"{d}/placed")
    move_parts(spark, parts[1:], f"{d}/feed")
    # A made-up placed line and a made-up payment far in the future move the watermark of both
    # inputs past every real row, so the join state is flushed.
    far = F.lit("2100-01-01 00:00:00").cast("timestamp")
    placed.limit(1).withColumn("id", F.lit(-1).cast("bigint")).withColumn("row_op_ts", far) \
        .withColumn("batch_id", F.lit(2)).write.mode("append").partitionBy("batch_id") \
        .parquet(f"{d}/placed")
    value = ('{"database":"shop_db","table":"payment_info","type":"update","ts":4102444800,'
             '"data":{"order_id":-2,"payment_type":"1101","payment_status":"1602"}}')
    top = spark.read.parquet(f"{sf0001}/db_changes.parquet").agg(F.max("change_offset")).first()[0]
    spark.createDataFrame([(top + 1, value)], "change_offset long, value string") \
        .select("change_offset", far.alias("arrival_time"), "value") \
        .coalesce(1).write.mode("append").parquet(f"{d}/feed")
    run()
    streamed = S.read_payment_log(spark, f"{d}/out")
    assert streamed.count() > 0
    assert same_rows(streamed, trade.payment_success_detail(spark, sf0001))


def test_keyword_window_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_feed(spark, sf0001, "app_log", "log_offset", 2, f"{d}/parts")
    feed = f"{d}/feed"

    def run():
        S.stream_keyword_window(spark, feed, f"{d}/out", f"{d}/ckpt",
                                delay="30 days").awaitTermination()

    move_parts(spark, parts[:1], feed)
    run()
    move_parts(spark, parts[1:], feed)
    sentinel_line(spark, sf0001).coalesce(1).write.mode("append").parquet(feed)
    run()
    streamed = spark.read.parquet(f"{d}/out")
    assert streamed.count() > 0
    assert same_rows(streamed, traffic.keyword_window(spark, sf0001))


def test_login_facts_stream_equals_batch_after_restart(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_feed(spark, sf0001, "app_log", "log_offset", 2, f"{d}/parts")
    feed = f"{d}/feed"

    def run():
        S.stream_login_facts(spark, feed, f"{d}/out", f"{d}/ckpt",
                             delay="30 days").awaitTermination()

    move_parts(spark, parts[:1], feed)
    run()
    move_parts(spark, parts[1:], feed)
    # The watermark follows login pages only, so the far-future row is a made-up login.
    sentinel = sentinel_line(spark, sf0001).withColumn(
        "value", F.regexp_replace("value", '"is_new":"0"', '"is_new":"0","uid":"sentinel-user"'))
    sentinel.coalesce(1).write.mode("append").parquet(feed)
    run()
    streamed = spark.read.parquet(f"{d}/out").where(F.col("uid") != "sentinel-user")
    assert streamed.count() > 0
    assert same_rows(streamed, traffic.returning_login_detail(spark, sf0001))


def test_dedup_with_expiry_stream(spark):
    from shoplane.streaming.expiry import dedup_with_expiry_stream

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up keyed rows: (key, time in ms after 2026-03-02 00:00 +08:00, offset).
    t0 = 1772380800000
    first = [("a", t0, 1), ("a", t0 + 3000, 2), ("a", t0 + 6000, 3), ("b", t0 + 1000, 4)]
    second = [("a", t0 + 12000, 5), ("a", t0 + 14000, 6), ("b", t0 + 1500, 7)]
    schema = "k string, t long, off long"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{d}/in")

    def run(refresh):
        stream = spark.readStream.schema(schema).parquet(f"{d}/in")
        out = dedup_with_expiry_stream(stream, ["k"], "t", "off", 5000, refresh, "1 hour")
        q = (out.writeStream.format("parquet").option("path", f"{d}/out_{refresh}")
             .option("checkpointLocation", f"{d}/ck_{refresh}").trigger(availableNow=True)
             .start())
        q.awaitTermination()

    for refresh in ["write", "access"]:
        run(refresh)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{d}/in")
    for refresh in ["write", "access"]:
        run(refresh)
    kept = {r: sorted(x.off for x in spark.read.parquet(f"{d}/out_{r}").collect())
            for r in ["write", "access"]}
    # write: a at 0 passes, 3000 blocked, 6000 passes (>= 0 + 5000), 12000 passes, 14000 not.
    assert kept["write"] == [1, 3, 4, 5]
    # access: 3000 renews to 8000, 6000 blocked and renews to 11000; 12000 passes.
    assert kept["access"] == [1, 4, 5]


def test_keep_latest_stream(spark):
    from shoplane.streaming.latest import keep_latest_stream

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = 1772380800000
    # Made-up versions of order lines: (line, version, offset, time in ms, value).
    first = [(1, 10, 1, t0, "a"), (1, 30, 2, t0 + 1000, "b"), (2, None, 3, t0 + 500, "c")]
    second = [(1, 20, 4, t0 + 2000, "d"), (2, 5, 5, t0 + 2500, "e"), (1, 30, 6, t0 + 3000, "f"),
              (3, 1, 7, t0 + 9_000_000, "sentinel")]
    schema = "line long, version long, off long, t long, v string"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{d}/in")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{d}/in")
        out = keep_latest_stream(stream, ["line"], ["version", "off"], "t", 5000, "1 second")
        (out.writeStream.format("parquet").option("path", f"{d}/out")
            .option("checkpointLocation", f"{d}/ck").trigger(availableNow=True).start()
            .awaitTermination())

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{d}/in")
    run()
    got = {r.line: r.v for r in spark.read.parquet(f"{d}/out").collect()}
    # Line 1: version 30 twice, the later arrival (offset 6) wins; line 2: 5 beats null.
    assert got == {1: "f", 2: "e"}


def test_traffic_segment_window_stream_equals_batch(spark, sf0001):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = traffic.TrafficLog(spark.read.parquet(f"{sf0001}/app_log.parquet"))
    facts = {"split_traffic_log": t.pages, "unique_visitor_detail": t.unique_visitors,
             "bounce_detail": t.bounces}
    for name, df in facts.items():
        for i, half in enumerate(df.randomSplit([0.5, 0.5], seed=2)):
            half.withColumn("batch_id", F.lit(i)).write.mode("append") \
                .partitionBy("batch_id").parquet(f"{d}/facts/{name}")

    def run():
        S.stream_traffic_segment_window(spark, f"{d}/facts", f"{d}/store", f"{d}/ckpt",
                                        delay="30 days").awaitTermination()

    run()
    # One made-up row per fact far in the future closes every real window.
    for name, df in facts.items():
        df.limit(1).withColumn("ts", F.lit(4102444800000)) \
            .withColumn("log_offset", F.lit(-1).cast("bigint")) \
            .withColumn("batch_id", F.lit(2)).write.mode("append") \
            .partitionBy("batch_id").parquet(f"{d}/facts/{name}")
    run()
    streamed = spark.read.parquet(f"{d}/store/traffic_segment_window")
    assert streamed.count() > 0
    assert same_rows(streamed, traffic.traffic_segment_window(spark, sf0001))
