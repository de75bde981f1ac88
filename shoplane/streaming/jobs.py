"""Streaming jobs.

Each function starts one Structured Streaming query and returns it. ``trigger`` is a dict of
``DataStreamWriter.trigger`` keywords (default ``availableNow``: process what is there, then
stop); ``checkpoint`` is the query's checkpoint folder, below the cluster's shared checkpoint
root. Restarting a function with the same checkpoint resumes from the saved offsets.

Repeated feed lines are dropped with ``dropDuplicatesWithinWatermark`` (state is kept for the
``horizon``), recognised by their position in an event-time order (the per-device sequence), or
made harmless by keyed upsert logs; events later than the watermark delay are dropped, as in
any event-time stream. The batch jobs in :mod:`shoplane.plans` are the exact, whole-history
form, and the streaming forms equal them for every row within the delay.

Chains: raw feeds -> typed changes, change facts, order-wide rows, placed and cancelled lines,
traffic facts (pages, starts, displays, actions, errors, visitors, bounces), daily first logins;
landed facts -> paid lines, window summaries in the summary store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.functions.text import explode_keywords
from shoplane.functions.timefmt import seconds_to_time
from shoplane.functions.values import MONEY, typed_field, typed_fields
from shoplane.operators.joins import dictionary_lookup, enrich
from shoplane.operators.selection import is_login_page, is_search_page, select_changes
from shoplane.operators.windows import WINDOW_SIZE, window_aggregate
from shoplane.plans.dims import routed_records, typed_dimension
from shoplane.plans.sensors import name_rows_of, reading_rows_of
from shoplane.plans.trade import (LINE_SPEC, ORDER_SPEC, ORDER_WIDE_COLUMNS, ORDER_WIDE_KEY,
                                  ORDER_WIDE_SCHEMA, PAID_LINE_SCHEMA, PAYMENT_JOIN_SECONDS,
                                  PAYMENT_ORDER, ShopChanges, cancelled_lines_of,
                                  paid_line_columns, placed_lines_of, successful_payments)
from shoplane.plans.traffic import (PAGE_COLUMNS, RETURNING_GAP_DAYS, SEGMENT, SEGMENT_MEASURES,
                                    TrafficLog, segment_measure_rows)
from shoplane.sources import changes, logs, sinks
from shoplane.sources.config import routing_rules
from shoplane.sources.dictionary import code_names
from shoplane.streaming.daily import daily_firsts_stream
from shoplane.streaming.devices import device_sequence, unpack

AVAILABLE_NOW = {"availableNow": True}

# Delays of the event-time watermarks, and the horizon of line de-duplication.
WINDOW_DELAY = "2 seconds"
DEDUP_HORIZON = "1 day"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A file stream over one feed folder, with the feed's own schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **options) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or AVAILABLE_NOW))


# ---------------------------------------------------------------- change feed

def land_change_feed(spark: SparkSession, feed: str, out: str, checkpoint: str,
                     trigger: dict | None = None, horizon: str = DEDUP_HORIZON
                     ) -> StreamingQuery:
    """Land distinct typed change records partitioned by source table (exactly-once file
    sink). Use :func:`quarantine_change_lines` for the lines that do not parse."""
    raw = feed_stream(spark, feed)
    lines = (raw.withWatermark("arrival_time", horizon)
                .dropDuplicatesWithinWatermark(["value"]))
    records = changes.parse_records(lines)
    return (_start(records, checkpoint, trigger)
            .format("parquet").partitionBy("table_name").option("path", out)
            .outputMode("append").start())


def quarantine_change_lines(spark: SparkSession, feed: str, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Every change line that is not a valid record, with its text."""
    dirty = changes.dirty_change_lines(feed_stream(spark, feed))
    return _start(dirty, checkpoint, trigger).format("parquet").option("path", out).start()


STREAMED_CHANGE_FACTS = ["cart_adds", "coupon_claims", "coupon_orders", "coupon_payments",
                         "favorite_adds", "comments", "registrations", "status_transitions"]


def stream_change_facts(spark: SparkSession, feed: str, dictionary: str, out: str,
                        checkpoint: str, trigger: dict | None = None,
                        horizon: str = DEDUP_HORIZON) -> StreamingQuery:
    """Single-record facts of the change feed (cart adds, coupons, favourites, reviews,
    registrations, status changes), one folder each under ``out``.

    Each micro-batch replaces only its own ``batch_id`` partition, so a replay after a failure
    writes the same files again: no loss, no duplicates.
    """
    raw = feed_stream(spark, feed)
    lines = (raw.withWatermark("arrival_time", horizon)
                .dropDuplicatesWithinWatermark(["value"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = changes.parse_records(batch.select("change_offset", "value")).persist()
        facts = ShopChanges(None, spark.read.parquet(dictionary), typed=records)
        for name in STREAMED_CHANGE_FACTS:
            sinks.write_summary(getattr(facts, name), f"{out}/{name}", batch_id)
        records.unpersist()

    return _start(lines, checkpoint, trigger).foreachBatch(write_batch).start()


# How long a line waits for later changes of its order (in arrival time), and how far apart
# the records of one order transaction (line, order insert, activity, coupon) may arrive.
ORDER_UPDATE_RETENTION = "7 days"
TRANSACTION_SPREAD = "1 day"


def order_wide_stream(records: DataFrame, names: DataFrame,
                      retention: str = ORDER_UPDATE_RETENTION,
                      spread: str = TRANSACTION_SPREAD) -> DataFrame:
    """The order-wide join on a stream of typed shop records that carry ``arrival_time``
    (watermarked).

    Lines are first left-joined to their activity and coupon records, which arrive with them
    (within ``spread``); a line without one is emitted null-padded once the watermark has
    passed that bound, never retracted. The result is inner-joined to every insert and update
    of the line's order that arrives from ``spread`` before the line until ``retention``
    after it: the join state keeps each line that long for late order changes, and each order
    change for ``spread``.
    """
    bound = F.expr(f"INTERVAL {spread}")
    keep = F.expr(f"INTERVAL {retention}")
    data = F.col("data")
    lines = (select_changes(records, "order_detail", ["insert"])
             .select(*typed_fields(data, LINE_SPEC), F.col("arrival_time").alias("_l_at")))
    lines = dictionary_lookup(lines, names, "source_type", "source_type_name")
    lines = lines.withColumnRenamed("source_type", "source_type_id")
    acts = (select_changes(records, "order_detail_activity", ["insert"])
            .select(typed_field(data, "order_detail_id", "id").alias("_a_line"),
                    typed_field(data, "id", "id").alias("order_detail_activity_id"),
                    typed_field(data, "activity_id", "id").alias("activity_id"),
                    typed_field(data, "activity_rule_id", "id").alias("activity_rule_id"),
                    F.col("arrival_time").alias("_a_at")))
    cpns = (select_changes(records, "order_detail_coupon", ["insert"])
            .select(typed_field(data, "order_detail_id", "id").alias("_c_line"),
                    typed_field(data, "id", "id").alias("order_detail_coupon_id"),
                    typed_field(data, "coupon_id", "id").alias("coupon_id"),
                    typed_field(data, "coupon_use_id", "id").alias("coupon_use_id"),
                    F.col("arrival_time").alias("_c_at")))
    orders = (select_changes(records, "order_info", ["insert", "update"])
              .select(typed_field(data, "id", "id").alias("_o_id"),
                      *typed_fields(data, ORDER_SPEC), "type", "old",
                      seconds_to_time("ts").alias("row_op_ts"),
                      F.col("change_offset").alias("order_change_offset"),
                      F.col("arrival_time").alias("_o_at")))
    with_act = lines.join(acts, (F.col("id") == F.col("_a_line"))
                          & F.col("_a_at").between(F.col("_l_at") - bound,
                                                   F.col("_l_at") + bound), "left")
    with_cpn = with_act.join(cpns, (F.col("id") == F.col("_c_line"))
                             & F.col("_c_at").between(F.col("_l_at") - bound,
                                                      F.col("_l_at") + bound), "left")
    wide = with_cpn.join(orders, (F.col("order_id") == F.col("_o_id"))
                         & F.col("_o_at").between(F.col("_l_at") - bound,
                                                  F.col("_l_at") + keep), "inner")
    return wide.select(*ORDER_WIDE_COLUMNS)


def stream_order_facts(spark: SparkSession, feed: str, dictionary: str, out: str,
                       checkpoint: str, trigger: dict | None = None,
                       horizon: str = DEDUP_HORIZON,
                       retention: str = ORDER_UPDATE_RETENTION,
                       spread: str = TRANSACTION_SPREAD) -> StreamingQuery:
    """Order-wide rows of the change stream, and their placed and cancelled lines.

    ``out/order_wide_detail`` is a keyed upsert log: ``key`` is the JSON of (line id, order
    change offset, activity and coupon record ids), ``value`` the row; rows are final when
    written (Spark holds a null-padded row until its bound has passed instead of retracting
    it), so compacting the log by key gives the order-wide table. The placed and cancelled
    lines are plain facts. Every output replaces only its micro-batch's partition, so a batch
    replayed after a failure rewrites the same rows, and the checkpoint keeps the join state.
    """
    raw = feed_stream(spark, feed)
    lines = (raw.withWatermark("arrival_time", horizon)
                .dropDuplicatesWithinWatermark(["value"]))
    records = (changes.parse_records(lines.select("change_offset", "arrival_time", "value"),
                                     keep=("arrival_time",))
               .where(F.col("database") == F.lit(changes.SHOP_DATABASE)))
    names = code_names(spark.read.parquet(dictionary))
    wide = order_wide_stream(records, names, retention, spread)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log = sinks.upsert_log(batch, ORDER_WIDE_KEY, ["row_op_ts", "order_change_offset"])
        sinks.write_summary(log, f"{out}/order_wide_detail", batch_id)
        sinks.write_summary(placed_lines_of(batch), f"{out}/order_placed_detail", batch_id)
        sinks.write_summary(cancelled_lines_of(batch), f"{out}/order_cancel_detail", batch_id)
        batch.unpersist()

    return _start(wide, checkpoint, trigger).foreachBatch(write_batch).start()


def read_order_wide_log(spark: SparkSession, out: str) -> DataFrame:
    """The order-wide table: the compacted upsert log written by :func:`stream_order_facts`."""
    log = spark.read.parquet(f"{out}/order_wide_detail").drop("batch_id")
    return sinks.compact_upsert_log(log, ORDER_WIDE_SCHEMA)


def fact_stream(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a fact folder written by one of the streaming fact jobs (its files
    are partitioned by ``batch_id``); new micro-batch partitions are picked up as they land."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)


# How late (in event time) a placed line or a payment may arrive and still be matched.
PAYMENT_DELAY = "6 hours"


def stream_payment_facts(spark: SparkSession, placed: str, feed: str, dictionary: str,
                         out: str, checkpoint: str, trigger: dict | None = None,
                         delay: str = PAYMENT_DELAY) -> StreamingQuery:
    """Paid lines as an upsert log keyed by ``order_detail_id``.

    The landed placed-line facts (``placed``, as :func:`stream_order_facts` writes them) are
    joined to successful payments of the change stream whose commit time is within 905 seconds
    of the order's, a stream-stream interval join whose state Spark drops once the watermark
    (``delay`` behind the latest event time) has passed the bound. Every match is written with
    its sequence (payment time and offset, then activity and coupon); compacting the log by key
    keeps the latest payment of each line, and a repeated line or fact file only rewrites an
    entry with the same key and sequence. The exactly-once file sink and the checkpoint make a
    restart resume without loss or duplicates.
    """
    bound = F.expr(f"INTERVAL {PAYMENT_JOIN_SECONDS} SECONDS")
    lines = (fact_stream(spark, placed).drop("batch_id")
             .withWatermark("row_op_ts", delay))
    records = (changes.parse_records(feed_stream(spark, feed).select("change_offset", "value"))
               .where(F.col("database") == F.lit(changes.SHOP_DATABASE)))
    pays = (successful_payments(records, code_names(spark.read.parquet(dictionary)))
            .withColumn("_p_time", F.timestamp_seconds("_p_ts"))
            .withWatermark("_p_time", delay))
    matched = lines.join(pays, (F.col("order_id") == F.col("_p_order"))
                         & F.col("_p_time").between(F.col("row_op_ts") - bound,
                                                    F.col("row_op_ts") + bound), "inner")
    rows = matched.select(*paid_line_columns(), "_p_ts", "_p_offset")
    log = sinks.upsert_log(rows.drop("_p_ts", "_p_offset"), ["order_detail_id"],
                           PAYMENT_ORDER, source=rows)
    return (_start(log, checkpoint, trigger).format("parquet").option("path", out)
            .outputMode("append").start())


def read_payment_log(spark: SparkSession, out: str) -> DataFrame:
    """The paid lines: the compacted upsert log written by :func:`stream_payment_facts`."""
    return sinks.compact_upsert_log(spark.read.parquet(out), PAID_LINE_SCHEMA)


def stream_province_order_window(spark: SparkSession, placed: str, dimensions: Callable[[],
                                 DataFrame], store: str, checkpoint: str,
                                 trigger: dict | None = None, delay: str = "1 hour"
                                 ) -> StreamingQuery:
    """Distinct orders and order amount per province per 10-second window, from the landed
    placed-line facts (``placed``, as :func:`stream_order_facts` writes them), appended to the
    summary store ``store`` once the watermark on ``create_time`` closes each window.

    A line counts once (a replayed fact file is dropped by line id); distinct orders are the
    size of the window's order-id set, the streaming form of a distinct count. Province names
    are joined when the window is final, from ``dimensions()`` -- the current dimension rows
    (``sink_table``, ``id``, ``attrs``), read again for every micro-batch so renamed
    provinces are seen. Each micro-batch replaces only its own partition of the store.
    """
    lines = (fact_stream(spark, placed)
             .where(F.col("create_time").isNotNull())
             .withWatermark("create_time", delay)
             .dropDuplicatesWithinWatermark(["id"]))
    windows = (lines.groupBy(F.window("create_time", WINDOW_SIZE).alias("_w"), "province_id")
               .agg(F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"),
                    F.sum(F.coalesce("split_total_amount", F.lit(0).cast(MONEY)))
                     .cast(MONEY).alias("order_amount"))
               .select(F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"),
                       "province_id", "order_count", "order_amount"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        provinces = (typed_dimension(dimensions(), "dim_base_province",
                                     {"id": "bigint", "name": "string"})
                     .select("id", F.col("name").alias("province_name")))
        named = enrich(batch, provinces, "province_id").select(
            "stt", "edt", "province_id", "province_name", "order_count", "order_amount")
        sinks.write_summary(named, f"{store}/province_order_window", batch_id)

    return (_start(windows, checkpoint, trigger).outputMode("append")
            .foreachBatch(write_batch).start())


# ---------------------------------------------------------------- behaviour log

# Delay of the event-time watermark of the per-device sequence: how late an event may arrive
# and still be ordered into its device's history.
SEQUENCE_DELAY = "1 hour"

SPLIT_OUTPUTS = {"split_traffic_log": "pages", "start_log_detail": "starts",
                 "display_log_detail": "displays", "action_log_detail": "actions",
                 "error_log_detail": "errors"}


def device_sequence_stream(raw: DataFrame, delay: str = SEQUENCE_DELAY) -> DataFrame:
    """Events of a log stream released per device in event-time order, with the repaired
    new-visitor flag, plus the visitor and bounce facts (see :mod:`shoplane.streaming.devices`).
    """
    lines = raw.select("log_offset", "value",
                       logs.line_digest(F.col("value")).alias("vhash"))
    events = logs.parse_events(lines, keep=("vhash",))
    return device_sequence(events, delay)


def stream_traffic_split(spark: SparkSession, feed: str, out: str, checkpoint: str,
                         trigger: dict | None = None, delay: str = SEQUENCE_DELAY
                         ) -> StreamingQuery:
    """Split the behaviour log into page, start, display, action and error outputs with the
    repaired new-visitor flag, and write the unique-visitor and bounce facts.

    Each output is a folder under ``out``; each micro-batch replaces only its own
    ``batch_id`` partition, so a batch replayed after a failure rewrites the same rows, and the
    checkpoint resumes the feed from its saved offsets with the device state intact.
    """
    raw = feed_stream(spark, feed)
    sequence = device_sequence_stream(raw, delay)
    payload_schema = logs.parse_events(
        raw.select("log_offset", "value")).drop("log_offset", "is_new").schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = unpack(batch, payload_schema).persist()
        events = rows.where(F.col("kind") == "event").drop("kind")
        t = TrafficLog(repaired=events)
        for name, attr in SPLIT_OUTPUTS.items():
            sinks.write_summary(getattr(t, attr), f"{out}/{name}", batch_id)
        visitors = rows.where(F.col("kind") == "visitor").select("day", *PAGE_COLUMNS)
        sinks.write_summary(visitors, f"{out}/unique_visitor_detail", batch_id)
        bounces = rows.where(F.col("kind") == "bounce").select(*PAGE_COLUMNS)
        sinks.write_summary(bounces, f"{out}/bounce_detail", batch_id)
        rows.unpersist()

    return _start(sequence, checkpoint, trigger).foreachBatch(write_batch).start()


def quarantine_log_lines(spark: SparkSession, feed: str, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Every behaviour-log line that is not an event, with its text."""
    dirty = logs.dirty_log_lines(feed_stream(spark, feed))
    return _start(dirty, checkpoint, trigger).format("parquet").option("path", out).start()


def stream_keyword_window(spark: SparkSession, feed: str, out: str, checkpoint: str,
                          trigger: dict | None = None, delay: str = WINDOW_DELAY
                          ) -> StreamingQuery:
    """Keyword counts per 10-second window, emitted when the watermark closes the window."""
    raw = feed_stream(spark, feed)
    ts = F.get_json_object("value", "$.ts").try_cast("bigint")
    timed = (raw.withColumn("_t", F.timestamp_millis(ts)).where(F.col("_t").isNotNull())
                .withWatermark("_t", delay)
                .dropDuplicatesWithinWatermark(["value"]))
    events = logs.parse_events(timed, keep=("_t",))
    searches = events.where(F.col("has_page") & is_search_page() & F.col("item").isNotNull())
    tokens = explode_keywords(searches, "item", ["_t"])
    counts = (tokens.groupBy(F.window("_t", "10 seconds").alias("w"), "keyword")
              .agg(F.count(F.lit(1)).alias("keyword_count"))
              .select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"),
                      F.lit("search").alias("source"), "keyword", "keyword_count"))
    return (_start(counts, checkpoint, trigger).format("parquet").option("path", out)
            .outputMode("append").start())


def stream_login_facts(spark: SparkSession, feed: str, out: str, checkpoint: str,
                       trigger: dict | None = None, delay: str = SEQUENCE_DELAY
                       ) -> StreamingQuery:
    """Each user's first login of each day, flagged when the previous login day is 8 or more
    days earlier, from the behaviour-log stream (exactly-once file sink).

    Login pages are ordered per user in event time by :mod:`shoplane.streaming.daily`, so the
    facts equal the batch job for every login within the watermark ``delay``. A repeated line
    has the same time as its first copy and is never the first of its day.
    """
    events = logs.parse_events(feed_stream(spark, feed).select("log_offset", "value"))
    logins = events.where(F.col("has_page") & is_login_page())
    firsts = daily_firsts_stream(logins, "uid", "ts", "log_offset",
                                 ["log_offset", "uid", "ts"], delay)
    returning = (F.col("prev_day").isNotNull()
                 & (F.datediff("day", "prev_day") >= RETURNING_GAP_DAYS))
    facts = firsts.select("log_offset", "uid", "day", "ts",
                          F.col("prev_day").alias("prev_login_day"),
                          F.coalesce(returning, F.lit(False)).alias("is_returning"))
    return (_start(facts, checkpoint, trigger).format("parquet").option("path", out)
            .outputMode("append").start())


def stream_cart_user_window(spark: SparkSession, cart_adds: str, store: str, checkpoint: str,
                            trigger: dict | None = None, delay: str = SEQUENCE_DELAY
                            ) -> StreamingQuery:
    """Daily-unique cart users per 10-second window, from the landed cart-add facts
    (``cart_adds``, as :func:`stream_change_facts` writes them), into the summary store.

    Each user's first cart add of a day (by operate time, else create time, then offset) is
    found by :mod:`shoplane.streaming.daily` once the watermark has passed it; every micro-batch
    writes the counts of the firsts it released, per window, as its own partition of
    ``store/cart_user_window``. A window whose firsts were released over several micro-batches
    has one partial row per batch; :func:`read_window_store` adds them up. The count of users on
    their first day ever rides along as ``cart_add_new_uu_ct``.
    """
    adds = fact_stream(spark, cart_adds)
    timed = adds.select("user_id", "change_offset",
                        F.unix_millis(F.coalesce("operate_time", "create_time")).alias("_ms"))
    firsts = daily_firsts_stream(timed, "user_id", "_ms", "change_offset", ["change_offset"],
                                 delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = window_aggregate(
            batch.withColumn("_t", F.timestamp_millis("time")), "_t", [],
            [F.count(F.lit(1)).alias("cart_add_uu_ct"),
             F.count_if(F.col("prev_day").isNull()).alias("cart_add_new_uu_ct")])
        sinks.write_summary(counts, f"{store}/cart_user_window", batch_id)

    return _start(firsts, checkpoint, trigger).foreachBatch(write_batch).start()


def read_window_store(spark: SparkSession, path: str, measures: list[str]) -> DataFrame:
    """Window rows of the summary store with their per-batch partial counts added up."""
    rows = spark.read.parquet(path)
    return (rows.groupBy("stt", "edt")
                .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


def stream_traffic_segment_window(spark: SparkSession, facts: str, store: str,
                                  checkpoint: str, trigger: dict | None = None,
                                  delay: str = SEQUENCE_DELAY) -> StreamingQuery:
    """Visitors, sessions, page views, time on page and bounces per segment and 10-second
    window, from the page, visitor and bounce facts that :func:`stream_traffic_split` lands
    under ``facts``, appended to the summary store once the watermark closes each window.

    Each fact stream is watermarked on its own event time before the union, so the slowest
    one (bounces are decided last) holds the windows open; a replayed fact file is dropped by
    its offset.
    """
    def facts_of(name: str) -> DataFrame:
        return (fact_stream(spark, f"{facts}/{name}")
                .withColumn("_t", F.timestamp_millis("ts"))
                .withWatermark("_t", delay)
                .dropDuplicatesWithinWatermark(["log_offset"]))

    rows = segment_measure_rows(facts_of("split_traffic_log"), facts_of("unique_visitor_detail"),
                                facts_of("bounce_detail"), keep=("_t",))
    windows = window_aggregate(rows, "_t", SEGMENT,
                               [F.sum(m).alias(m) for m in SEGMENT_MEASURES])
    return (_start(windows, checkpoint, trigger).format("parquet")
            .option("path", f"{store}/traffic_segment_window").outputMode("append").start())


# ---------------------------------------------------------------- dimensions

def _latest_snapshot(spark: SparkSession, root: str, before: int) -> str | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < before and (best is None or n > best):
                best = n
    return None if best is None else f"{root.rstrip('/')}/batch={best:012d}"


# Snapshot cells that are not columns: the key's latest record type, and its latest delete.
ROW_CELL = "__row__"
DELETE_CELL = "__delete__"


def stream_sync_dimensions(spark: SparkSession, feeds: list[str], config: str, out: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert every dimension table from the change stream, routed by the live rules.

    Each micro-batch loads the rules first, folds its records into the previous snapshot of
    per-column cells and writes a complete new snapshot (``out/cells/batch=<id>``), so a
    replayed batch rewrites the same snapshot. The current dimension rows are
    :func:`read_dimension_snapshot` of the latest snapshot. ``feeds`` are the initial-load and
    change feed folders, read as one stream.
    """
    raw = None
    for f in feeds:
        s = feed_stream(spark, f).select("change_offset", "value")
        raw = s if raw is None else raw.unionByName(s)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rules = routing_rules(spark.read.parquet(config))
        records = changes.change_records(batch.select("change_offset", "value"))
        routed = routed_records(records, rules)
        keyed = routed.where(F.col("id").isNotNull())
        deleted = F.when(F.col("type") == "delete", F.create_map(F.lit(DELETE_CELL), "type"))
        cells = keyed.select(
            "sink_table", "id", "ts", "change_offset",
            F.explode(F.map_concat("cells", F.create_map(F.lit(ROW_CELL), "type"), F.coalesce(
                deleted, F.create_map().cast("map<string,string>")))).alias("field", "value"))
        prev = _latest_snapshot(spark, f"{out}/cells", batch_id)
        if prev:
            cells = cells.unionByName(spark.read.parquet(prev))
        folded = (cells.groupBy("sink_table", "id", "field")
                  .agg(F.max(F.struct("ts", "change_offset", "value")).alias("_v"))
                  .select("sink_table", "id", "field", F.col("_v.ts").alias("ts"),
                          F.col("_v.change_offset").alias("change_offset"),
                          F.col("_v.value").alias("value")))
        sinks.write_snapshot(folded, f"{out}/cells", batch_id)

    return _start(raw, checkpoint, trigger).foreachBatch(write_batch).start()


def read_dimension_snapshot(spark: SparkSession, out: str, apply_deletes: bool = False
                            ) -> DataFrame:
    """Current dimension rows (sink_table, id, attrs, updated_ts) of the latest snapshot.

    With ``apply_deletes`` a key whose latest record is a delete has no row, and a key deleted
    earlier keeps only the columns written after its latest delete.
    """
    latest = _latest_snapshot(spark, f"{out}/cells", 1 << 62)
    cells = spark.read.parquet(latest)
    key = ["sink_table", "id"]
    rows = cells.where(F.col("field") == ROW_CELL)
    values = cells.where(~F.col("field").isin(ROW_CELL, DELETE_CELL))
    if apply_deletes:
        rows = rows.where(F.col("value") != "delete")
        deleted = cells.where(F.col("field") == DELETE_CELL).select(
            *key, F.struct("ts", "change_offset").alias("_deleted"))
        values = (values.join(deleted, key, "left")
                  .where(F.col("_deleted").isNull()
                         | (F.struct("ts", "change_offset") > F.col("_deleted"))))
    rows = rows.select(*key, F.col("ts").alias("updated_ts"))
    attrs = (values.groupBy(*key)
             .agg(F.map_from_entries(F.collect_list(F.struct("field", "value")))
                  .alias("attrs")))
    return (rows.join(attrs, ["sink_table", "id"], "left")
                .select("sink_table", "id",
                        F.coalesce("attrs", F.create_map().cast("map<string,string>"))
                         .alias("attrs"), "updated_ts"))


# ---------------------------------------------------------------- sensors

SENSOR_JOIN_SECONDS = 10
SENSOR_ROW = ("reading_offset bigint, id string, vc double, id0 string, name string, "
              "name_offset bigint")


def stream_sensor_upsert_log(spark: SparkSession, readings: str, names: str, out: str,
                             checkpoint: str, trigger: dict | None = None,
                             delay: str = "10 seconds") -> StreamingQuery:
    """Readings left-joined to names within 10 seconds, written as a keyed upsert log.

    Spark emits the null-padded row of an unmatched reading only once the watermark has passed,
    so the log holds final rows and needs no retractions; :func:`compact_sensor_log` reads it
    back as the last row per sensor id.
    """
    r = (reading_rows_of(feed_stream(spark, readings))
         .select(F.col("line_offset").alias("reading_offset"), "id", "vc",
                 F.col("ts").alias("reading_ts"), F.timestamp_seconds("ts").alias("rt"))
         .withWatermark("rt", delay))
    n = (name_rows_of(feed_stream(spark, names))
         .select(F.col("line_offset").alias("name_offset"), F.col("id").alias("id0"), "name",
                 F.col("ts").alias("name_ts"), F.timestamp_seconds("ts").alias("nt"))
         .withWatermark("nt", delay))
    bound = F.expr(f"INTERVAL {SENSOR_JOIN_SECONDS} SECONDS")
    joined = r.join(n, (r["id"] == n["id0"]) & (n["nt"] >= r["rt"] - bound)
                    & (n["nt"] <= r["rt"] + bound), "left")
    row = joined.select("reading_offset", "id", "vc", "id0", "name", "name_offset",
                        "reading_ts", "name_ts")
    log = sinks.upsert_log(row.drop("reading_ts", "name_ts"), ["id"],
                           ["reading_ts", "name_ts", "reading_offset", "name_offset"],
                           source=row)
    return (_start(log, checkpoint, trigger).format("parquet").option("path", out)
            .outputMode("append").start())


def compact_sensor_log(spark: SparkSession, out: str) -> DataFrame:
    """The compacted sensor upsert log: the last row per sensor id."""
    return sinks.compact_upsert_log(spark.read.parquet(out), SENSOR_ROW)
