"""Streamed facts that late records correct.

No watermark drops a record here. Each micro-batch lands its records, finds what they touch (an
order with all its lines, or one day of one device), makes the facts of just that anew from all
landed records, and writes them as JSON messages. A message counts as long as no later batch has
touched its scope, so late, repeated and reordered records lead to the facts that a batch job finds
over the whole feeds, and a batch that is run again after a failure writes the same messages again.

Folders below ``out``: the landed records, ``messages`` (``fact``, ``scope``, ``value``) and
``touched`` (the scopes that each batch made anew), all partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplane.functions.values import typed_field
from shoplane.plans.trade import ShopChanges
from shoplane.plans.traffic import (BOUNCE_TIMEOUT_MS, TrafficLog, first_visit_day,
                                    with_repaired_flag)
from shoplane.sources import changes, logs, sinks
from shoplane.sources.dictionary import bounded_broadcast
from shoplane.sources.landing import landed
from shoplane.streaming.jobs import AVAILABLE_NOW, feed_stream

# Facts of one order's records, and facts of single records.
ORDER_FACTS = {
    "order_wide_detail": lambda c: c.order_wide,
    "order_placed_detail": lambda c: c.placed,
    "order_cancel_detail": lambda c: c.cancelled,
    "payment_success_detail": lambda c: c.paid_lines,
    "refund_request_detail": lambda c: c.refund_requests,
    "refund_payment_detail": lambda c: c.refund_payments(),
}
RECORD_FACTS = {
    "cart_add_detail": lambda c: c.cart_adds,
    "coupon_claim_detail": lambda c: c.coupon_claims,
    "coupon_order_detail": lambda c: c.coupon_orders,
    "coupon_payment_detail": lambda c: c.coupon_payments,
    "favorite_add_detail": lambda c: c.favorite_adds,
    "comment_detail": lambda c: c.comments,
    "registration_detail": lambda c: c.registrations,
}
TRAFFIC_FACTS = {
    "split_traffic_log": lambda t: t.pages,
    "start_log_detail": lambda t: t.starts,
    "display_log_detail": lambda t: t.displays,
    "action_log_detail": lambda t: t.actions,
    "error_log_detail": lambda t: t.errors,
    "unique_visitor_detail": lambda t: t.unique_visitors,
}
BOUNCES = "bounce_detail"

# Most days of devices, and outdated scopes, that are broadcast to the lines and messages.
MAX_BROADCAST_DAYS = 4_000_000
MAX_BROADCAST_SCOPES = 4_000_000

# Where each table keeps the id of its order, and of its order line.
ORDER_ID = {"order_info": "id", "order_detail": "order_id", "payment_info": "order_id",
            "order_refund_info": "order_id", "refund_payment": "order_id"}
LINE_ID = {"order_detail": "id", "order_detail_activity": "order_detail_id",
           "order_detail_coupon": "order_detail_id"}


def messages(facts: dict[str, DataFrame], scope: str) -> DataFrame:
    """Facts as JSON messages of the scope that their column ``scope`` names."""
    made = None
    for name, rows in facts.items():
        rows = rows.select(F.lit(name).alias("fact"), F.col(scope).cast("string").alias("scope"),
                           F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
                            .alias("value"))
        made = rows if made is None else made.unionByName(rows)
    return made


def outdated(spark: SparkSession, out: str) -> DataFrame:
    """(scope, batch_id) of the messages that a later batch has made anew. Most scopes are made once,
    so these are few beside the messages, which stay where they are read."""
    touched = spark.read.parquet(f"{out}/touched").groupBy("scope").agg(
        F.collect_set("batch_id").alias("batches")).where(F.size("batches") > 1)
    old = touched.select("scope", F.explode(F.array_except(
        "batches", F.array(F.array_max("batches")))).alias("batch_id"))
    return bounded_broadcast(landed(old, "outdated"), MAX_BROADCAST_SCOPES)


def read_facts(spark: SparkSession, out: str, fact: str, schema: StructType,
               old: DataFrame | None = None) -> DataFrame:
    """The current rows of one fact, read back from its messages. Who reads several facts gives the
    :func:`outdated` scopes, so that they are found once."""
    rows = spark.read.parquet(f"{out}/messages").where(F.col("fact") == fact)
    valid = rows.join(outdated(spark, out) if old is None else old, ["scope", "batch_id"], "left_anti")
    return valid.select(F.from_json("value", schema).alias("row")).select("row.*")


def no_events(spark: SparkSession) -> TrafficLog:
    """A behaviour log without events, whose facts have the columns of any other's."""
    lines = spark.createDataFrame([], "log_offset long, value string")
    return TrafficLog(repaired=with_repaired_flag(logs.parse_events(lines).withColumn(
        "first_visit_day", F.lit(None).cast("date"))))


def no_changes(spark: SparkSession) -> ShopChanges:
    """A change feed without records."""
    codes = spark.createDataFrame([], "dic_code string, dic_name string")
    lines = spark.createDataFrame([], "change_offset long, value string")
    return ShopChanges(None, codes, typed=changes.parse_records(lines))


def start(feed: DataFrame, write_batch, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (feed.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).foreachBatch(write_batch).start())


def id_of(where: dict[str, str]):
    """The id that a record's table keeps in the field that ``where`` names."""
    made = F.lit(None).cast("bigint")
    for table, field in where.items():
        made = F.when(F.col("table_name") == table, typed_field(F.col("data"), field, "id")
                      ).otherwise(made)
    return made


# ---------------------------------------------------------------- shop database

def correct_trade_facts(spark: SparkSession, feed: str, dictionary: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Order, payment, refund, cart, coupon, favourite, review and registration facts of the change
    feed, corrected by every record of their order, however late it arrives."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = changes.parse_records(logs.with_digest(batch), ("_digest",))
        sinks.write_summary(lines.withColumns({"order": id_of(ORDER_ID), "line": id_of(LINE_ID)}),
                            f"{out}/records", batch_id)
        known = spark.read.parquet(f"{out}/records").where(
            (F.col("batch_id") <= batch_id) & (F.col("database") == changes.SHOP_DATABASE))
        new = known.where(F.col("batch_id") == batch_id)
        order_lines = known.where("table_name = 'order_detail' and order is not null")
        orders = landed(new.select("order").unionByName(
            order_lines.join(new.where("order is null").select("line"), "line", "left_semi")
            .select("order")).where("order is not null").distinct(), "touched-orders")

        held = known.where("order is not null").join(orders, "order", "left_semi")
        beside = known.where("order is null and line is not null").join(
            order_lines.join(orders, "order", "left_semi").select("line"), "line", "left_semi")
        single = known.where("order is null and line is null").join(
            new.where("order is null and line is null").select("_digest"), "_digest", "left_semi")
        touched = landed(held.unionByName(beside).unionByName(single), "touched-records", ("table_name",))
        once, repeated = logs.split_repeats(touched, "_digest")
        records = changes.distinct_records(repeated)
        current = ShopChanges(None, spark.read.parquet(dictionary), typed=landed(
            once.select(records.columns).unionByName(records), "touched-changes", ("table_name",)))
        current.order_wide = landed(current.order_wide, "touched-order-wide")
        made = messages({n: f(current).withColumn("_scope", F.concat(F.lit("order "), "order_id"))
                         for n, f in ORDER_FACTS.items()}, "_scope").unionByName(
            messages({n: f(current) for n, f in RECORD_FACTS.items()}, "change_offset"))
        sinks.write_summary(made, f"{out}/messages", batch_id, partition_by=["fact"])
        sinks.write_summary(orders.select(F.concat(F.lit("order "), "order").alias("scope")).unionByName(
            touched.where("order is null").select(F.col("change_offset").cast("string").alias("scope"))),
            f"{out}/touched", batch_id)

    return start(feed_stream(spark, feed), write_batch, checkpoint, trigger)


# ---------------------------------------------------------------- behaviour log

def touched_days(days: DataFrame, batch_id: int) -> DataFrame:
    """The days of devices that a batch touches, from (mid, day, first event, times of the first and the
    last page, batch_id).

    A batch touches the days of its events and, where it moves a device's first visit, all days of that
    device. A page that comes ``BOUNCE_TIMEOUT_MS`` or later counts as none, so the day before is
    touched, too, only where its last page and the next one are closer. ``written`` is false for days
    that are only read, as such a next page of a touched day is there.
    """
    own = days.where(F.col("batch_id") == batch_id).select(F.col("mid").alias("_mid")).distinct()
    days = days.join(own, days["mid"].eqNullSafe(own["_mid"]), "left_semi")
    known = days.groupBy("mid", "day").agg(
        F.min("first").alias("first"), F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.max(F.col("batch_id") == batch_id).alias("new"),
        F.min(F.when(F.col("batch_id") < batch_id, F.col("first"))).alias("old_first"))
    device = Window.partitionBy("mid")
    later = device.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    earlier = device.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    visit = [first_visit_day(f["ts"], f["is_new"])
             for f in (F.min("first").over(device), F.min("old_first").over(device))]
    has_page = F.col("first_page").isNotNull()
    next_day = F.first(F.when(has_page, F.struct("first_page", "new")), ignorenulls=True).over(later)
    marked = known.select(
        "mid", "day", "first_page", "last_page", visit[0].alias("first_visit_day"),
        (F.col("new") | ~visit[0].eqNullSafe(visit[1])
         | F.coalesce(next_day["new"] & is_near("last_page", next_day["first_page"]), F.lit(False)))
        .alias("written"))
    previous = F.last(F.when(has_page, F.struct("last_page", "written")), ignorenulls=True).over(earlier)
    return marked.withColumn("read", F.coalesce(
        previous["written"] & is_near(previous["last_page"], "first_page"), F.lit(False))).where(
        "written or read").select("mid", "day", "first_visit_day", "written")


def is_near(page, next_page):
    """Whether the next page comes early enough to keep a page from bouncing."""
    return F.try_subtract(next_page, page) < BOUNCE_TIMEOUT_MS


def correct_traffic_facts(spark: SparkSession, feed: str, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Page, start, display, action, error, visitor and bounce facts of the behaviour log, with the
    new-visitor flag repaired, corrected by every event of the device, however late it arrives.

    A device's events are read and written day by day, so one with very many events costs a batch no
    more than the days that the batch touches.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = logs.parse_events(logs.with_digest(batch), ("_digest",))
        sinks.write_summary(lines.withColumn("date", F.coalesce(F.col("day").cast("string"), F.lit("none"))),
                            f"{out}/events", batch_id, partition_by=["date"])
        known = spark.read.parquet(f"{out}/events").where(F.col("batch_id") <= batch_id)
        first = F.min(F.struct("ts", "log_offset", "is_new")).alias("first")
        page_time = F.when(F.col("has_page"), F.col("ts"))
        sinks.write_summary(known.where(F.col("batch_id") == batch_id).groupBy("mid", "day").agg(
            first, F.min(page_time).alias("first_page"), F.max(page_time).alias("last_page")),
            f"{out}/device_days", batch_id)
        scope = landed(touched_days(spark.read.parquet(f"{out}/device_days")
                                    .where(F.col("batch_id") <= batch_id), batch_id), "touched-days")

        s = bounded_broadcast(scope, MAX_BROADCAST_DAYS).select(F.col("mid").alias("_mid"), F.col("day").alias("_day"), "first_visit_day",
                         "written", F.coalesce(F.col("day").cast("string"), F.lit("none")).alias("_date"))
        held = landed(known.join(s, known["mid"].eqNullSafe(s["_mid"]) & (known["date"] == s["_date"]))
                      .drop("_mid", "_day", "_date", "date", "batch_id"), "touched-lines")
        once, repeated = logs.split_repeats(held, "_digest")
        events = landed(with_repaired_flag(once.drop("_digest").unionByName(
            logs.distinct_events(repeated))), "touched-events")
        written = events.where("written")
        current = TrafficLog(repaired=written.drop("written"))
        facts = {name: make(current) for name, make in TRAFFIC_FACTS.items()}
        facts[BOUNCES] = TrafficLog(repaired=events.drop("written")).bounces.join(
            written.select("log_offset"), "log_offset", "left_semi")
        sinks.write_summary(messages(facts, "log_offset"), f"{out}/messages", batch_id,
                            partition_by=["fact"])
        sinks.write_summary(held.where("written").select(F.col("log_offset").cast("string").alias("scope")),
                            f"{out}/touched", batch_id)

    return start(feed_stream(spark, feed), write_batch, checkpoint, trigger)
