"""The summary store: every version of the window summaries' rows, corrected as facts change.

Whenever the corrected facts of a feed change, the summaries are made anew from the current facts, and
only rows that are new, have other measures or are gone are written, each with the time of writing as
its version. Versions are UTC texts, which do not sort by time, so a reader orders them by the time
that they mean. A job that runs again after a failure replaces what its batch had written.

The summaries are read as a whole on each run, so this job suits reports that are refreshed every few
minutes or hours; what it writes grows with the changes alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.functions.timefmt import utc_text, utc_text_time
from shoplane.plans import summaries, traffic
from shoplane.plans.dims import Dimensions
from shoplane.plans.trade import ShopChanges
from shoplane.plans.traffic import TrafficLog
from shoplane.sources import changes, sinks
from shoplane.sources.config import routing_rules
from shoplane.sources.landing import landed
from shoplane.sources.tables import (BOOTSTRAP_FEED, ROUTING_CONFIG, read_table)
from shoplane.streaming.corrected import (BOUNCES, ORDER_FACTS, RECORD_FACTS, TRAFFIC_FACTS,
                                          no_changes, no_events, outdated, read_facts, start)
from shoplane.streaming.jobs import feed_stream

# What the names of counts and sums end in; all other columns name what a row is about.
MEASURES = ("_ct", "_count", "_sum", "_amount")
ROW_KEY = ["summary", "stt", "edt", "label_text"]

TRAFFIC_SUMMARIES = {
    "keyword_window": traffic.keyword_window_of,
    "traffic_segment_window": traffic.traffic_segment_window_of,
    "home_detail_window": traffic.home_detail_window_of,
    "login_window": traffic.login_window_of,
}
SHOP_SUMMARIES = {
    "registration_window": summaries.registration_window_of,
    "cart_user_window": summaries.cart_user_window_of,
    "payment_window": summaries.payment_window_of,
    "order_window": summaries.order_window_of,
}
NAMED_SUMMARIES = {
    "province_order_window": summaries.province_order_window_of,
    "user_spu_order_window": summaries.user_spu_order_window_of,
    "user_category_refund_window": summaries.user_category_refund_window_of,
}


def traffic_summaries(t: TrafficLog) -> dict[str, DataFrame]:
    return {name: make(t) for name, make in TRAFFIC_SUMMARIES.items()}


def trade_summaries(c: ShopChanges, d: Dimensions) -> dict[str, DataFrame]:
    return ({name: make(c) for name, make in SHOP_SUMMARIES.items()}
            | {name: make(c, d) for name, make in NAMED_SUMMARIES.items()})


def store_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of all summaries in one form: ``summary``, ``stt``, ``edt``, ``labels`` (name to text),
    ``measures`` (name to number) and ``label_text``, the labels as one text."""
    def as_map(names: list[str], kind: str):
        entries = [x for n in names for x in (F.lit(n), F.col(n).cast(kind))]
        return F.create_map(*entries).cast(f"map<string,{kind}>")

    made = None
    for name, rows in tables.items():
        measures = [c for c in rows.columns if c.endswith(MEASURES)]
        labels = sorted(set(rows.columns) - {"stt", "edt", *measures})
        rows = rows.select(F.lit(name).alias("summary"), "stt", "edt",
                           as_map(labels, "string").alias("labels"),
                           as_map(measures, "decimal(38,2)").alias("measures"))
        made = rows if made is None else made.unionByName(rows)
    return made.withColumn("label_text", F.to_json("labels", {"ignoreNullFields": "false"}))


def current_rows(versions: DataFrame) -> DataFrame:
    """The latest version of every row of the store, without those that were removed."""
    order = F.struct(utc_text_time("row_version").alias("time"), "batch_id")
    last = versions.groupBy(*ROW_KEY).agg(
        F.max_by(F.struct("labels", "measures"), order).alias("row"))
    return last.where("row.measures is not null").select(*ROW_KEY, "row.labels", "row.measures")


def write_changes(current: DataFrame, store: str, batch_id: int) -> None:
    """Write the versions that turn the store's rows into ``current``; a row that is gone gets one
    without measures."""
    spark = current.sparkSession
    versions = spark.createDataFrame([], current.schema).withColumns(
        {"row_version": F.lit(""), "batch_id": F.lit(0)})
    if batch_id:
        versions = spark.read.parquet(store).where(F.col("batch_id") < batch_id)
    def measures(side: str):
        return F.sort_array(F.map_entries(f"{side}.measures"))

    now, old = current.alias("now"), current_rows(versions).alias("old")
    both = now.join(old, [F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ROW_KEY], "full")
    changed = both.where(~measures("now").eqNullSafe(measures("old"))).select(
        *[F.coalesce(f"now.{c}", f"old.{c}").alias(c) for c in [*ROW_KEY, "labels"]], "now.measures",
        utc_text(F.current_timestamp()).alias("row_version"))
    sinks.write_summary(changed, store, batch_id)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return current_rows(spark.read.parquet(store))


def store_summaries(spark: SparkSession, facts: str, tables: Callable[[], dict[str, DataFrame]],
                    store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``store`` equal to the summaries that ``tables()`` makes, whenever the corrected facts
    below ``facts`` change."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(store_rows(tables()), store, batch_id)

    return start(feed_stream(spark, f"{facts}/touched"), write_batch, checkpoint, trigger)


def store_traffic_summaries(spark: SparkSession, facts: str, store: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keyword, segment, key-page and login windows of the corrected traffic facts."""
    empty = no_events(spark)

    def tables() -> dict[str, DataFrame]:
        old = outdated(spark, facts)

        def fact(name: str, like: DataFrame) -> DataFrame:
            return landed(read_facts(spark, facts, name, like.schema, old), name)

        log = no_events(spark)
        log.pages = log.pages_as_sent = fact("split_traffic_log", empty.pages)
        log.unique_visitors = fact("unique_visitor_detail", empty.unique_visitors)
        log.bounces = fact(BOUNCES, empty.bounces)
        return traffic_summaries(log)

    return store_summaries(spark, facts, tables, store, checkpoint, trigger)


def store_trade_summaries(spark: SparkSession, facts: str, root: str, store: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Registration, cart, payment, order, province, product and refund windows of the corrected trade
    facts. Names come from the dimensions as known by then: the initial load and the routing rules
    below ``root``, and the landed changes; a row whose names change is written anew."""
    empty = no_changes(spark)
    made = ORDER_FACTS | RECORD_FACTS
    uses = {"order_placed_detail": "placed", "payment_success_detail": "paid_lines",
            "refund_request_detail": "refund_requests", "cart_add_detail": "cart_adds",
            "registration_detail": "registrations"}

    def tables() -> dict[str, DataFrame]:
        shop, old = no_changes(spark), outdated(spark, facts)
        for name, attribute in uses.items():
            setattr(shop, attribute, landed(
                read_facts(spark, facts, name, made[name](empty).schema, old), name))
        rules = routing_rules(read_table(spark, root, ROUTING_CONFIG))
        routed = spark.read.parquet(f"{facts}/records").join(
            rules.select(F.col("source_table").alias("table_name")), "table_name", "left_semi")
        records = changes.distinct_records(routed).unionByName(
            changes.change_records(read_table(spark, root, BOOTSTRAP_FEED)))
        return trade_summaries(shop, Dimensions(None, None, read_table(spark, root, ROUTING_CONFIG),
                                                records=records).landed())

    return store_summaries(spark, facts, tables, store, checkpoint, trigger)
