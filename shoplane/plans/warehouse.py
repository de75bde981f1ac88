"""The whole warehouse as one restartable chain: raw topics -> landed typed feeds ->
dimension, fact and summary tables.

Steps run in dependency order. The expensive parses (the change topic and the initial load into
typed records, the behaviour log into repaired events) are landed once as Parquet tables; that
cuts the lineage, and every later table reads the landed copies (the typed changes are
partitioned by source table, so each fact job reads only its tables), concurrently with its
siblings. Each step writes its table and then a
completion marker; a restarted build skips the steps whose marker exists, so a lost executor
or a killed driver costs at most the step in flight. Outputs live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), in a run folder named by a fingerprint of the input
files and of the library's code, so new inputs and changed jobs are built anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.timefmt import day_of_time
from shoplane.plans import dims as dim_jobs
from shoplane.plans import materials, rollups, sensors, summaries
from shoplane.plans import traffic as traffic_jobs
from shoplane.plans.trade import ShopChanges
from shoplane.plans.traffic import TrafficLog
from shoplane.sources import changes, logs
from shoplane.sources.config import routing_rules
from shoplane.sources.landing import shared_folder
from shoplane.sources.tables import (BEHAVIOUR_LOG, BOOTSTRAP_FEED, CHANGE_FEED,
                                     CODE_DICTIONARY, MATERIAL_TAGS, ROUTING_CONFIG,
                                     SENSOR_NAMES, SENSOR_READINGS, read_table, table_path)

FEEDS = [BEHAVIOUR_LOG, CHANGE_FEED, BOOTSTRAP_FEED, ROUTING_CONFIG, CODE_DICTIONARY,
         MATERIAL_TAGS, SENSOR_READINGS, SENSOR_NAMES]
DONE_MARKER = "_BUILD_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """Hash of the feed files' paths, sizes and modification times (file metadata only)."""
    h = hashlib.sha1(root.encode())
    for name in FEEDS:
        path = table_path(root, name)
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def code_fingerprint(folder=None) -> str:
    """Hash of the Python modules below ``folder``, by default those of this library."""
    h = hashlib.sha1()
    for entry in sorted((folder or files("shoplane")).iterdir(), key=lambda e: e.name):
        if entry.is_dir():
            h.update(code_fingerprint(entry).encode())
        elif entry.name.endswith(".py"):
            h.update(entry.name.encode() + entry.read_bytes())
    return h.hexdigest()[:16]


Step = tuple[str, Callable[[], DataFrame], list[str] | None]


class WarehouseBuild:
    """One build of every table from the feeds under ``root`` into ``out``.

    The first layer parses the raw topics once: typed changes and initial load, repaired events,
    the quarantines and the routing rules. The next ones build what many tables need, each from
    the landed tables before it: the order-wide join, the dimension rows, visitors and bounces;
    then placed and cancelled lines; then paid lines and refund requests. The last layer builds
    all other facts and summaries from these. Steps
    of one layer read only landed tables, so they are independent and run as concurrent Spark
    jobs (``parallel`` at a time), which keeps the cluster busy while a small step is being
    scheduled.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, parallel: int = 4):
        self.spark = spark
        self.root = root
        self.out = out.rstrip("/")
        self.parallel = max(1, int(parallel))
        self.written: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def step(self, name: str, build: Callable[[], DataFrame],
             partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` as table ``name`` unless a previous run completed it."""
        target = self.path(name)
        if not _exists(self.spark, f"{target}/{DONE_MARKER}"):
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)
            _touch(self.spark, f"{target}/{DONE_MARKER}")
        return self.spark.read.parquet(target)

    def layer(self, steps: list[Step]) -> dict[str, DataFrame]:
        """Run independent steps concurrently; returns the written tables by name."""
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            futures = {name: pool.submit(self.step, name, build, parts)
                       for name, build, parts in steps}
            tables = {name: f.result() for name, f in futures.items()}
        self.written.extend(name for name, _, _ in steps)
        return tables

    def run(self) -> DataFrame:
        spark, root = self.spark, self.root
        lines = self.step("log_lines", lambda: logs.events_beside_dirty(
            read_table(spark, root, BEHAVIOUR_LOG)))
        events = lines.where(F.col("dirty").isNull()).drop("dirty")
        config = read_table(spark, root, ROUTING_CONFIG)
        landed = self.layer([
            ("changes_typed",
             lambda: changes.whole_records(read_table(spark, root, CHANGE_FEED)),
             ["table_name"]),
            ("bootstrap_typed",
             lambda: changes.whole_records(read_table(spark, root, BOOTSTRAP_FEED)),
             ["table_name"]),
            ("dirty_change_lines",
             lambda: changes.dirty_change_lines(read_table(spark, root, CHANGE_FEED)), None),
            ("events_repaired", lambda: traffic_jobs.repair_new_visitor(events), None),
            ("dirty_log_lines", lambda: lines.where(F.col("dirty").isNotNull())
             .select("dirty.*"), None),
            ("routing_rules_current", lambda: routing_rules(config), None),
        ])

        t = TrafficLog(repaired=landed["events_repaired"])
        c = ShopChanges(None, read_table(spark, root, CODE_DICTIONARY),
                        typed=landed["changes_typed"])
        # The two feeds never share a line, so their landed records together are the
        # de-duplicated records of both; dimensions fold them without parsing a feed again.
        records = (landed["changes_typed"].withColumn("from_bootstrap", F.lit(False))
                   .unionByName(landed["bootstrap_typed"]
                                .withColumn("from_bootstrap", F.lit(True))))
        d = dim_jobs.Dimensions(None, None, config, records=records)

        shared = self.layer([
            ("order_wide_detail", lambda: c.order_wide, None),
            ("sync_dimensions", lambda: d.current, ["sink_table"]),
            ("sync_dimensions_apply_deletes", lambda: d.current_with_deletes, ["sink_table"]),
            ("unique_visitor_detail", lambda: t.unique_visitors, None),
            ("bounce_detail", lambda: t.bounces, None),
        ])
        c.order_wide = shared["order_wide_detail"]
        t.unique_visitors, t.bounces = shared["unique_visitor_detail"], shared["bounce_detail"]
        d = dim_jobs.Dimensions(None, None, None, current=shared["sync_dimensions"])
        shared = self.layer([
            ("order_placed_detail", lambda: c.placed, None),
            ("order_cancel_detail", lambda: c.cancelled, None),
        ])
        c.placed, c.cancelled = shared["order_placed_detail"], shared["order_cancel_detail"]
        shared = self.layer([
            ("payment_success_detail", lambda: c.paid_lines, None),
            ("refund_request_detail", lambda: c.refund_requests, None),
        ])
        c.paid_lines = shared["payment_success_detail"]
        c.refund_requests = shared["refund_request_detail"]

        self.layer([
            # Behaviour facts and summaries.
            ("device_first_visit", lambda: traffic_jobs.known_first_visits_of(t), None),
            ("search_word_split", lambda: traffic_jobs.search_word_split_of(t), None),
            ("returning_login_detail", lambda: traffic_jobs.returning_login_detail_of(t), None),
            ("keyword_daily", lambda: traffic_jobs.keyword_daily_of(t), None),
            ("split_traffic_log", lambda: t.pages, None),
            ("start_log_detail", lambda: t.starts, None),
            ("display_log_detail", lambda: t.displays, None),
            ("action_log_detail", lambda: t.actions, None),
            ("error_log_detail", lambda: t.errors, None),
            ("search_keyword_tokens", lambda: t.keyword_tokens, None),
            ("keyword_window", lambda: traffic_jobs.keyword_window_of(t), None),
            ("traffic_segment_window", lambda: traffic_jobs.traffic_segment_window_of(t), None),
            ("traffic_segment_daily", lambda: traffic_jobs.traffic_segment_daily_of(t),
             ["day"]),
            ("home_detail_window", lambda: traffic_jobs.home_detail_window_of(t), None),
            ("login_window", lambda: traffic_jobs.login_window_of(t), None),
            ("device_daily_traffic", lambda: traffic_jobs.device_daily_traffic_of(t), None),
            # Trade facts.
            ("cart_add_detail", lambda: c.cart_adds, None),
            ("order_line_latest", lambda: c.latest_lines, None),
            ("order_status_transitions", lambda: c.status_transitions, None),
            ("refund_payment_detail", lambda: c.refund_payments(strict=False), None),
            ("refund_payment_detail_strict", lambda: c.refund_payments(strict=True), None),
            ("coupon_claim_detail", lambda: c.coupon_claims, None),
            ("coupon_order_detail", lambda: c.coupon_orders, None),
            ("coupon_payment_detail", lambda: c.coupon_payments, None),
            ("favorite_add_detail", lambda: c.favorite_adds, None),
            ("comment_detail", lambda: c.comments, None),
            ("registration_detail", lambda: c.registrations, None),
            # Trade summaries and rollups.
            ("cart_user_window", lambda: summaries.cart_user_window_of(c), None),
            ("payment_window", lambda: summaries.payment_window_of(c), None),
            ("order_window", lambda: summaries.order_window_of(c), None),
            ("registration_window", lambda: summaries.registration_window_of(c), None),
            ("order_line_lifecycle", lambda: rollups.order_line_lifecycle_of(c), None),
            ("coupon_lifecycle", lambda: rollups.coupon_lifecycle_of(c), None),
            ("user_first_order", lambda: rollups.user_first_order_of(c), None),
            ("user_daily_trade", lambda: rollups.user_daily_trade_of(c), None),
            ("sku_daily_interactions", lambda: rollups.sku_daily_interactions_of(t, c), None),
            # Side feeds.
            ("material_tag_rows", lambda: materials.material_tag_rows(spark, root), None),
            ("sensor_reading_rows", lambda: sensors.sensor_reading_rows(spark, root), None),
            ("sensor_name_rows", lambda: sensors.sensor_name_rows(spark, root), None),
            ("sensor_left_join", lambda: sensors.sensor_left_join(spark, root), None),
            ("sensor_retention_join", lambda: sensors.sensor_retention_join(spark, root), None),
            ("sensor_upsert_compact", lambda: sensors.sensor_upsert_compact(spark, root), None),
            # Tables that look dimensions up.
            ("dimension_sku_current", lambda: d.skus, None),
            ("dimension_user_current", lambda: d.users, None),
            ("sku_hierarchy", lambda: d.hierarchy, None),
            ("province_order_window", lambda: summaries.province_order_window_of(c, d), None),
            ("province_order_daily", lambda: summaries.province_order_daily_of(c, d), ["day"]),
            ("user_spu_order_window", lambda: summaries.user_spu_order_window_of(c, d), None),
            ("user_category_refund_window",
             lambda: summaries.user_category_refund_window_of(c, d), None),
            ("order_line_enriched", lambda: rollups.order_line_enriched_of(c, d)
             .withColumn("create_date", day_of_time("create_time")), ["create_date"]),
        ])
        return self.summary()

    def summary(self) -> DataFrame:
        """Row count of every written table, counted by Spark from the written files."""
        parts = [self.spark.read.parquet(self.path(n)).groupBy()
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count",
                         F.lit(self.path(n)).alias("path"))
                 for n in self.written]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def full_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build every table from the feeds under ``root``; returns (table_name, row_count, path).

    Re-running with unchanged inputs and code resumes: finished steps are skipped.
    """
    build = f"{input_fingerprint(spark, root)}-{code_fingerprint()}"
    out = f"{shared_folder(spark)}/warehouse/{build}"
    return WarehouseBuild(spark, root, out).run()
