"""Behaviour-log jobs: split the log into facts, repair the new-visitor flag, daily visitors,
bounces, searches and their summaries.

Pipeline::

    app_log -> distinct events -> is_new repaired per device -> page | start output
                                                             -> displays, actions, errors
    pages -> unique visitors (first entry page per device and day)
          -> bounces (entry page followed by another entry or by nothing within 10 s)
          -> search keywords, login pages
    -> 10-second and daily summaries

Skew: one device can send a large share of the log. Per-device answers are aggregations
(partial, map-side) joined back on the device key, and the "next page" of a bounce is found
inside (device, time bucket) partitions, so no task ever holds a whole device.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.text import explode_keywords, explode_words
from shoplane.functions.timefmt import day_of_millis, millis_to_time
from shoplane.operators.selection import is_entry_page, is_login_page, is_search_page
from shoplane.operators.sequence import (fill_forward, first_per_group, with_next,
                                         with_previous_day)
from shoplane.operators.silence import let_through
from shoplane.operators.windows import union_measures, window_aggregate, window_count
from shoplane.sources import logs
from shoplane.sources.dictionary import bounded_broadcast
from shoplane.sources.landing import landed
from shoplane.sources.tables import BEHAVIOUR_LOG, read_table

COMMON = ["mid", "uid", "ar", "ba", "ch", "is_new", "md", "os", "vc"]
PAGE_COLUMNS = (["log_offset"] + COMMON
                + ["page_id", "last_page_id", "item", "item_type", "source_type",
                   "during_time", "ts"])

# A bounce: the next page of the device comes this many milliseconds or more after the entry.
BOUNCE_TIMEOUT_MS = 10_000
# Width of the time buckets that split one device's pages when looking for the next page.
NEXT_PAGE_BUCKET_MS = 600_000
# After an alert, further errors of the app version raise none for a day.
ALERT_SILENCE_MS = 86_400_000
# One app version can report a third of all errors, so its time buckets are short.
ERROR_BUCKET_MS = 60_000
# Most devices whose first-visit days are broadcast, so that their events stay where they are.
MAX_BROADCAST_DEVICES = 4_000_000
# A returning user: previous login day at least this many days earlier.
RETURNING_GAP_DAYS = 8


def device_first_visit_of(events: DataFrame) -> DataFrame:
    """First event of each device (null mid is one device of its own) and its first-visit day:
    the event's day when it was sent with ``is_new = '1'``, else the day before."""
    first = first_per_group(events.select("mid", "ts", "log_offset", "is_new"),
                            ["mid"], ["ts", "log_offset"], ["is_new"])
    return first.select(
        "mid",
        F.col("ts").alias("first_ts"),
        F.col("is_new").alias("first_is_new"),
        first_visit_day(F.col("ts"), F.col("is_new")).alias("first_visit_day"),
    )


def first_visit_day(ts: Column, is_new: Column) -> Column:
    """First-visit day of a device whose first event came at ``ts`` with this flag."""
    return F.date_sub(day_of_millis(ts), F.when(is_new == "1", 0).otherwise(1))


def repair_new_visitor(events: DataFrame) -> DataFrame:
    """Add ``is_new_raw`` (as sent) and repair ``is_new``: a '1' on any day other than the
    device's first-visit day becomes '0'; other values stay."""
    first = bounded_broadcast(landed(device_first_visit_of(events).select(
        F.col("mid").alias("_fmid"), "first_visit_day"), "first-visits"), MAX_BROADCAST_DEVICES)
    joined = events.join(first, events["mid"].eqNullSafe(first["_fmid"]), "left")
    return with_repaired_flag(joined.drop("_fmid"))


def with_repaired_flag(events: DataFrame) -> DataFrame:
    """``is_new`` as sent becomes ``is_new_raw``; a '1' off the ``first_visit_day`` becomes '0'."""
    off_day = (F.col("is_new") == "1") & (F.col("day") != F.col("first_visit_day"))
    return (events.withColumn("is_new_raw", F.col("is_new"))
                  .withColumn("is_new", F.when(off_day, F.lit("0")).otherwise(F.col("is_new"))))


class TrafficLog:
    """The behaviour-log facts derived from one raw log DataFrame (lazily, sharing lineage)."""

    def __init__(self, raw: DataFrame | None = None, repaired: DataFrame | None = None):
        if raw is None and repaired is None:
            raise ValueError("give the raw log or already repaired events")
        self.raw = raw
        self._repaired = repaired

    @cached_property
    def events(self) -> DataFrame:
        if self.raw is None:
            return (self._repaired.withColumn("is_new", F.col("is_new_raw"))
                    .drop("is_new_raw", "first_visit_day"))
        return logs.events(self.raw)

    @cached_property
    def repaired(self) -> DataFrame:
        if self._repaired is not None:
            return self._repaired
        # The repair and the facts built on it read the events several times.
        return repair_new_visitor(landed(logs.whole_events(self.raw), "events"))

    @cached_property
    def pages(self) -> DataFrame:
        """Page output: one row per page event, without err, displays and actions."""
        return self.repaired.where(F.col("has_page")).select(*PAGE_COLUMNS)

    @cached_property
    def pages_as_sent(self) -> DataFrame:
        """Page events for jobs that do not need the repaired new-visitor flag."""
        return self.events.where(F.col("has_page"))

    @cached_property
    def page_events(self) -> DataFrame:
        """Page events with their arrays and error flag, for the detail outputs."""
        return self.repaired.where(F.col("has_page"))

    @cached_property
    def starts(self) -> DataFrame:
        """Start output: one row per start event, ``start`` as JSON text."""
        return (self.repaired.where(F.col("has_start"))
                    .select("log_offset", *COMMON, "start", "ts"))

    @cached_property
    def displays(self) -> DataFrame:
        """One row per impression of a page event."""
        return (self.page_events
                .select("log_offset", *COMMON, "page_id", "ts",
                        F.posexplode("displays").alias("_i", "_d"))
                .select("log_offset",
                        (F.col("_i") + 1).cast("int").alias("display_index"),
                        F.col("_d.display_type").alias("display_type"),
                        F.col("_d.item").alias("item"),
                        F.col("_d.item_type").alias("item_type"),
                        F.col("_d.pos_id").alias("pos_id"),
                        F.col("_d.order").alias("display_order"),
                        *COMMON, "page_id", "ts"))

    @cached_property
    def actions(self) -> DataFrame:
        """One row per action of a page event, timed by the action's own ``ts``."""
        return (self.page_events
                .select("log_offset", *COMMON, "page_id",
                        F.posexplode("actions").alias("_i", "_a"))
                .select("log_offset",
                        (F.col("_i") + 1).cast("int").alias("action_index"),
                        F.col("_a.action_id").alias("action_id"),
                        F.col("_a.item").alias("item"),
                        F.col("_a.item_type").alias("item_type"),
                        *COMMON, "page_id",
                        F.col("_a.ts").alias("ts")))

    @cached_property
    def errors(self) -> DataFrame:
        """Events (start or page) that report a client error; ``is_new`` as sent."""
        return (self.events.where(F.col("has_err"))
                .select("log_offset", "mid", "uid", "is_new",
                        F.when(F.col("has_start"), "start").otherwise("page").alias("kind"),
                        F.when(F.col("has_start"), F.lit(None)).otherwise(F.col("page_id"))
                         .alias("page_id"),
                        F.col("err_code").alias("error_code"),
                        F.col("err_msg").alias("msg"),
                        "ts"))

    @cached_property
    def pages_with_next(self) -> DataFrame:
        """Pages of known devices with their next page (ts, entry flag) in (ts, offset) order,
        plus per-page impression, action and error counts."""
        known = (self.page_events.where(F.col("mid").isNotNull())
                 .select(*PAGE_COLUMNS,
                         is_entry_page().alias("is_entry"),
                         F.when(F.col("displays").isNotNull(), F.size("displays"))
                          .otherwise(0).cast("bigint").alias("display_ct"),
                         F.when(F.col("actions").isNotNull(), F.size("actions"))
                          .otherwise(0).cast("bigint").alias("action_ct"),
                         F.col("has_err").cast("bigint").alias("error_ct")))
        return with_next(known, ["mid"], ["ts", "log_offset"], ["ts", "is_entry"],
                         bucket=F.floor(F.col("ts") / F.lit(NEXT_PAGE_BUCKET_MS)))

    @cached_property
    def bounces(self) -> DataFrame:
        """Entry pages that bounce: no next page, the next page is an entry, or it comes
        ``BOUNCE_TIMEOUT_MS`` or later."""
        p = self.pages_with_next
        bounced = (F.col("is_entry")
                   & (~F.col("next_exists")
                      | (F.col("next_ts") - F.col("ts") >= F.lit(BOUNCE_TIMEOUT_MS))
                      | F.col("next_is_entry")))
        return p.where(bounced).select(*PAGE_COLUMNS)

    @cached_property
    def unique_visitors(self) -> DataFrame:
        """First entry page of each known device per day."""
        entries = (self.pages.where(F.col("mid").isNotNull() & is_entry_page())
                   .withColumn("day", day_of_millis("ts")))
        first = first_per_group(entries, ["mid", "day"], ["ts", "log_offset"])
        return first.select("day", *PAGE_COLUMNS)

    @cached_property
    def search_pages(self) -> DataFrame:
        return self.pages_as_sent.where(is_search_page())

    @cached_property
    def keyword_tokens(self) -> DataFrame:
        """One row per keyword token of a search: log_offset, position, keyword, mid, ts."""
        searches = self.search_pages.where(F.col("item").isNotNull())
        tokens = explode_keywords(searches, "item", ["log_offset", "mid", "ts"])
        return tokens.select("log_offset", "position", "keyword", "mid", "ts")

    @cached_property
    def daily_logins(self) -> DataFrame:
        """First login page of each user per day, with the previous login day."""
        logins = (self.pages_as_sent.where(is_login_page())
                  .withColumn("day", day_of_millis("ts")))
        first = first_per_group(logins.select("uid", "day", "ts", "log_offset"),
                                ["uid", "day"], ["ts", "log_offset"])
        daily = with_previous_day(first, "uid", "day", "prev_login_day")
        returning = (F.col("prev_login_day").isNotNull()
                     & (F.datediff("day", "prev_login_day") >= RETURNING_GAP_DAYS))
        return daily.withColumn("is_returning", F.coalesce(returning, F.lit(False)))


def _log(spark: SparkSession, root: str) -> TrafficLog:
    return TrafficLog(read_table(spark, root, BEHAVIOUR_LOG))


# ---------------------------------------------------------------- detail jobs

def split_traffic_log(spark: SparkSession, root: str) -> DataFrame:
    """Page output of the split behaviour log (is_new repaired; err and arrays removed)."""
    return _log(spark, root).pages


def start_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """App-start events with the repaired new-visitor flag."""
    return _log(spark, root).starts


def display_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per product impression on a page."""
    return _log(spark, root).displays


def action_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per user action on a page, timed by the action."""
    return _log(spark, root).actions


def error_log_detail(spark: SparkSession, root: str) -> DataFrame:
    """Events reporting a client error, kept whole."""
    return _log(spark, root).errors


def error_alerts_of(t: TrafficLog) -> DataFrame:
    """One row per alert: an app version's first error, and each first one a day or more after the
    version's last alert, with the errors up to the next alert."""
    errors = landed(t.events.where(F.col("has_err")).select(
        "vc", "ts", "log_offset", "mid", F.col("err_code").alias("error_code")), "errors")
    alerts = let_through(errors, ["vc"], "ts", "log_offset", ALERT_SILENCE_MS, ERROR_BUCKET_MS)
    marked = errors.join(alerts.select("log_offset", F.struct("log_offset", "ts").alias("alert")),
                         "log_offset", "left")
    told = fill_forward(marked, ["vc"], ["ts", "log_offset"], "alert",
                        F.floor(F.col("ts") / F.lit(ERROR_BUCKET_MS)))
    return told.groupBy("alert", "vc").agg(
        F.count(F.lit(1)).alias("error_ct"), F.countDistinct("mid").alias("device_ct"),
        F.countDistinct("error_code").alias("code_ct")).select(
        "alert.log_offset", "vc", "alert.ts", "error_ct", "device_ct", "code_ct")


def error_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Client-error alerts per app version, silenced for a day after each, with the errors that each
    one stands for."""
    return error_alerts_of(_log(spark, root))


def dirty_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined behaviour-log lines with their text."""
    return logs.dirty_log_lines(read_table(spark, root, BEHAVIOUR_LOG))


def new_visitor_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its raw and repaired new-visitor flag."""
    r = _log(spark, root).repaired
    return r.select("log_offset", "mid", "ts", "day", "is_new_raw", "is_new")


def known_first_visits_of(t: TrafficLog) -> DataFrame:
    return device_first_visit_of(t.events).where(F.col("mid").isNotNull())


def device_first_visit(spark: SparkSession, root: str) -> DataFrame:
    """First-visit day of each known device."""
    return known_first_visits_of(_log(spark, root))


def unique_visitor_detail(spark: SparkSession, root: str) -> DataFrame:
    """Daily unique-visitor fact: each device's first entry page per day."""
    return _log(spark, root).unique_visitors


def bounce_detail(spark: SparkSession, root: str) -> DataFrame:
    """Entry pages that bounce."""
    return _log(spark, root).bounces


def session_detail_of(t: TrafficLog) -> DataFrame:
    """Sessions of known devices: an entry page and all pages up to the device's next one. Every page
    gets its session's entry page from the pages before it."""
    pages = t.pages_as_sent.where(F.col("mid").isNotNull()).select(
        "log_offset", "mid", "uid", "page_id", "during_time", "ts",
        F.when(is_entry_page(), F.col("log_offset")).alias("entry"))
    pages = fill_forward(pages, ["mid"], ["ts", "log_offset"], "entry",
                         F.floor(F.col("ts") / F.lit(NEXT_PAGE_BUCKET_MS)))
    order = F.struct("ts", "log_offset")
    path = F.array_sort(F.collect_list(F.struct("ts", "log_offset", "page_id")))
    return pages.where(F.col("entry").isNotNull()).groupBy("mid", "entry").agg(
        F.min_by("uid", F.when(F.col("uid").isNotNull(), order)).alias("uid"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("page_ct"),
        F.sum(F.coalesce("during_time", F.lit(0))).alias("dur_sum"),
        F.transform(path, lambda p: p["page_id"]).alias("path")).select(
        F.col("entry").alias("log_offset"), "mid", "uid", "start_ts", "end_ts", "page_ct", "dur_sum",
        "path")


def traffic_session_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every visit to the shop as one row: who came, for how long, and the path of pages."""
    return session_detail_of(_log(spark, root))


def search_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of every search, one row per token occurrence."""
    return _log(spark, root).keyword_tokens


def search_word_split_of(t: TrafficLog) -> DataFrame:
    return explode_words(t.search_pages, "item", ["log_offset"])


def search_word_split(spark: SparkSession, root: str) -> DataFrame:
    """Search text split on single spaces, keeping searches without words."""
    return search_word_split_of(_log(spark, root))


def returning_login_detail_of(t: TrafficLog) -> DataFrame:
    return t.daily_logins.select("log_offset", "uid", "day", "ts", "prev_login_day",
                                 "is_returning")


def returning_login_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first login per day, flagged when returning after 8 or more days."""
    return returning_login_detail_of(_log(spark, root))


# ---------------------------------------------------------------- summaries

def keyword_window_of(t: TrafficLog) -> DataFrame:
    tokens = t.keyword_tokens.withColumn("_t", millis_to_time("ts"))
    counted = window_count(tokens, "_t", ["keyword"], "keyword_count")
    return counted.select("stt", "edt", F.lit("search").alias("source"), "keyword",
                          "keyword_count")


def keyword_window(spark: SparkSession, root: str) -> DataFrame:
    """Search keyword counts per 10-second window."""
    return keyword_window_of(_log(spark, root))


def keyword_daily_of(t: TrafficLog) -> DataFrame:
    return (t.keyword_tokens.groupBy(day_of_millis("ts").alias("day"), "keyword")
             .agg(F.count(F.lit(1)).alias("keyword_count")))


def keyword_daily(spark: SparkSession, root: str) -> DataFrame:
    """Search keyword counts per +08:00 day."""
    return keyword_daily_of(_log(spark, root))


SEGMENT = ["vc", "ch", "ar", "is_new"]
SEGMENT_MEASURES = ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"]


def segment_measure_rows(pages: DataFrame, visitors: DataFrame, bounces: DataFrame,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Page, unique-visitor and bounce facts as one set of measure rows per segment, so that
    one aggregation sums them (``keep`` columns ride along)."""
    page_rows = pages.select(*SEGMENT, "ts", *keep,
                             F.lit(1).cast("bigint").alias("pv_ct"),
                             is_entry_page().cast("bigint").alias("sv_ct"),
                             F.coalesce(F.col("during_time"), F.lit(0)).cast("bigint")
                              .alias("dur_sum"))
    uv = visitors.select(*SEGMENT, "ts", *keep, F.lit(1).cast("bigint").alias("uv_ct"))
    uj = bounces.select(*SEGMENT, "ts", *keep, F.lit(1).cast("bigint").alias("uj_ct"))
    return union_measures([page_rows, uv, uj], SEGMENT_MEASURES)


def segment_facts(t: TrafficLog) -> DataFrame:
    """Pages, unique visitors and bounces as one stream of measure rows per segment."""
    return segment_measure_rows(t.pages, t.unique_visitors, t.bounces)


def traffic_segment_window_of(t: TrafficLog) -> DataFrame:
    facts = segment_facts(t).withColumn("_t", millis_to_time("ts"))
    return window_aggregate(facts, "_t", SEGMENT,
                            [F.sum(m).alias(m) for m in SEGMENT_MEASURES])


def traffic_segment_window(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, sessions, page views, time on page and bounces per segment and window."""
    return traffic_segment_window_of(_log(spark, root))


def traffic_segment_daily_of(t: TrafficLog) -> DataFrame:
    facts = segment_facts(t)
    return (facts.groupBy(day_of_millis("ts").alias("day"), *SEGMENT)
                 .agg(*[F.sum(m).alias(m) for m in SEGMENT_MEASURES]))


def traffic_segment_daily(spark: SparkSession, root: str) -> DataFrame:
    """The segment measures per +08:00 day."""
    return traffic_segment_daily_of(_log(spark, root))


KEY_PAGES = ("home", "good_detail")


def home_detail_window_of(t: TrafficLog) -> DataFrame:
    viewed = (t.pages_as_sent.where(F.col("mid").isNotNull() & F.col("page_id").isin(*KEY_PAGES))
              .select("mid", "page_id", "ts", "log_offset", day_of_millis("ts").alias("day")))
    first = first_per_group(viewed, ["mid", "page_id", "day"], ["ts", "log_offset"])
    first = first.withColumn("_t", millis_to_time("ts"))
    return window_aggregate(first, "_t", [], [
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct"),
    ])


def home_detail_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily-unique devices on the home and product-detail pages per window."""
    return home_detail_window_of(_log(spark, root))


def login_window_of(t: TrafficLog) -> DataFrame:
    daily = t.daily_logins.withColumn("_t", millis_to_time("ts"))
    return window_aggregate(daily, "_t", [], [
        F.count(F.lit(1)).alias("uu_ct"),
        F.count_if(F.col("is_returning")).alias("back_ct"),
    ])


def login_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily-unique and returning logged-in users per window."""
    return login_window_of(_log(spark, root))


def device_daily_traffic_of(t: TrafficLog) -> DataFrame:
    pages = t.pages_with_next
    bounced = (F.col("is_entry")
               & (~F.col("next_exists")
                  | (F.col("next_ts") - F.col("ts") >= F.lit(BOUNCE_TIMEOUT_MS))
                  | F.col("next_is_entry")))
    page_rows = pages.select("mid", "ts",
                             F.lit(1).cast("bigint").alias("pv_ct"),
                             F.col("is_entry").cast("bigint").alias("sv_ct"),
                             bounced.cast("bigint").alias("uj_ct"),
                             F.coalesce(F.col("during_time"), F.lit(0)).cast("bigint")
                              .alias("dur_sum"),
                             "display_ct", "action_ct", "error_ct")
    start_rows = (t.repaired.where(F.col("has_start") & F.col("mid").isNotNull())
                  .select("mid", "ts", F.col("has_err").cast("bigint").alias("error_ct")))
    measures = ["pv_ct", "sv_ct", "uj_ct", "dur_sum", "display_ct", "action_ct", "error_ct"]
    rows = union_measures([page_rows, start_rows], measures)
    return (rows.groupBy("mid", day_of_millis("ts").alias("day"))
                .agg(*[F.sum(m).alias(m) for m in measures],
                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def device_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: page views, sessions, bounces, time on page, impressions, actions
    and errors."""
    return device_daily_traffic_of(_log(spark, root))
