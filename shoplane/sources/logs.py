"""The behaviour log: parsing, quarantine and de-duplication.

Every line of the log topic is one JSON event: a ``common`` object (device, user, app
version, channel, area, new-visitor flag), then either a ``start`` object or a ``page`` object
with optional ``displays`` and ``actions`` arrays, an optional ``err`` object and ``ts`` in epoch
milliseconds. A line is an event when it parses as a JSON object with a ``common`` object and
an integer ``ts``; every other line is quarantined with its text. Identical lines are one event,
kept at their smallest offset; they are recognised by the digest of their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.timefmt import day_of_millis
from shoplane.sources.dictionary import bounded_broadcast
from shoplane.sources.landing import landed

COMMON_FIELDS = ["mid", "uid", "ar", "ba", "ch", "is_new", "md", "os", "vc"]
PAGE_TEXT_FIELDS = ["page_id", "last_page_id", "item", "item_type", "source_type"]

# Declared schema of one event; undeclared fields are ignored, ``start`` is kept as JSON text.
EVENT_SCHEMA = (
    "common struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,"
    "os:string,uid:string,vc:string>,"
    "start string,"
    "page struct<page_id:string,last_page_id:string,item:string,item_type:string,"
    "source_type:string,during_time:bigint>,"
    "displays array<struct<display_type:string,item:string,item_type:string,pos_id:int,"
    "`order`:int>>,"
    "actions array<struct<action_id:string,item:string,item_type:string,ts:bigint>>,"
    "err struct<error_code:bigint,msg:string>,"
    "ts bigint"
)


# Most repeated lines whose codes are broadcast; with more of them the feed is shuffled.
MAX_BROADCAST_REPEATS = 4_000_000

# Only JSON as it is defined counts as an object.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, schema: str) -> Column:
    """Parse a text that is one JSON object, with white space around it at most; else null.

    The text is parsed as the only element of an array, because a lone object would be accepted
    whatever follows it.
    """
    made = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{schema}>>",
                       STRICT_JSON)
    # Held in an array of its own, the parse is made once for both uses.
    only = F.transform(F.array(made), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.when(value.rlike(r"^[ \t\r\n]*\{"), F.get(only, F.lit(0)))


def parse_event(value: Column) -> Column:
    """Parse a line into the event struct, or null when it is not a JSON object."""
    return parse_object(value, EVENT_SCHEMA)


def is_event(parsed: Column) -> Column:
    """A parsed line is an event when it has a ``common`` object and an integer ``ts``."""
    return parsed.isNotNull() & parsed["common"].isNotNull() & parsed["ts"].isNotNull()


def dirty_log_lines(raw: DataFrame) -> DataFrame:
    """Every log line that is not an event (repeats included), with its text as received."""
    return invalid_lines(raw, parse_event, is_event).select("log_offset", "value", "arrival_time")


def invalid_lines(raw: DataFrame, parse: Callable[[Column], Column],
                  is_valid: Callable[[Column], Column]) -> DataFrame:
    """Lines whose parsed value is not valid. The parse is a generator, as a filter would make it
    anew for each field that it looks at."""
    parsed = raw.select("*", F.explode(F.array(parse(F.col("value")))).alias("_parsed"))
    return parsed.where(F.coalesce(~is_valid(F.col("_parsed")), F.lit(True))).drop("_parsed")


def line_digest(value: Column) -> Column:
    """SHA-256 of a line's text: equal exactly for identical lines (a collision of the digest has
    never been found), and 64 bytes however long the line is."""
    return F.sha2(value, 256)


def with_digest(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("value").isNotNull()).withColumn("_digest", line_digest(F.col("value")))


def split_repeats(lines: DataFrame, text: str = "value") -> tuple[DataFrame, DataFrame]:
    """Lines whose text stands only once, and the others, so that only these need a shuffle to be
    made one. Few lines are repeated; they are found by a short code of the text, and a line that
    shares its code with another text counts as repeated too. Lines without text are dropped."""
    coded = lines.where(F.col(text).isNotNull()).withColumn("_code", F.xxhash64(text))
    repeats = landed(coded.groupBy("_code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("_code"), "repeats")
    repeats = bounded_broadcast(repeats, MAX_BROADCAST_REPEATS)
    return tuple(coded.join(repeats, "_code", how).drop("_code") for how in ("left_anti", "left_semi"))


def event_columns(e: Column) -> list[Column]:
    """The flattened columns of a parsed event (see :func:`events`)."""
    has_start = e["start"].isNotNull() & F.ltrim(e["start"]).startswith("{")
    return [
        *[e["common"][c].alias(c) for c in COMMON_FIELDS],
        *[e["page"][c].alias(c) for c in PAGE_TEXT_FIELDS],
        e["page"]["during_time"].alias("during_time"),
        e["displays"].alias("displays"),
        e["actions"].alias("actions"),
        F.when(has_start, e["start"]).alias("start"),
        has_start.alias("has_start"),
        (e["page"].isNotNull() & ~has_start).alias("has_page"),
        e["err"]["error_code"].alias("err_code"),
        e["err"]["msg"].alias("err_msg"),
        e["err"].isNotNull().alias("has_err"),
        e["ts"].alias("ts"),
        day_of_millis(e["ts"]).alias("day"),
    ]


def events(raw: DataFrame) -> DataFrame:
    """Distinct events, flattened.

    Columns: ``log_offset``, the common fields (``is_new`` as sent), the page fields,
    ``during_time``, ``displays``, ``actions``, ``start`` (JSON text or null), ``has_start``,
    ``has_page``, ``err_code``, ``err_msg``, ``has_err``, ``ts`` (epoch ms) and ``day``
    (+08:00 calendar day).
    """
    return distinct_events(parse_events(with_digest(raw), ("_digest",)))


def whole_events(raw: DataFrame) -> DataFrame:
    """The rows of :func:`events`, for jobs that keep most columns: lines are parsed and written where
    they are read, and only repeated ones are shuffled."""
    once, repeated = split_repeats(raw)
    return parse_events(once).unionByName(events(repeated))


def events_beside_dirty(raw: DataFrame) -> DataFrame:
    """Distinct events together with the quarantined lines, so that a job that needs both parses the
    log once. A quarantined line has a ``dirty`` struct (``log_offset``, ``value``,
    ``arrival_time``); an event has none."""
    once, repeated = split_repeats(raw)
    dirty = F.struct("log_offset", "value", "arrival_time")
    parsed = once.select("log_offset", "value", "arrival_time",
                         F.explode(F.array(parse_event(F.col("value")))).alias("e"))
    parsed = parsed.select("log_offset", *event_columns(F.col("e")), F.when(
        F.coalesce(~is_event(F.col("e")), F.lit(True)), dirty).alias("dirty"))
    return (parsed.unionByName(events(repeated), allowMissingColumns=True)
            .unionByName(dirty_log_lines(repeated.unionByName(raw.where(F.col("value").isNull())))
                         .select(dirty.alias("dirty")), allowMissingColumns=True))


def distinct_events(lines: DataFrame) -> DataFrame:
    """One event for each ``_digest`` of parsed lines, at the smallest offset."""
    kinds = ["has_page", "has_start", "has_err"]
    columns = [c for c in lines.columns if c not in ("_digest", *kinds)]
    # Copies have equal fields, so the least value of each is the value. One aggregate for each
    # field lets Catalyst drop those that nobody reads, and a filter on the kind of event
    # moves below the shuffle.
    first = lines.groupBy("_digest", *kinds).agg(*[F.min(c).alias(c) for c in columns])
    return first.select([c for c in lines.columns if c != "_digest"])


def parse_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened events of (log_offset, value) lines, row by row (no de-duplication), so it
    also runs on a stream. ``keep`` columns of the lines are carried along.

    The parse is produced by a generator so that Catalyst cannot push the validity filter
    below it, which would parse every line once for the filter and once for the columns.
    """
    parsed = (lines.select("log_offset", *keep,
                           F.explode(F.array(parse_event(F.col("value")))).alias("e"))
              .where(is_event(F.col("e"))))
    return parsed.select("log_offset", *keep, *event_columns(F.col("e")))
