"""Sensor feed jobs: parse readings and names, join readings to names sent within 10 seconds
(left and inner), and compact the keyed upsert log of the left join.

A sensor id can be hot (one sensor sends much of the feed and is renamed over time), so the
time-bounded join adds a 10-second bucket to the join key (:func:`band_join`): each name row is
copied to its own and the two neighbouring buckets, and every matching pair meets in exactly
one task. The compaction keeps the last row per id with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.joins import band_join
from shoplane.operators.sequence import last_per_group
from shoplane.sources.delimited import parse_delimited, rejected_lines
from shoplane.sources.landing import landed
from shoplane.sources.sinks import upsert_log
from shoplane.sources.tables import SENSOR_NAMES, SENSOR_READINGS, read_table

# Readings and names match when their times are at most this many seconds apart.
NAME_JOIN_SECONDS = 10

READING_KINDS = ["text", "decimal", "integer"]


def reading_rows_of(lines: DataFrame, keep: tuple[str, ...] = ("line_offset",)) -> DataFrame:
    return parse_delimited(lines, "line", ["id", "vc", "ts"], READING_KINDS, list(keep))


def name_rows_of(lines: DataFrame, keep: tuple[str, ...] = ("line_offset",)) -> DataFrame:
    return parse_delimited(lines, "line", ["id", "name", "ts"], ["text", "text", "integer"], list(keep))


def reading_rejects_of(lines: DataFrame) -> DataFrame:
    """Reading lines that do not parse, kept with their text for inspection."""
    return rejected_lines(lines, "line", READING_KINDS).select(
        "line_offset", "line", "arrival_time")


def readings_with_names(readings: DataFrame, names: DataFrame, how: str) -> DataFrame:
    r = readings.select(F.col("line_offset").alias("reading_offset"), "id", "vc",
                        F.col("ts").alias("reading_ts"))
    n = names.select(F.col("id").alias("id0"), "name", F.col("line_offset").alias("name_offset"),
                     F.col("ts").alias("name_ts"))
    joined = band_join(r, n, ["id"], ["id0"], "reading_ts", "name_ts", NAME_JOIN_SECONDS, how)
    return joined.select("reading_offset", "id", "vc", "id0", "name", "name_offset",
                         "reading_ts", "name_ts")


def _feeds(spark: SparkSession, root: str):
    return (reading_rows_of(read_table(spark, root, SENSOR_READINGS)),
            name_rows_of(read_table(spark, root, SENSOR_NAMES)))


OUT = ["reading_offset", "id", "vc", "id0", "name", "name_offset"]


def sensor_reading_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor readings; malformed lines are rejected."""
    return reading_rows_of(read_table(spark, root, SENSOR_READINGS))


def sensor_name_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor names; malformed lines are rejected."""
    return name_rows_of(read_table(spark, root, SENSOR_NAMES))


def sensor_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Readings left-joined to names sent within 10 seconds (final rows, no retractions)."""
    readings, names = _feeds(spark, root)
    return readings_with_names(readings, names, "left").select(*OUT)


def sensor_retention_join(spark: SparkSession, root: str) -> DataFrame:
    """Readings inner-joined to names sent within 10 seconds."""
    readings, names = _feeds(spark, root)
    return readings_with_names(readings, names, "inner").select(*OUT)


def compact_left_join(joined: DataFrame) -> DataFrame:
    """The last row per sensor id of the left-join log: greatest reading time, then name
    time (a missing name lowest), then offsets."""
    last = last_per_group(joined, ["id"], ["reading_ts", "name_ts", "reading_offset",
                                           "name_offset"], ["vc", "id0", "name"])
    return last.select(*OUT)


def sensor_upsert_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compacted upsert log of the sensor left join: the last row per sensor id."""
    readings, names = _feeds(spark, root)
    return compact_left_join(readings_with_names(readings, names, "left"))


# What a log entry's value holds, and where the entry stands in the log.
ENTRY = "name_offset bigint, vc double, id0 string, name string"
ENTRY_ORDER = ["log_time", "reading_offset", "turn"]


def log_entries(readings: DataFrame, names: DataFrame) -> DataFrame:
    """The entries that a left join writes while readings and names (with ``arrival_time``) arrive.

    A pair is written when the later of the two arrives; at the same time, the reading counts as the
    earlier. A reading that finds no name is written without one, and that entry is withdrawn by a
    tombstone just before the reading's first pair.
    """
    r = readings.select("id", "vc", F.col("ts").alias("reading_ts"),
                        F.col("line_offset").alias("reading_offset"), F.col("arrival_time").alias("r_at"))
    n = names.select(F.col("id").alias("id0"), "name", F.col("ts").alias("name_ts"),
                     F.col("line_offset").alias("name_offset"), F.col("arrival_time").alias("n_at"))
    both = landed(band_join(r, n, ["id"], ["id0"], "reading_ts", "name_ts", NAME_JOIN_SECONDS, "left"),
                  "reading-pairs")
    columns = ["id", "log_time", "is_tombstone", "turn", "reading_offset", "name_offset", "vc", "id0",
               "name"]
    pairs = both.where("id0 is not null").withColumns({
        "log_time": F.greatest("r_at", "n_at"), "is_tombstone": F.lit(False), "turn": F.lit(2)})
    alone = both.groupBy("reading_offset").agg(
        *[F.any_value(c).alias(c) for c in ("id", "vc", "r_at")], F.min("n_at").alias("n_at")).where(
        "n_at is null or n_at >= r_at").withColumns(
        {c: F.lit(None).cast(kind) for c, kind in (("name_offset", "long"), ("id0", "string"),
                                                   ("name", "string"))})
    padded = alone.withColumns({"log_time": F.col("r_at"), "is_tombstone": F.lit(False),
                                "turn": F.lit(0)})
    withdrawn = alone.where("n_at is not null").withColumns({
        "log_time": F.col("n_at"), "is_tombstone": F.lit(True), "turn": F.lit(1),
        "vc": F.lit(None).cast("double")})
    return pairs.select(columns).unionByName(padded.select(columns)).unionByName(withdrawn.select(columns))


def sensor_upsert_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of the left join of readings and names, keyed by sensor id, as read back: every entry
    that was written while both arrived, tombstones (without a value) included."""
    keep = ("line_offset", "arrival_time")
    entries = log_entries(reading_rows_of(read_table(spark, root, SENSOR_READINGS), keep),
                          name_rows_of(read_table(spark, root, SENSOR_NAMES), keep))
    log = landed(upsert_log(entries.select("name_offset", "vc", "id0", "name"), ["id"], ENTRY_ORDER,
                            retract=F.col("is_tombstone"), source=entries), "sensor-log")
    return log.select(F.from_json("key", "id string").alias("key"), "seq", F.col("value").isNull()
                      .alias("is_tombstone"), F.from_json("value", ENTRY).alias("value")).select(
        "key.id", "seq.log_time", "is_tombstone", "seq.reading_offset", "value.*")
