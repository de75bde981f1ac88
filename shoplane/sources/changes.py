"""The database change feed: parsing, quarantine, de-duplication and typed landing.

Every line is one change record ``{database, table, type, ts, xid, commit, data, old}``: ``ts``
is the commit time in epoch seconds, ``data`` the full row after the change and ``old`` the
previous values of the changed columns (updates only). Payloads are read as
``map<string,string>`` so that one reader serves every table; a JSON null stays a null value.
A record is valid when it is a JSON object with string ``table`` and ``type``, an integer ``ts``
and an object ``data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.sources.logs import invalid_lines, parse_object, split_repeats, with_digest

# Declared schema of one change record.
CHANGE_SCHEMA = (
    "database string, table string, type string, ts bigint, xid bigint, commit boolean,"
    "data map<string,string>, old map<string,string>"
)

# The operational database whose changes feed the facts.
SHOP_DATABASE = "shop_db"

# Markers that frame an initial load; they carry no row.
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")


def parse_change(value: Column) -> Column:
    return parse_object(value, CHANGE_SCHEMA)


def is_change(parsed: Column) -> Column:
    return (parsed.isNotNull() & parsed["table"].isNotNull() & parsed["type"].isNotNull()
            & parsed["ts"].isNotNull() & parsed["data"].isNotNull())


def dirty_change_lines(raw: DataFrame) -> DataFrame:
    """Every change line that is not a valid record (repeats included), text as received."""
    return invalid_lines(raw, parse_change, is_change).select("change_offset", "value", "arrival_time")


def record_columns(c: Column) -> list[Column]:
    """The columns of a parsed change record (see :func:`change_records`)."""
    return [
        c["database"].alias("database"),
        c["table"].alias("table_name"),
        c["type"].alias("type"),
        c["ts"].alias("ts"),
        c["xid"].alias("xid"),
        c["data"].alias("data"),
        c["old"].alias("old"),
    ]


def change_records(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid records of every database, at their smallest offset.

    Columns: ``change_offset``, ``database``, ``table_name``, ``type``, ``ts``, ``xid``,
    ``data``, ``old``, then the ``carry`` columns of the kept copy.
    """
    return distinct_records(parse_records(with_digest(raw), ("_digest", *carry)), carry)


def whole_records(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`change_records`, for jobs that keep most tables and columns: only repeated
    lines are shuffled."""
    once, repeated = split_repeats(raw)
    return parse_records(once, carry).unionByName(change_records(repeated, carry))


def distinct_records(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One record for each ``_digest`` of parsed lines, at the smallest offset."""
    # Copies have equal fields. The table is part of the key, so that a job that reads one table
    # shuffles only that table's records; fields that nobody reads are dropped.
    first = lines.groupBy("_digest", "database", "table_name", "type").agg(
        *[F.min(c).alias(c) for c in ("change_offset", "ts", "xid")],
        *[F.min_by(c, "change_offset").alias(c) for c in ("data", "old", *carry)])
    return first.select("change_offset", "database", "table_name", "type", "ts", "xid", "data",
                        "old", *carry)


def parse_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of (change_offset, value) lines, row by row (no de-duplication), so it
    also runs on a stream; ``keep`` columns of the lines are carried along. The parse is a
    generator, so the validity filter cannot be pushed below it and each line is parsed once."""
    parsed = (lines.select("change_offset", *keep,
                           F.explode(F.array(parse_change(F.col("value")))).alias("c"))
              .where(is_change(F.col("c"))))
    return parsed.select("change_offset", *keep, *record_columns(F.col("c")))


def shop_records(raw: DataFrame, database: str | None = SHOP_DATABASE) -> DataFrame:
    """Distinct records of the shop database (``database=None`` keeps every database)."""
    records = change_records(raw)
    if database is not None:
        records = records.where(F.col("database") == F.lit(database))
    return records


def drop_bootstrap_markers(records: DataFrame) -> DataFrame:
    """Remove the start and end markers of an initial load; every other type passes."""
    return records.where(~F.col("type").isin(*BOOTSTRAP_MARKERS))
