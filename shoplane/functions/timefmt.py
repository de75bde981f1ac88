"""Time handling for the shop's feeds.

The feeds carry time in three encodings: behaviour events in epoch milliseconds, change records
in epoch seconds and business columns as ``yyyy-MM-dd HH:mm:ss`` wall-clock strings at +08:00.
Calendar days are +08:00 days. Everything here is arithmetic on columns, so the result never
depends on the session or host time zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's business time zone and its offset in seconds.
SHOP_OFFSET = "+08:00"
SHOP_OFFSET_SECONDS = 8 * 3600
BUSINESS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_millis(ts_ms) -> Column:
    """+08:00 calendar day of an epoch-millisecond column."""
    shifted = _col(ts_ms) + F.lit(SHOP_OFFSET_SECONDS * 1000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000)).try_cast("int"))


def day_of_seconds(ts_s) -> Column:
    """+08:00 calendar day of an epoch-second column."""
    shifted = _col(ts_s) + F.lit(SHOP_OFFSET_SECONDS)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400)).cast("int"))


def day_of_time(t) -> Column:
    """+08:00 calendar day of a timestamp column."""
    return day_of_seconds(F.unix_seconds(_col(t)))


def business_time(text) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` +08:00 string into an instant; bad text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(SHOP_OFFSET)),
                              F.lit(BUSINESS_FORMAT + "XXX"))


def millis_to_time(ts_ms) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ts_ms))


def seconds_to_time(ts_s) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(ts_s))


def utc_text(t) -> Column:
    """An instant as UTC text, ``2026-03-02 01:02:03.04Z``; a fraction ends at its last digit that is
    not zero, so such texts do not sort by time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.concat(F.timestamp_add("MICROSECOND", F.unix_micros(_col(t)), epoch).cast("string"),
                    F.lit("Z"))


def utc_text_time(text) -> Column:
    """The instant of a UTC text, by which row versions are ordered; bad text gives null."""
    return _col(text).try_cast("timestamp")
