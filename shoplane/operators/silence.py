"""A key filter whose memory expires a fixed time after it last let a row through.

Whether a row passes depends on the rows that passed before it, so the plain way is to fold a key's
rows one by one. Here each row points to the row that would pass next if it passed itself: the
first one ``ttl`` or more after it. The rows that pass are those on the way along the pointers from
the key's first row. Each step doubles the pointers' reach and with it the known part of the way,
so a way of ``n`` rows takes about ``log2(n)`` joins, over all keys at once and with a hot key's rows
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.operators.sequence import fill_forward
from shoplane.sources.landing import landed


def next_after(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str, gap: int,
               bucket_width: int) -> DataFrame:
    """For each row ``at``, the row ``to``: the key's first one ``gap`` or more later. Both are structs
    of the keys, ``time`` and ``tiebreak``; rows without a later one are left out."""
    rows = df.select(*keys, F.struct(*keys, time, tiebreak).alias("at"))
    # Going back in time, a question meets the rows of its own time before it is asked.
    found = rows.select(*keys, (-F.col(f"at.{time}")).alias("back"), F.lit(0).alias("asks"),
                        (-F.col(f"at.{tiebreak}")).alias("tie"), F.lit(None).cast(
                            rows.schema["at"].dataType).alias("at"), F.col("at").alias("to"))
    asked = rows.select(*keys, (-F.col(f"at.{time}") - gap).alias("back"), F.lit(1).alias("asks"),
                        (-F.col(f"at.{tiebreak}")).alias("tie"), "at",
                        F.lit(None).cast(rows.schema["at"].dataType).alias("to"))
    filled = fill_forward(found.unionByName(asked), keys, ["back", "asks", "tie"], "to",
                          F.floor(F.col("back") / F.lit(bucket_width)))
    return filled.where("at is not null and to is not null").select("at", "to")


def let_through(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str, ttl: int,
                bucket_width: int) -> DataFrame:
    """The rows of ``df`` that pass: a key's first row by ``time``, then ``tiebreak``, and each first
    row that comes ``ttl`` or more after the last one that passed.

    ``time`` and ``tiebreak`` are integers, and tell a key's rows apart; ``ttl`` and ``bucket_width``
    are in the unit of ``time``. One task sorts a key's rows of one bucket only. A null key is a key
    of its own; rows without a time or tiebreak never pass.
    """
    if ttl <= 0:
        raise ValueError("ttl must be positive")
    keys = list(keys)
    timed = df.where(F.col(time).isNotNull() & F.col(tiebreak).isNotNull())
    jumps = landed(next_after(timed, keys, time, tiebreak, ttl, bucket_width), "jumps")
    passed = landed(timed.groupBy(*keys).agg(F.min(F.struct(time, tiebreak)).alias("first")).select(
        F.struct(*keys, f"first.{time}", f"first.{tiebreak}").alias("at")), "passed")
    while True:
        reached = landed(passed.join(jumps, "at").select(F.col("to").alias("at")), "passed")
        if reached.isEmpty():
            break
        passed = passed.unionByName(reached)
        onward = jumps.select(F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = landed(jumps.join(onward, "to").select("at", F.col("beyond").alias("to")), "jumps")
    return timed.withColumn("_at", F.struct(*keys, time, tiebreak)).join(
        passed.withColumnRenamed("at", "_at"), "_at", "left_semi").select(df.columns)
