"""Keyed sequence logic without putting a whole key into one task.

The jobs need per-key "first row", "first row per day" and "next row" answers. A window over
the key alone would sort every row of a hot key (one device can send a third of the log) in a
single task. Instead:

* first-of-group answers are aggregations (``min`` of an ordered struct), which Spark folds
  partially on the map side before shuffling;
* the next row in a key's order is found inside (key, time bucket) partitions, and only the
  last row of each bucket looks up the head of the key's next non-empty bucket, from a table
  with one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The first row of each group by ``order`` (which must make rows unique within a group).

    Implemented as ``min(struct(order..., columns...))`` per group: a partial aggregation, so
    hot groups are reduced before the shuffle and no group is collected into one task.
    """
    keys = list(keys)
    cols = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + cols])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + cols]))


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              carry: Sequence[str], bucket: Column, prefix: str = "next_") -> DataFrame:
    """Attach the next row's ``carry`` columns (``prefix`` + name) in ``order`` within ``keys``.

    ``bucket`` must be non-decreasing along ``order`` (for example ``floor(ts / width)``).
    Adds ``<prefix>exists`` (boolean). A null key is a group of its own. Rows of one key are sorted only within a bucket, and
    the bucket heads table holds one row per (key, bucket).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    nxt = F.lead(F.struct(F.lit(True).alias("exists"), *[F.col(c).alias(c) for c in carry])
                 ).over(w)
    local = b.withColumn("_next", nxt)

    heads = (b.groupBy(*part)
              .agg(F.min(F.struct(*[F.col(c).alias(c) for c in order],
                                  *[F.col(c).alias("_c_" + c) for c in carry])).alias("_h")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    heads = heads.select(*part, F.lead("_h").over(wb).alias("_following"))
    following = F.struct(F.col("_following").isNotNull().alias("exists"),
                         *[F.col("_following._c_" + c).alias(c) for c in carry])
    heads = heads.select(*[F.col(c).alias(f"_h_{c}") for c in part], "_following")
    on = [local[c].eqNullSafe(heads[f"_h_{c}"]) for c in part]
    joined = local.join(heads, on, "left")
    filled = F.when(F.col("_next").isNotNull(), F.col("_next")).otherwise(following)
    out = joined.withColumn("_n", filled)
    return out.select(*[c for c in df.columns],
                      F.coalesce(F.col("_n.exists"), F.lit(False)).alias(prefix + "exists"),
                      *[F.col("_n." + c).alias(prefix + c) for c in carry])


def with_previous_day(daily: DataFrame, key: str, day: str = "day",
                      out: str = "prev_day") -> DataFrame:
    """Attach the key's previous active day to a table with one row per (key, day).

    The window sorts one key's days only -- at most one row per calendar day -- so its size is
    bounded by the span of the data, not by the key's activity.
    """
    w = Window.partitionBy(key).orderBy(day)
    return daily.withColumn(out, F.lag(day).over(w))


def last_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The last row of each group by ``order``; the mirror of :func:`first_per_group`."""
    keys = list(keys)
    cols = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + cols])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_last"))
              .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in list(order) + cols]))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns in ``order`` within ``keys``: the mirror of
    :func:`with_next`, with the same bound on what one task sorts. ``order`` columns must be
    numeric (they are negated to walk backwards) and ``bucket`` non-decreasing along them."""
    keys, order, carry = list(keys), list(order), list(carry)
    flipped = df.select("*", *[(-F.col(c)).alias(f"_neg_{c}") for c in order],
                        *[F.col(c).alias(f"_carry_{c}") for c in carry])
    out = with_next(flipped, keys, [f"_neg_{c}" for c in order],
                    [f"_carry_{c}" for c in carry], -bucket, prefix="_p_")
    return out.select(*df.columns, F.col("_p_exists").alias(prefix + "exists"),
                      *[F.col(f"_p__carry_{c}").alias(prefix + c) for c in carry])


def dedup_with_expiry(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str,
                      ttl: int) -> DataFrame:
    """Rows that pass a key filter whose memory expires ``ttl`` after the key was last seen:
    a row passes when its key has no earlier row, or its previous row (by ``time``, then
    ``tiebreak``) is ``ttl`` or more before it. ``time`` and ``ttl`` share one integer unit.

    The previous row is found inside (key, ``ttl`` bucket) partitions with :func:`with_previous`,
    so a hot key is spread over its whole time range.
    """
    width = F.lit(max(int(ttl), 1))
    prev = with_previous(df, keys, [time, tiebreak], [time],
                         bucket=F.floor(F.col(time) / width))
    passes = ~F.col("prev_exists") | (F.col(time) - F.col(f"prev_{time}") >= F.lit(int(ttl)))
    return prev.where(passes).select(*df.columns)


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str,
                 bucket: Column) -> DataFrame:
    """Replace each null of ``column`` by the last value before it, in ``order`` within ``keys``.

    This looks up what held at a row's time: in a union of values and questions, each question gets
    the latest value. As in :func:`with_next`, one task sorts a key's rows of one ``bucket`` only; the
    last value of earlier buckets comes from a table with one row per (key, bucket).
    """
    part = [*keys, "_bucket"]
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.last(column, ignorenulls=True).over(upto))
    when = F.when(F.col(column).isNotNull(), F.struct(*order))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    ends = b.groupBy(*part).agg(F.max_by(column, when).alias("_end")).select(
        *[F.col(c).alias(f"_e_{c}") for c in part],
        F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    joined = local.join(ends, [local[c].eqNullSafe(ends[f"_e_{c}"]) for c in part], "left")
    return joined.withColumn(column, F.coalesce("_local", "_carried")).select(*df.columns)
