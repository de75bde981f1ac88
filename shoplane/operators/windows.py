"""Event-time tumbling windows and their aggregates.

Summaries count rows in 10-second tumbling windows aligned to the epoch, labelled ``stt``
(inclusive start) and ``edt`` (exclusive end). Aggregation is a hash aggregate with partial
(map-side) combining, so a hot window or key is reduced before the shuffle. The same
expressions work on a streaming DataFrame once it carries a watermark on the time column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "10 seconds"


def tumbling(time_col, size: str = WINDOW_SIZE) -> Column:
    """The tumbling window struct of a timestamp column."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(col, size)


def window_aggregate(df: DataFrame, time_col: str, keys: Sequence[str],
                     measures: Sequence[Column], size: str = WINDOW_SIZE) -> DataFrame:
    """Group rows by (window of ``time_col``, ``keys``) and compute ``measures``.

    Returns ``stt``, ``edt``, the keys and the measures. A window without rows has no row.
    """
    grouped = df.groupBy(tumbling(time_col, size).alias("_w"), *keys).agg(*measures)
    names = [c for c in grouped.columns if c != "_w"]
    return grouped.select(F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"), *names)


def window_count(df: DataFrame, time_col: str, keys: Sequence[str], name: str,
                 size: str = WINDOW_SIZE) -> DataFrame:
    """Row count per (window, keys)."""
    return window_aggregate(df, time_col, keys, [F.count(F.lit(1)).alias(name)], size)


def union_measures(frames: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    """Union facts that carry different measures; absent measures become 0.

    Lets several facts share one aggregation instead of joining their aggregates.
    """
    out = None
    for f in frames:
        for m in measures:
            if m not in f.columns:
                f = f.withColumn(m, F.lit(0).cast("bigint"))
        out = f if out is None else out.unionByName(f)
    return out
