"""Each key's first row of every day, on a stream, as one stateful operator.

The daily-unique facts (a user's first login, cart add, order or payment of the day) and the
flags that go with them (first day ever, previous active day) depend on the order of a key's
rows in event time. The operator keeps each key's rows that the watermark has not yet passed in
the state store, releases them in ``(time, tiebreak)`` order once it has, and emits the first
released row of each calendar day together with the key's previous active day. State per key is
its last active day, the last watermark it applied and its waiting rows; a row at or below that
watermark arrives too late to be ordered and is dropped. The key's timer is its earliest waiting
row, so quiet keys are still flushed when the watermark moves on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplane.functions.timefmt import day_of_millis

DAILY_OUT = ("key string, time long, tiebreak long, day int, prev_day int, payload string")
DAILY_STATE = ("last_day int, released_upto long, b_time array<long>, b_tie array<long>, "
               "b_day array<int>, b_payload array<string>")
WAITING = ["time", "tiebreak", "day", "payload"]
WAITING_TYPES = {"time": "int64", "tiebreak": "int64", "day": "int64", "payload": "object"}
NO_TIME = -(1 << 62)


def _daily_first(key, batches: Iterator[pd.DataFrame], state: GroupState
                 ) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs()
    if state.exists:
        s = state.get
        last_day, released_upto = s[0], s[1]
        frames = [pd.DataFrame({c: list(s[2 + i] or []) for i, c in enumerate(WAITING)})]
    else:
        last_day, released_upto, frames = None, NO_TIME, []
    for b in batches:
        if len(b):
            b = b[WAITING]
            frames.append(b[b["time"] > released_upto])
    frames = [f for f in frames if len(f)]
    rows = (pd.concat(frames, ignore_index=True) if frames
            else pd.DataFrame({c: [] for c in WAITING})).astype(WAITING_TYPES)
    ready = rows[rows["time"] <= watermark].sort_values(["time", "tiebreak"])
    waiting = rows[rows["time"] > watermark]

    out = []
    for r in ready.itertuples(index=False):
        day = int(r.day)
        if last_day is None or day != last_day:
            out.append((key[0], int(r.time), int(r.tiebreak), day, last_day, r.payload))
            last_day = day
    released_upto = int(max(released_upto, watermark))
    if len(waiting):
        state.setTimeoutTimestamp(max(int(waiting["time"].min()), watermark + 1))
    state.update((last_day, released_upto, *[waiting[c].tolist() for c in WAITING]))
    yield pd.DataFrame(out, columns=["key", "time", "tiebreak", "day", "prev_day", "payload"])


def daily_firsts_stream(rows: DataFrame, key: str, time_ms: str, tiebreak: str,
                        carry: list[str], delay: str) -> DataFrame:
    """Each ``key``'s first row of every +08:00 day of ``time_ms`` (epoch milliseconds), by
    ``(time_ms, tiebreak)``, with ``day`` and ``prev_day`` (the key's previous active day, null
    on its first day) and the ``carry`` columns. Rows with a null key or time are skipped.
    ``delay`` is the watermark delay on event time: how late a row may arrive and still count.
    The watermark follows the rows given (Spark applies filters before it), so the stream of
    ``rows`` itself must keep moving for the last days to be released.
    """
    payload = F.to_json(F.struct(*carry), {"ignoreNullFields": "false"})
    packed = (rows.where(F.col(key).isNotNull() & F.col(time_ms).isNotNull())
              .withColumn("_et", F.timestamp_millis(time_ms))
              .withWatermark("_et", delay)
              .select(F.col(key).cast("string").alias("_key"), "_et",
                      F.col(time_ms).alias("time"), F.col(tiebreak).alias("tiebreak"),
                      F.unix_date(day_of_millis(time_ms)).alias("day"),
                      payload.alias("payload")))
    firsts = packed.groupBy("_key").applyInPandasWithState(
        _daily_first, DAILY_OUT, DAILY_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    schema = rows.select(*carry).schema
    return firsts.select(
        "key", "time", "tiebreak", F.date_from_unix_date("day").alias("day"),
        F.date_from_unix_date("prev_day").alias("prev_day"),
        F.from_json("payload", schema).alias("_c")).select(
        "key", "time", "tiebreak", "day", "prev_day", "_c.*")
