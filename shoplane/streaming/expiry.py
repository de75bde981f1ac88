"""Streaming de-duplication whose memory of a key expires.

A key passes, then stays blocked until its state expires ``ttl`` after it was last written
(``refresh="write"``: only a passing row renews it) or last seen (``refresh="access"``: every
row renews it); a later row then passes again. The expiry is an event-time timer, so the state
of a quiet key is removed once the watermark passes its expiry. Within a micro-batch rows are
taken in event-time order; across micro-batches, in arrival order, as any keyed state does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _expiring_filter(ttl_ms: int, refresh: str):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState
            ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"payload": pd.Series([], dtype="object")})
            return
        expires = state.get[0] if state.exists else None
        frames = [b for b in batches if len(b)]
        rows = pd.concat(frames, ignore_index=True).sort_values(["ev_time", "ev_order"])
        passed = []
        for r in rows.itertuples(index=False):
            if expires is None or r.ev_time >= expires:
                passed.append(r.payload)
                expires = int(r.ev_time) + ttl_ms
            elif refresh == "access":
                expires = int(r.ev_time) + ttl_ms
        state.update((int(expires),))
        state.setTimeoutTimestamp(max(int(expires), state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"payload": pd.Series(passed, dtype="object")})
    return run


def dedup_with_expiry_stream(df: DataFrame, keys: list[str], time_ms: str, tiebreak: str,
                             ttl_ms: int, refresh: str = "write",
                             delay: str = "2 seconds") -> DataFrame:
    """The rows of the stream ``df`` that pass the expiring key filter, in ``df``'s columns.
    ``time_ms`` is the event time in epoch milliseconds and ``tiebreak`` orders rows of equal
    time; ``delay`` is the watermark delay that fires the expiry timers."""
    if refresh not in ("write", "access"):
        raise ValueError("refresh is 'write' or 'access'")
    timed = (df.withColumn("_et", F.timestamp_millis(time_ms))
               .withWatermark("_et", delay))
    packed = timed.select(*keys, "_et", F.col(time_ms).alias("ev_time"),
                          F.col(tiebreak).alias("ev_order"),
                          F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                           .alias("payload"))
    passed = packed.groupBy(*keys).applyInPandasWithState(
        _expiring_filter(int(ttl_ms), refresh), "payload string", "expires long", "append",
        GroupStateTimeout.EventTimeTimeout)
    return passed.select(F.from_json("payload", df.schema).alias("_r")).select("_r.*")
