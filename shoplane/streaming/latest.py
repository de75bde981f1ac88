"""Keep the latest version of each key on a stream: wait a hold time from the key's first row,
then emit the row with the highest version.

Facts that are rewritten while they settle (an order line whose order is updated, a payment
that is confirmed again) are summarised once per key: the operator keeps the key's best row in
the state store, replaces it when a row with a higher or equal version arrives (a later arrival
wins ties), and emits it when the event-time watermark passes the key's first time plus
``hold``; the state is then removed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _keep_latest(hold_ms: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState
            ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            payload = state.get[1]
            state.remove()
            yield pd.DataFrame({"payload": pd.Series([payload], dtype="object")})
            return
        if state.exists:
            version, payload, deadline = json.loads(state.get[0]), state.get[1], state.get[2]
        else:
            version, payload, deadline = None, None, None
        for b in batches:
            for r in b.itertuples(index=False):
                v = json.loads(r.version)
                if deadline is None:
                    deadline = int(r.ev_time) + hold_ms
                if version is None or v >= version:
                    version, payload = v, r.payload
        state.update((json.dumps(version), payload, int(deadline)))
        state.setTimeoutTimestamp(max(int(deadline), state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"payload": pd.Series([], dtype="object")})
    return run


def keep_latest_stream(df: DataFrame, keys: list[str], version: list[str], time_ms: str,
                       hold_ms: int, delay: str = "2 seconds") -> DataFrame:
    """The latest row of each key of the stream ``df`` by the ``version`` columns (compared in
    order; nulls lowest), emitted ``hold_ms`` after the key's first event time once the
    watermark (``delay`` behind the latest event) has passed it. Returns ``df``'s columns."""
    timed = (df.withColumn("_et", F.timestamp_millis(time_ms))
               .withWatermark("_et", delay))
    # Each version column ranks as (present, value), so a null ranks below any value.
    ranked = F.to_json(F.array(*[x for c in version for x in (
        F.col(c).isNotNull().cast("double"),
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)))]))
    packed = timed.select(*keys, "_et", F.col(time_ms).alias("ev_time"),
                          ranked.alias("version"),
                          F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                           .alias("payload"))
    kept = packed.groupBy(*keys).applyInPandasWithState(
        _keep_latest(int(hold_ms)), "payload string",
        "version string, payload string, deadline long", "append",
        GroupStateTimeout.EventTimeTimeout)
    return kept.select(F.from_json("payload", df.schema).alias("_r")).select("_r.*")
