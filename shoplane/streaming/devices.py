"""Per-device event-time sequence of the behaviour log, as one stateful streaming operator.

Three traffic facts depend on the order of a device's events, not on their arrival order:

* the new-visitor repair (the device's first event fixes its first-visit day),
* the daily unique visitor (the device's first entry page of each day),
* the bounce (an entry page whose next page is another entry, or comes 10 s or more later).

Rows of a micro-batch arrive unordered, so the operator keeps each device's pending events in
the state store and releases them in ``(ts, log_offset)`` order once the event-time watermark
has passed them; it then folds them in that order. Identical lines share ``ts``, so they are
released together and the copy at the smallest offset is kept. A row at or below a watermark
the device has already applied arrives too late to be ordered and is dropped (the delay of the
watermark decides how late a row may be). The state per device is its first-visit day, the day of its
last visitor fact, the entry page awaiting its next page, and the events not yet released;
the key's timer is the earliest of its buffered events and the bounce deadline of its pending
entry, so devices that go quiet are still flushed when the watermark moves on.

Output rows are tagged ``kind``: ``event`` (every event, with the repaired flag), ``visitor``
and ``bounce`` (page events). The event columns travel as one JSON ``payload``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A bounce: the next page comes this many milliseconds or more after the entry page.
BOUNCE_TIMEOUT_MS = 10_000

SEQUENCE_OUT = ("kind string, log_offset long, ts long, day int, is_new string, "
                "is_new_raw string, payload string")
SEQUENCE_STATE = (
    "first_day int, entry_day int, released_upto long, "
    "p_off long, p_ts long, p_day int, p_is_new string, p_is_new_raw string, p_payload string, "
    "b_off array<long>, b_ts array<long>, b_day array<int>, b_hash array<string>, "
    "b_is_new array<string>, b_page array<boolean>, b_entry array<boolean>, "
    "b_payload array<string>"
)
BUFFER = ["log_offset", "ts", "day", "vhash", "is_new", "is_page", "is_entry", "payload"]
BUFFER_TYPES = {"log_offset": "int64", "ts": "int64", "day": "int64", "vhash": "object",
                "is_new": "object", "is_page": "bool", "is_entry": "bool", "payload": "object"}
NO_TIME = -(1 << 62)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _emit(out: list, kind: str, off, ts, day, is_new, is_new_raw, payload) -> None:
    out.append((kind, int(off), int(ts), int(day), is_new, is_new_raw, payload))


def _device_sequence(key, batches: Iterator[pd.DataFrame], state: GroupState
                     ) -> Iterator[pd.DataFrame]:
    mid = key[0]
    watermark = state.getCurrentWatermarkMs()
    if state.exists:
        s = state.get
        first_day, entry_day, released_upto = s[0], s[1], s[2]
        pending = None if s[3] is None else tuple(s[3:9])
        frames = [pd.DataFrame({c: list(s[9 + i] or []) for i, c in enumerate(BUFFER)})]
    else:
        first_day, entry_day, released_upto, pending = None, None, NO_TIME, None
        frames = []
    for b in batches:
        if len(b):
            b = b[BUFFER]
            frames.append(b[b["ts"] > released_upto])
    frames = [f for f in frames if len(f)]
    rows = (pd.concat(frames, ignore_index=True) if frames
            else pd.DataFrame({c: [] for c in BUFFER})).astype(BUFFER_TYPES)

    ready = rows[rows["ts"] <= watermark].sort_values(["ts", "log_offset"])
    ready = ready.drop_duplicates("vhash", keep="first")
    waiting = rows[rows["ts"] > watermark]

    out: list = []
    for r in ready.itertuples(index=False):
        if first_day is None:
            first_day = int(r.day) - (0 if r.is_new == "1" else 1)
        is_new = "0" if (r.is_new == "1" and int(r.day) != first_day) else _none(r.is_new)
        _emit(out, "event", r.log_offset, r.ts, r.day, is_new, _none(r.is_new), r.payload)
        if mid is None or not r.is_page:
            continue
        if pending is not None:
            if r.is_entry or r.ts - pending[1] >= BOUNCE_TIMEOUT_MS:
                _emit(out, "bounce", *pending)
            pending = None
        if r.is_entry:
            pending = (int(r.log_offset), int(r.ts), int(r.day), is_new, _none(r.is_new),
                       r.payload)
            if entry_day is None or int(r.day) != entry_day:
                entry_day = int(r.day)
                _emit(out, "visitor", *pending)
    # Everything at or below the watermark is final: a row that old arriving later is late.
    released_upto = int(max(released_upto, watermark))
    # Every later page has ts > watermark, so a pending entry this old bounces whatever comes.
    if pending is not None and watermark >= pending[1] + BOUNCE_TIMEOUT_MS - 1:
        _emit(out, "bounce", *pending)
        pending = None

    deadlines = []
    if len(waiting):
        deadlines.append(int(waiting["ts"].min()))
    if pending is not None:
        deadlines.append(int(pending[1]) + BOUNCE_TIMEOUT_MS - 1)
    if deadlines:
        state.setTimeoutTimestamp(max(min(deadlines), watermark + 1))
    p = pending if pending is not None else (None,) * 6
    state.update((first_day, entry_day, released_upto, *p,
                  *[waiting[c].tolist() for c in BUFFER]))
    yield pd.DataFrame(out, columns=["kind", "log_offset", "ts", "day", "is_new",
                                     "is_new_raw", "payload"])


def device_sequence(events: DataFrame, delay: str) -> DataFrame:
    """Run the per-device sequence over a stream of parsed events.

    ``events`` has the columns of :func:`shoplane.sources.logs.parse_events` plus ``vhash``
    (a digest of the line text, equal for identical lines). ``delay`` is the watermark delay on
    event time: how late a row may arrive and still be ordered.
    """
    payload_cols = [c for c in events.columns if c not in ("log_offset", "is_new", "vhash")]
    packed = (events
              .withColumn("_et", F.timestamp_millis("ts"))
              .withWatermark("_et", delay)
              .select("mid", "_et", "log_offset", "ts", F.unix_date("day").alias("day"),
                      "vhash", "is_new",
                      F.col("has_page").alias("is_page"),
                      (F.col("has_page") & F.col("last_page_id").isNull()).alias("is_entry"),
                      F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
                       .alias("payload")))
    return packed.groupBy("mid").applyInPandasWithState(
        _device_sequence, SEQUENCE_OUT, SEQUENCE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def unpack(rows: DataFrame, payload_schema) -> DataFrame:
    """Event columns of sequence output rows, with the repaired and raw new-visitor flags."""
    return (rows.select("kind", "log_offset", "is_new", "is_new_raw",
                        F.from_json("payload", payload_schema).alias("_e"))
                .select("kind", "log_offset", "_e.*", "is_new", "is_new_raw"))
