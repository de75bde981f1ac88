"""Passages that repeat across documents: seed and extend.

A repeated passage of at least ``min_words`` words contains equal windows of ``min_words`` words.
Every such window is represented by its *anchor*, the short word sequence with the least code in
it (winnowing), so equal windows have equal anchors at equal places, and one anchor stands for a
run of windows. Documents are joined on anchors that a smaller id has too. Where all occurrences
of an anchor stand in the same surrounding words, the match reaches over its whole run; elsewhere
it is extended word by word to the left and right, by comparing the windows around the anchor.
Adjacent matched windows make up a maximal repeat.

The work grows with the text: occurrences are compared with the smallest id that has the same
words, never pair by pair, so a passage in a third of all documents costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.landing import landed
from shoplane.llm.wordcodes import (SECOND_BASE, WORD_BASE, Words, prefix_sums, span_codes,
                                    text_slices)

SEED_WORDS = 8

Batches = Iterator[pa.RecordBatch]


def least_in_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` codes, the position of the least one (the last of equals)."""
    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(codes[b] <= codes[a], b, a)

    at, span = np.arange(len(codes), dtype=np.int32), 1
    while 2 * span <= width:
        at, span = least(at[:-span], at[span:]), 2 * span
    return least(at[:len(at) - (width - span)], at[width - span:]) if width > span else at


def find_anchors(min_words: int, seed_words: int) -> Callable[[Batches], Batches]:
    """(_row, _id, _text) to one row per anchor: the windows it stands for start at words
    ``start`` to ``start + n - 1``; ``context`` is the code of all words they cover."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows, ids, texts = batch.columns
            for lo, hi, data, offsets in text_slices(texts):
                words = Words(data, offsets)
                windows = len(words.start) - min_words + 1
                if windows <= 0:
                    continue
                sums = prefix_sums(words.codes(), WORD_BASE)
                at = np.arange(len(words.start) - seed_words + 1)
                seeds = span_codes(sums, at, at + seed_words, WORD_BASE)
                anchor = least_in_windows(seeds, min_words - seed_words + 1)
                whole = words.text[:windows] == words.text[min_words - 1:]
                new = np.ones(windows, bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
                start = np.flatnonzero(new & whole)
                if not len(start):
                    continue
                last = np.ones(windows, bool)
                last[:-1] = new[1:] | ~whole[1:]
                end = np.flatnonzero(last & whole) + 1
                context = span_codes(sums, start, end + min_words - 1, WORD_BASE)
                place = (anchor[start] - start).astype(np.uint64)
                text = words.text[start]
                take = pa.array(text + lo)
                yield pa.RecordBatch.from_arrays([
                    rows.take(take), ids.take(take),
                    pa.array((start - words.first[text]).astype(np.int32)),
                    pa.array((end - start).astype(np.int32)),
                    pa.array(seeds[anchor[start]].view(np.int64)),
                    pa.array((context + place).view(np.int64)),
                ], names=["_row", "_id", "start", "n", "seed", "context"])
    return run


def spell_windows(min_words: int) -> Callable[[Batches], Batches]:
    """(_row, _id, _text, runs) to one row per window in the runs, with its 128-bit code."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows, ids, texts, runs = batch.columns
            for lo, hi, data, offsets in text_slices(texts):
                words = Words(data, offsets)
                own = runs.slice(lo, hi - lo)
                parts = own.flatten()
                text = np.repeat(np.arange(hi - lo), np.asarray(own.value_lengths()))
                n = np.asarray(parts.field("n"))
                first = np.asarray(parts.field("start")) + words.first[text]
                text, start = np.repeat(text, n), np.repeat(first - np.cumsum(n) + n, n)
                start = start + np.arange(len(start))
                codes = words.codes()
                made = [span_codes(prefix_sums(codes, base), start, start + min_words, base)
                        for base in (WORD_BASE, SECOND_BASE)]
                take = pa.array(text + lo)
                yield pa.RecordBatch.from_arrays([
                    rows.take(take), ids.take(take),
                    pa.array((start - words.first[text]).astype(np.int32)),
                    *[pa.array(x.view(np.int64)) for x in made],
                ], names=["_row", "_id", "start", "code", "code2"])
    return run


def cut_windows(min_words: int) -> Callable[[Batches], Batches]:
    """(_id, _text, runs) to the words outside the repeats, and the repeats' spans."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids, texts, runs = batch.columns
            kept, n_words, n_removed, spans = [], [], [], []
            for text, own in zip(texts, runs):
                words = (text.as_py() or "").encode().split()
                merged: list[list[int]] = []
                for start, n in sorted((r["start"], r["n"]) for r in own.as_py() or ()):
                    end = start + n + min_words - 1
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                n_words.append(len(words))
                n_removed.append(sum(end - start for start, end in merged))
                spans.append([{"start": start, "end": end} for start, end in merged])
                for start, end in reversed(merged):
                    del words[start:end]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["_id", "kept_text", "n_words", "n_removed", "repeats"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 50) -> DataFrame:
    """Remove every word of a passage of ``min_words`` words or more whose text also stands in
    a document with a smaller id.

    Returns one row per input row: the id, ``kept_text`` (the other words, joined by one space),
    ``n_words``, ``n_removed`` and ``repeats`` (the removed word spans, ends exclusive). A null
    text has no words. A row with a null id is compared with no other and keeps all its words.
    Rows that share an id are one document's parts and are not repeats of each other.
    """
    if min_words <= SEED_WORDS:
        raise ValueError(f"min_words must be over {SEED_WORDS}")
    ids = dict(docs.dtypes)[id_col]
    texts = docs.select(F.xxhash64(id_col, text_col).alias("_row"), F.col(id_col).alias("_id"),
                        F.col(text_col).alias("_text"))
    anchors = landed(texts.where("_id is not null").mapInArrow(
        find_anchors(min_words, SEED_WORDS),
        f"_row long, _id {ids}, start int, n int, seed long, context long"), "anchors")
    shared = anchors.groupBy("seed").agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"),
        F.min("context").alias("context_a"), F.max("context").alias("context_b"),
    ).where("first_id < last_id").select(
        "seed", "first_id", (F.col("context_a") == F.col("context_b")).alias("alike"))
    matched = landed(anchors.join(shared, "seed").where("not alike or _id > first_id")
                     .select("_row", "_id", "start", "n", "alike"), "matches")
    runs = F.collect_list(F.struct("start", "n")).alias("runs")
    windows = landed(
        texts.join(matched.where("not alike").groupBy("_row").agg(runs), "_row")
             .select("_row", "_id", "_text", "runs")
             .mapInArrow(spell_windows(min_words),
                         f"_row long, _id {ids}, start int, code long, code2 long"), "windows")
    known = windows.groupBy("code", "code2").agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id")).where("first_id < last_id")
    extended = (windows.join(known, ["code", "code2"]).where("_id > first_id")
                .select("_row", "start", F.lit(1).alias("n")))
    repeats = (matched.where("alike").select("_row", "start", "n").unionByName(extended)
               .groupBy("_row").agg(runs))
    made = texts.join(repeats, "_row", "left").select("_id", "_text", "runs").mapInArrow(
        cut_windows(min_words), f"_id {ids}, kept_text string, n_words long, n_removed long, "
                                "repeats array<struct<start:int,end:int>>")
    return made.withColumnRenamed("_id", id_col)
