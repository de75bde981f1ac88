"""Quality rules: text statistics, and a decision list learned from labelled ones.

A rule is a conjunction of thresholds. Sequential covering grows one on two thirds of the rows,
condition by condition, prunes it on the rest, removes what it covers and starts again, until a
new rule would be no better than a guess. The list becomes one Spark expression, whose conditions
are tried in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.samples import balanced_sample
from shoplane.llm.wordcodes import (BYTE_BASE, BYTE_CODE, IS_SPACE, WORD_BASE, Words, mixed,
                                    prefix_sums, span_codes, text_slices)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LINE_BREAK = np.arange(256) == 10
WINDOW = 5


def count_text(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The statistics of :func:`text_statistics` for each text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    def pairs(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return mixed(codes ^ mixed(text.astype(np.uint64) + np.uint64(1)))

    n = len(offsets) - 1
    words, inside = Words(data, offsets), ~IS_SPACE[data]
    lines = Words(data, offsets, LINE_BREAK)
    in_words = np.concatenate([[0], np.cumsum(inside)])
    filled = in_words[lines.end] > in_words[lines.start]
    codes = span_codes(prefix_sums(BYTE_CODE[data], BYTE_BASE), lines.start, lines.end, BYTE_BASE)
    text = lines.text[filled]
    _, first = np.unique(pairs(text, codes[filled]), return_index=True)
    repeated_lines = (np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n))

    covered = np.zeros(len(words.start) + 1, np.int64)
    start = np.arange(max(0, len(words.start) - WINDOW + 1))
    start = start[words.text[start] == words.text[start + WINDOW - 1]]
    codes = span_codes(prefix_sums(words.codes(), WORD_BASE), start, start + WINDOW, WORD_BASE)
    _, place, times = np.unique(pairs(words.text[start], codes), return_inverse=True,
                                return_counts=True)
    start = start[times[place] > 1]
    covered[start] += 1
    covered[start + WINDOW] -= 1
    repeated = np.bincount(words.text[np.cumsum(covered[:-1]) > 0], minlength=n)
    return [np.diff(words.first), per_text(inside & ((data & 0xC0) != 0x80)),
            per_text(SYMBOLS[data]), repeated_lines, repeated, per_text(CAPITALS[data])]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row, the id and these counts over the whole text (null: none of anything).

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier line;
    ``n_repeat_words``, the words in five-word windows that the text has twice or more;
    ``n_capitals``, the letters A to Z.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo),
                     *[pa.array(x.astype(np.int64)) for x in count_text(data, offsets)]],
                    names=["_id", *COUNTS])

    ids = dict(docs.dtypes)[id_col]
    fields = ", ".join(f"{c} long" for c in COUNTS)
    made = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return made.mapInArrow(run, f"_id {ids}, {fields}").withColumnRenamed("_id", id_col)


def shares() -> dict[str, Column]:
    """What the rules look at, made of the counts."""
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
            "repeated": F.col("n_repeat_words") / words, "capitals": F.col("n_capitals") / words,
            "dup_lines": F.col("n_dup_lines").cast("double"),
            "words": F.col("n_words").cast("double")}


@dataclass
class DecisionList:
    """Rules that reject a text, in order; each is a list of (name, at_least, threshold)."""

    rules: list[list[tuple[str, bool, float]]] = field(default_factory=list)

    def kept(self) -> Column:
        """Whether a row of statistics is kept: no rule applies to it."""
        values, verdict = shares(), None
        for rule in self.rules:
            applies = F.lit(True)
            for name, at_least, limit in rule:
                applies &= values[name] >= limit if at_least else values[name] < limit
            verdict = (F.when if verdict is None else verdict.when)(applies, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)


def holds(x: dict[str, np.ndarray], rule: list[tuple[str, bool, float]]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for name, at_least, limit in rule:
        out &= (x[name] >= limit) == at_least
    return out


def grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list[tuple[str, bool, float]]:
    """Add the condition with the greatest information gain until only bad rows are left."""
    rule: list[tuple[str, bool, float]] = []
    covered = np.ones(len(bad), bool)
    while bad[covered].any() and not bad[covered].all() and len(rule) < 6:
        share, best = bad[covered].mean(), (1e-9, None)
        for name, values in x.items():
            order = np.argsort(values[covered], kind="stable")
            v, b = values[covered][order], bad[covered][order]
            cuts = np.flatnonzero(np.diff(v)) + 1
            below = np.concatenate([[0], np.cumsum(b)])[cuts]
            for at_least, hit, n in ((True, b.sum() - below, len(b) - cuts), (False, below, cuts)):
                gain = hit * (np.log2(np.maximum(hit, 1e-9) / n) - np.log2(share))
                if len(gain) and gain.max() > best[0]:
                    k = cuts[gain.argmax()]
                    best = (gain.max(), (name, at_least, float((v[k - 1] + v[k]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        covered = holds(x, rule)
    return rule


def cover(x: dict[str, np.ndarray], bad: np.ndarray, precision: float, seed: int = 1
          ) -> DecisionList:
    """Learn rules for the bad rows. A rule must be right for ``precision`` of the pruning rows
    that it covers, so that good rows are rarely rejected."""
    prune = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    made, left = DecisionList(), np.ones(len(bad), bool)
    while (left & bad & ~prune).any() and len(made.rules) < 20:
        rule = grow({k: v[left & ~prune] for k, v in x.items()}, bad[left & ~prune])
        test, truth = {k: v[left & prune] for k, v in x.items()}, bad[left & prune]

        def worth(part: list[tuple[str, bool, float]]) -> float:
            hit = holds(test, part)
            right = (hit & truth).sum()
            return (2 * right - hit.sum()) / max(1, hit.sum())

        if not rule or not len(truth):
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = holds(test, rule)
        if hit.sum() < 3 or truth[hit].mean() < precision:
            break
        made.rules.append(rule)
        left &= ~holds(x, rule)
    return made


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality", per_label: int = 5000,
                precision: float = 0.9) -> DecisionList:
    """Learn from the texts of about ``per_label`` rows of each label (0: bad, 1: good). Without
    labelled rows the list is empty and keeps everything."""
    sample = balanced_sample(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, per_label)
    known = docs.select(id_col, text_col).join(F.broadcast(sample.select(id_col, label_col)), id_col)
    ids = known.select(F.struct(id_col, label_col).alias("key"), text_col)
    rows = text_statistics(ids, "key", text_col).select(
        F.col(f"key.{label_col}").alias("label"), F.col(f"key.{id_col}").alias("id"),
        *[c.alias(k) for k, c in shares().items()]).toArrow().sort_by("id")
    if not len(rows):
        return DecisionList()
    x = {k: rows[k].to_numpy() for k in shares()}
    return cover(x, rows["label"].to_numpy() == 0, precision)
