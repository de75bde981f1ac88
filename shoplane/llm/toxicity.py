"""Toxicity scores: a bidirectional gated recurrent network over overlapping word windows.

Each word enters by itself and by its character n-grams: a learned vector for either, and how
strongly either is tied to the toxic label in the training texts (a signed likelihood ratio). Two
gated recurrent layers read a window forwards and backwards, attention pools their states, and a
text is as toxic as its most toxic window. The network is trained with numpy on a bounded sample;
only the most toxic window of a training text passes a gradient back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.samples import balanced_sample
from shoplane.llm.wordcodes import (BYTE_BASE, BYTE_CODE, Words, prefix_sums, raw_texts, span_codes,
                                    text_slices)

WINDOW, STRIDE = 16, 8
HIDDEN, EMBEDDED = 8, 4
BUCKETS = 2**15
GRAMS = (3, 4, 5, 6)
BAG = 6  # windows of a text that one training step looks at
SEED = 11

CHARACTERS = np.arange(256)
IS_GAP = ~((CHARACTERS >= 128) | np.isin(CHARACTERS, list(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")))
LOWER = np.where((CHARACTERS >= 65) & (CHARACTERS <= 90), CHARACTERS + 32,
                 CHARACTERS).astype(np.uint8)


class Vocabulary:
    """The words of some texts: ``index`` gives each word's place among the distinct ones, which
    have a bucket each (``word``) and buckets of their character n-grams (``gram``, ``owner``)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        data[1:][accented] += 0x20
        words = Words(data, offsets, IS_GAP)
        self.first = words.first
        sums = prefix_sums(BYTE_CODE[data], BYTE_BASE)
        codes, at, self.index = np.unique(
            span_codes(sums, words.start, words.end, BYTE_BASE), return_index=True,
            return_inverse=True)
        self.word = (codes % np.uint64(BUCKETS)).astype(np.int64)
        start, end = words.start[at], words.end[at]
        grams, owners = [], []
        for n in GRAMS:
            count = np.maximum(end - start - n + 1, 0)
            owner = np.repeat(np.arange(len(at)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            begin = start[owner] + place
            leads = (place == 0).astype(np.uint64)  # the first n-gram of a word is another one
            grams.append((span_codes(sums, begin, begin + n, BYTE_BASE) + leads)
                         % np.uint64(BUCKETS))
            owners.append(owner)
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.owner = np.concatenate(owners)[order]
        self.gram = np.concatenate(grams)[order].astype(np.int64)
        count = np.bincount(self.owner, minlength=len(at))
        self.spelled = np.flatnonzero(count)  # the distinct words that have n-grams
        self.runs = (np.cumsum(count) - count)[self.spelled]
        self.count = count[self.spelled]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows as rows of distinct-word places (padded with their number), and each
        window's text. A text that has words has a window, and its last one reaches its end."""
        words = np.diff(self.first)
        n = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(words)), n)
        place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        at = place[:, None] * STRIDE + np.arange(WINDOW)
        inside = at < words[text][:, None]
        index = np.append(self.index, len(self.word))
        return index[np.where(inside, at + self.first[text][:, None], -1)], text


def bucket_counts(buckets: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """By bucket: in how many of the texts it occurs, and in how many toxic ones."""
    pairs = np.unique(buckets * len(toxic) + text)
    bucket = pairs // len(toxic)
    return np.stack([np.bincount(bucket, minlength=BUCKETS),
                     np.bincount(bucket, weights=toxic[pairs % len(toxic)], minlength=BUCKETS)])


def label_ties(counts: np.ndarray, share: float) -> np.ndarray:
    """By bucket: the signed root of the likelihood ratio between its share of toxic texts and
    the overall ``share``, scaled to about -3 to 3."""
    n, bad = counts
    share = np.clip(share, 1e-6, 1 - 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.where(bad > 0, bad * np.log(bad / n / share), 0)
                 + np.where(bad < n, (n - bad) * np.log((1 - bad / n) / (1 - share)), 0))
    ratio = np.where(n > 0, np.sqrt(np.maximum(2 * ratio, 0)), 0)
    return np.clip(np.where(bad > n * share, ratio, -ratio) / 6, -3, 3).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Parameters by name. ``word_tie`` and ``gram_tie`` stay as counted; the rest is trained."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, word_tie: np.ndarray, gram_tie: np.ndarray) -> Network:
        rng = np.random.default_rng(SEED)
        inputs = 2 + 2 * EMBEDDED
        p = {"word_tie": word_tie, "gram_tie": gram_tie,
             "word": rng.normal(0, 0.05, (BUCKETS, EMBEDDED)),
             "gram": rng.normal(0, 0.05, (BUCKETS, EMBEDDED)),
             "look": rng.normal(0, 0.1, 2 * HIDDEN), "out": rng.normal(0, 0.5, 2 * HIDDEN),
             "bias": np.zeros(1)}
        for way in "fb":
            p |= {f"in_{way}": rng.normal(0, inputs**-0.5, (inputs, 3 * HIDDEN)),
                  f"in_bias_{way}": np.zeros(3 * HIDDEN),
                  f"state_{way}": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN))}
        return cls({k: v.astype(np.float32) for k, v in p.items()})

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """One input row per distinct word, and a last one of zeros for the padding."""
        x = np.zeros((len(v.word) + 1, 2 + 2 * EMBEDDED), np.float32)
        x[:-1, 0] = self.p["word_tie"][v.word]
        x[:-1, 2:2 + EMBEDDED] = self.p["word"][v.word]
        if len(v.gram):
            x[v.spelled, 1] = np.maximum.reduceat(self.p["gram_tie"][v.gram], v.runs)
            x[v.spelled, 2 + EMBEDDED:] = (np.add.reduceat(self.p["gram"][v.gram], v.runs)
                                           / v.count[:, None])
        return x

    def read(self, x: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The toxicity (log-odds) of each window; ``keep`` gets what the gradient needs."""
        n, p = len(windows), self.p
        states = np.empty((n, WINDOW, 2 * HIDDEN), np.float32)
        for way, steps in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            fed = x @ p[f"in_{way}"] + p[f"in_bias_{way}"]
            h = np.zeros((n, HIDDEN), np.float32)
            own = slice(0, HIDDEN) if way == "f" else slice(HIDDEN, None)
            for t in steps:
                a, b = fed[windows[:, t]], h @ p[f"state_{way}"]
                gates = sigmoid(a[:, :2 * HIDDEN] + b[:, :2 * HIDDEN])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(a[:, 2 * HIDDEN:] + reset * b[:, 2 * HIDDEN:])
                if keep is not None:
                    keep[way, t] = (h, hold, reset, new, b[:, 2 * HIDDEN:])
                h = new + hold * (h - new)
                states[:, t, own] = h
        look = states @ p["look"]
        look[windows == len(x) - 1] = -1e9
        look = np.exp(look - look.max(axis=1, keepdims=True))
        look /= look.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", look, states)
        if keep is not None:
            keep["pooled"] = (states, look, pooled)
        return pooled @ p["out"] + p["bias"][0]

    def gradient(self, x: np.ndarray, windows: np.ndarray, v: Vocabulary, keep: dict,
                 d: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the trained parameters, given the windows' output gradients ``d``."""
        p, g = self.p, {}
        states, look, pooled = keep["pooled"]
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * p["out"]
        d_states = look[:, :, None] * d_pooled[:, None]
        d_look = np.einsum("nth,nh->nt", states, d_pooled)
        d_look = look * (d_look - (look * d_look).sum(axis=1, keepdims=True))
        g["look"] = np.einsum("nt,nth->h", d_look, states)
        d_states += d_look[:, :, None] * p["look"]
        d_x = np.zeros_like(x)
        for way, steps in (("f", range(WINDOW - 1, -1, -1)), ("b", range(WINDOW))):
            own = slice(0, HIDDEN) if way == "f" else slice(HIDDEN, None)
            d_h = np.zeros((len(windows), HIDDEN), np.float32)
            d_in, d_state = np.zeros_like(p[f"in_{way}"]), np.zeros_like(p[f"state_{way}"])
            d_bias = np.zeros_like(p[f"in_bias_{way}"])
            for t in steps:
                h, hold, reset, new, b = keep[way, t]
                d_h = d_h + d_states[:, t, own]
                d_new = d_h * (1 - hold) * (1 - new * new)
                d_hold = d_h * (h - new) * hold * (1 - hold)
                d_reset = d_new * b * reset * (1 - reset)
                d_a = np.hstack([d_hold, d_reset, d_new])
                d_b = np.hstack([d_hold, d_reset, d_new * reset])
                d_in += x[windows[:, t]].T @ d_a
                d_bias += d_a.sum(axis=0)
                d_state += h.T @ d_b
                np.add.at(d_x, windows[:, t], d_a @ p[f"in_{way}"].T)
                d_h = d_h * hold + d_b @ p[f"state_{way}"].T
            g |= {f"in_{way}": d_in, f"in_bias_{way}": d_bias, f"state_{way}": d_state}
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], v.word, d_x[:-1, 2:2 + EMBEDDED])
        if len(v.gram):
            share = d_x[v.spelled, 2 + EMBEDDED:] / v.count[:, None]
            np.add.at(g["gram"], v.gram, np.repeat(share, v.count, axis=0))
        return g


def most_toxic(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The greatest window score of each text; far below zero where there is no window."""
    best = np.full(n, -12.0, np.float32)
    np.maximum.at(best, text, scores)
    return best


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 12, step: int = 128,
          rate: float = 0.01) -> Network:
    """Fit a network to texts and their 0/1 labels."""
    data, offsets = raw_texts(texts)
    v = Vocabulary(data, offsets)
    toxic = toxic.astype(np.float32)
    spelled = np.zeros(len(v.word), np.int64)
    spelled[v.spelled] = v.count
    begin = np.cumsum(spelled) - spelled
    word_counts = gram_counts = np.zeros((2, BUCKETS))
    for lo in range(0, len(toxic), 50):  # a text's n-grams take far more room than the text
        first = v.first[lo:lo + 51]
        text = np.repeat(np.arange(lo, lo + len(first) - 1), np.diff(first))
        word = v.index[first[0]:first[-1]]
        n = spelled[word]
        grams = np.repeat(begin[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        word_counts = word_counts + bucket_counts(v.word[word], text, toxic)
        gram_counts = gram_counts + bucket_counts(v.gram[grams], np.repeat(text, n), toxic)
    net = Network.new(*(label_ties(c, toxic.mean()) for c in (word_counts, gram_counts)))
    windows, owner = v.windows()
    if not len(windows):
        return net
    # A bag holds the windows with the strongest ties to the label, and some others.
    rng = np.random.default_rng(SEED)
    x = net.inputs(v)
    tie = (x[:, 0] + x[:, 1])[windows].max(axis=1)
    order = np.lexsort((-tie, owner))
    rank = np.empty(len(order), np.int64)
    size = np.bincount(owner, minlength=len(toxic))
    rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    first = np.cumsum(size) - size
    trained = [k for k in net.p if not k.endswith("_tie")]
    mean = {k: np.zeros_like(net.p[k]) for k in trained}
    square = {k: np.zeros_like(net.p[k]) for k in trained}
    strongest = order[np.minimum(first[:, None] + np.arange(BAG - 2), len(order) - 1)]
    steps = 0
    for _ in range(epochs):
        for own in np.array_split(rng.permutation(np.flatnonzero(size)),
                                  max(1, np.count_nonzero(size) // step)):
            other = first[own, None] + rng.integers(0, size[own, None], (len(own), 2))
            bag = np.hstack([np.where(np.arange(BAG - 2) < size[own, None], strongest[own],
                                      strongest[own, :1]), other])
            part, x = narrowed(v, windows[bag.ravel()], net)
            best = net.read(x, part[0]).reshape(bag.shape).argmax(axis=1)
            chosen = part[0].reshape(*bag.shape, WINDOW)[np.arange(len(own)), best]
            keep: dict = {}
            out = net.read(x, chosen, keep)
            g = net.gradient(x, chosen, part[1], keep,
                             (sigmoid(out) - toxic[own]).astype(np.float32) / len(own))
            steps += 1
            for k in trained:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] ** 2 - square[k])
                net.p[k] -= (rate * (mean[k] / (1 - 0.9**steps))
                             / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6)).astype(np.float32)
    return net


def narrowed(v: Vocabulary, windows: np.ndarray, net: Network):
    """The windows over only the distinct words that they hold, and those words' inputs."""
    used, place = np.unique(windows, return_inverse=True)
    padded = used[-1] == len(v.word)
    used = used[:-1] if padded else used
    part = Vocabulary.__new__(Vocabulary)
    part.word = v.word[used]
    count = np.zeros(len(v.word), np.int64)
    begin = np.zeros(len(v.word), np.int64)
    count[v.spelled], begin[v.spelled] = v.count, v.runs
    n = count[used]
    part.spelled = np.flatnonzero(n)
    part.count = n[part.spelled]
    part.runs = (np.cumsum(n) - n)[part.spelled]
    part.gram = v.gram[np.repeat(begin[used] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    return (place.reshape(windows.shape), part), net.inputs(part)


@dataclass
class ToxicityModel:
    network: Network

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        v = Vocabulary(data, offsets)
        windows, text = v.windows()
        x = self.network.inputs(v)
        found = [self.network.read(x, windows[lo:lo + 8192])
                 for lo in range(0, len(windows), 8192)]
        return sigmoid(most_toxic(np.concatenate([*found, np.zeros(0, np.float32)]), text,
                                  len(offsets) - 1))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per row: the id and ``score``, from 0 to 1. Texts without words, null ones included,
        score next to 0."""
        network = docs.sparkSession.sparkContext.broadcast(self.network.p)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = ToxicityModel(Network(network.value))
            for batch in batches:
                for lo, hi, data, offsets in text_slices(batch.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(lo, hi - lo),
                         pa.array(model.scores(data, offsets).astype(float))],
                        names=["_id", "score"])

        ids = dict(docs.dtypes)[id_col]
        made = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        return made.mapInArrow(run, f"_id {ids}, score double").withColumnRenamed("_id", id_col)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", toxic_texts: int = 600,
                   clean_texts: int = 1500) -> ToxicityModel:
    """Train on about ``toxic_texts`` texts with label 1 and ``clean_texts`` with label 0 (other
    rows are left out), which the driver must have room for. The sample is richer in toxic texts than the labels it stands for, so their share there
    moves the scores back."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    sample = F.broadcast(balanced_sample(known, id_col, label_col, {1: toxic_texts, 0: clean_texts}))
    rows = (docs.select(id_col, text_col).join(sample, id_col)
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                    F.col(label_col).cast("int").alias("label")).toArrow())
    rows = rows.sort_by("id").combine_chunks()
    if not len(rows):
        return ToxicityModel(Network.new(np.zeros(BUCKETS), np.zeros(BUCKETS)))
    label = rows["label"].to_numpy()
    network = train(rows["text"].combine_chunks(), label)
    share = known.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    if 0 < label.mean() < 1:
        network.p["bias"] += np.log(share / (1 - share)) - np.log(label.mean() / (1 - label.mean()))
    return ToxicityModel(network)
