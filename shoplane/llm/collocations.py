"""Collocations: phrases whose words stand together more often than apart.

Every word opens a suffix, of which the first three words count. Suffixes are routed to tasks by
their leading word; one that leads very many suffixes is spread over several tasks. There, pointers
to the suffixes are sorted word by word with a three-way quicksort: the part that equals the pivot is
one phrase, its size is the phrase's count, and parts too small to hold a frequent phrase are left
unsorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.wordcodes import Words, mixed, text_slices
from shoplane.sources.landing import landed

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))  # no phrase reaches over these
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
SLICE_BYTES = 4_000_000
ROUTE_SUFFIXES = 1_000_000  # how many suffixes a task is meant to sort
SMALL = 1 << 15  # parts of so many suffixes are sorted by all their words at once

Batches = Iterator[pa.RecordBatch]


def keyed_words(batches: Batches) -> Iterator[tuple[pa.Array, Words, np.ndarray, np.ndarray]]:
    """For slices of (lang, lang_code, text): each text's language, the words in lower case, each
    one's key (the same word in another language has another) and whether the next word follows."""
    for batch in batches:
        codes = np.asarray(batch.column(1)).view(np.uint64)
        for lo, hi, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            words = Words(data, offsets, GAPS)
            if not len(words.start):
                continue
            keys = mixed(words.codes() ^ codes[lo:hi][words.text]) | np.uint64(1)
            breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
            follows = ((breaks[words.end[:-1]] == breaks[words.start[1:]])
                       & (words.text[:-1] == words.text[1:]))
            yield batch.column(0).slice(lo, hi - lo), words, keys, follows


def count_words(batches: Batches) -> Batches:
    """The different words of each slice: key, language, word and count."""
    for langs, words, keys, _ in keyed_words(batches):
        key, at, n = np.unique(keys, return_index=True, return_counts=True)
        size = words.end[at] - words.start[at]
        cuts = np.concatenate([[0], np.cumsum(size)])
        letters = words.data[np.arange(cuts[-1]) + np.repeat(words.start[at] - cuts[:-1], size)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), langs.take(pa.array(words.text[at])),
             pa.StringArray.from_buffers(len(at), pa.py_buffer(cuts.astype(np.int32)),
                                         pa.py_buffer(letters)), pa.array(n)],
            names=["key", "lang", "word", "n"])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def route_suffixes(routes: int, frequent: np.ndarray, spread: np.ndarray
                   ) -> Callable[[Batches], Batches]:
    """Each slice's suffixes of two words or more, one row for each route, with equal ones counted.
    The sorted keys ``frequent`` lead so many suffixes that each takes ``spread`` routes."""
    def run(batches: Batches) -> Batches:
        for _, _, keys, follows in keyed_words(batches):
            first = np.flatnonzero(follows)
            k1, k2 = keys[first], keys[first + 1]
            third = np.append(follows, False)[first + 1]
            k3 = np.where(third, keys[np.where(third, first + 2, 0)], np.uint64(0))
            ways = np.ones(len(k1), np.uint64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, k1), len(frequent) - 1)
                ways = np.where(frequent[at] == k1, spread[at], ways)
            route = ((k1 >> np.uint64(8)) % np.uint64(routes)
                     + mixed(k2 ^ mixed(k3)) % ways) % np.uint64(routes)
            order = np.lexsort((k3, k2, k1, route))
            route, k1, k2, k3, ways = (c[order] for c in (route, k1, k2, k3, ways))
            cuts = runs(route, k1, k2, k3)
            n = np.diff(cuts, append=len(order)).astype(np.uint32)
            columns = k1[cuts], k2[cuts], k3[cuts], n, (ways[cuts] > 1).view(np.uint8)
            route = route[cuts]
            ends = runs(route)
            offsets = np.append(ends, len(route))
            yield pa.RecordBatch.from_arrays(
                [pa.array(route[ends].astype(np.int32)), *[pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer((offsets * c.itemsize).astype(np.int32)),
                                             pa.py_buffer(c)]) for c in columns]],
                names=["route", "k1", "k2", "k3", "n", "spread"])
    return run


def frequent_phrases(keys: list[np.ndarray], weight: np.ndarray, least: list[int]
                     ) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of two words and more, and how often each starts a suffix; columns of keys (0 behind
    the phrase) and counts. ``least[d]`` is the count from which a phrase of ``d + 1`` words is
    wanted."""
    parts = [(np.arange(len(weight)), 0)]
    while parts:
        at, depth = parts.pop()
        if not len(at) or weight[at].sum() < min(least[depth:]):
            continue
        if len(at) <= SMALL:
            at = at[np.lexsort([k[at] for k in keys[:depth - 1 if depth else None:-1]])]
            for d in range(max(depth, 1), len(keys)):
                cuts = runs(*[k[at] for k in keys[:d + 1]])
                n = np.add.reduceat(weight[at], cuts)
                keep = (n >= least[d]) & (keys[d][at[cuts]] != 0)
                found = at[cuts[keep]]
                yield *[k[found] if i <= d else np.zeros(len(found), np.uint64)
                        for i, k in enumerate(keys)], n[keep]
            continue
        own = keys[depth][at]
        pivot = own[len(own) // 2]
        same = at[own == pivot]
        parts += [(at[own < pivot], depth), (at[own > pivot], depth)]
        n = weight[same].sum()
        if depth and pivot and n >= least[depth]:
            yield *[k[same[:1]] if i <= depth else np.zeros(1, np.uint64)
                    for i, k in enumerate(keys)], np.array([n])
        if depth + 1 < len(keys) and (pivot or not depth):
            parts.append((same, depth + 1))


def count_phrases(least: int) -> Callable[[Batches], Batches]:
    """One route's suffixes to its phrases. The words behind a spread leading word may go on in other
    routes, so its pairs are kept however few they are here."""
    def run(batches: Batches) -> Batches:
        columns = [[] for _ in range(5)]
        for batch in batches:
            for held, column in zip(columns, batch.columns[1:]):
                held += column.to_pylist()
        k1, k2, k3, n, spread = (np.frombuffer(b"".join(held), kind) for held, kind in zip(
            columns, (np.uint64, np.uint64, np.uint64, np.uint32, bool)))
        n = n.astype(np.int64)
        for chosen, pairs in ((~spread, least), (spread, 1)):
            keys = [k[chosen] for k in (k1, k2, k3)]
            for *phrase, count in frequent_phrases(keys, n[chosen], [pairs, pairs, least]):
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(k.view(np.int64)) for k in phrase], pa.array(count)],
                    names=["k1", "k2", "k3", "a"])
    return run


def exact(count: str) -> str:
    return f"cast({count} as decimal(16, 0))"


def score(l: str, r: str) -> F.Column:
    """floor(1000000 * a * a / (l * r)), in whole numbers."""
    return F.expr(f"({exact('a')} * {exact('a')} * 1000000BD) div ({exact(l)} * {exact(r)})")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10,
                 held_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's best phrases of two and three words.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; no phrase reaches over
    these. A phrase that occurs ``a`` times, ``least`` at least, is cut in two parts that occur ``l``
    and ``r`` times; its score is floor(1000000 * a * a / (l * r)) at the lowest-scoring cut, of equal
    ones the first. A phrase is dropped if a longer frequent one holds it in ``held_percent`` of its
    occurrences. The first ``top`` of a language go by score, then count, then text.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Null and empty texts have no words; repeated rows count each time.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_code"),
                        F.col(text_col).alias("text"))
    words = landed(texts.mapInArrow(count_words, "key long, lang string, word string, n long")
                   .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = landed(words.groupBy("lang").agg(F.sum("n").alias("n")), "languages")

    routes = (totals.agg(F.sum("n")).first()[0] or 0) // ROUTE_SUFFIXES + 1
    # There are fewer of these words than routes.
    heads = words.where(F.col("n") > ROUTE_SUFFIXES).select("key", "n").toPandas()
    keys = heads["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    spread = (heads["n"].to_numpy(np.int64) // ROUTE_SUFFIXES + 1).astype(np.uint64)
    blob = "k1 binary, k2 binary, k3 binary, n binary, spread binary"
    phrases = landed(
        texts.mapInArrow(route_suffixes(routes, keys[order], spread[order]), f"route int, {blob}")
        .repartitionById(routes, F.col("route"))
        .mapInArrow(count_phrases(least), "k1 long, k2 long, k3 long, a long")
        .groupBy("k1", "k2", "k3").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")

    def word(i: int) -> DataFrame:
        return words.where(F.col("n") >= least).select(
            F.col("key").alias(f"k{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
            *(["lang"] if i == 1 else []))

    pairs = landed(phrases.where("k3 = 0").drop("k3").join(word(1), "k1").join(word(2), "k2"), "pairs")
    triples = (phrases.where("k3 != 0")
               .join(pairs.select("k1", "k2", "lang", "word1", "word2", "n1", F.col("a").alias("n12")),
                     ["k1", "k2"])
               .join(pairs.select(F.col("k1").alias("k2"), F.col("k2").alias("k3"),
                                  F.col("word2").alias("word3"), F.col("n2").alias("n3"),
                                  F.col("a").alias("n23")), ["k2", "k3"]))
    longer = phrases.where("k3 != 0")
    held = (longer.select("k1", "k2", "a").unionByName(
        longer.select(F.col("k2").alias("k1"), F.col("k3").alias("k2"), "a"))
        .groupBy("k1", "k2").agg(F.max("a").alias("longer")))
    own = (pairs.join(held, ["k1", "k2"], "left")
           .where(F.coalesce(100 * F.col("longer") < held_percent * F.col("a"), F.lit(True)))
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a",
                   F.col("n1").alias("l"), F.col("n2").alias("r"), score("n1", "n2").alias("score")))
    cut = F.least(*[F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"),
                             F.col(r).alias("r")) for k, l, r in ((1, "n1", "n23"), (2, "n12", "n3"))])
    triples = triples.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                             cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share first, so that no task sorts all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = own.unionByName(triples).withColumn("rank", F.row_number().over(share))
    ranked = ranked.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
