"""Near duplicates by a chosen-path join on five-word shingles.

Every different text is embedded as 64 MinHash tokens. In one run, a text follows all paths of
tokens that a seeded function of the path so far chooses, about 1 / similarity tokens at each
step, so two texts above the similarity share a path with a known chance, and others hardly ever.
Texts at the end of one path are a bucket. A large bucket is split by further steps; what still is
large consists of texts that are alike, and is compared block by block. Runs with other seeds are
repeated until the chance to share a bucket reaches the target recall.

Inside the buckets, short sketches of the tokens are compared, which leaves loose groups. Each
text is in one loose group, where the exact similarities of all its pairs are computed; only the
number of links and one link per text leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.components import components
from shoplane.llm.landing import landed
from shoplane.llm.wordcodes import (SECOND_BASE, WORD_BASE, Words, mixed, prefix_sums, span_codes,
                                    text_slices)

SHINGLE_WORDS = 5
TOKENS = 64
STEPS = 3
MORE_STEPS = 2
BUCKET = 300  # a bucket with more texts is split
SLICE_BYTES = 500_000

Batches = Iterator[pa.RecordBatch]
FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
PLACES = mixed(np.arange(TOKENS, dtype=np.uint64) + np.uint64(77))


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two texts of just that similarity share a path with chance ``recall``, also
    where their bucket is large and split by all further steps. On the way, each shared path has a
    Poisson number of shared next steps, one on average."""
    lives = 1.0
    for _ in range(STEPS + MORE_STEPS):
        lives = 1 - exp(-lives)
    return ceil(log(1 - recall) / log(1 - lives))


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the word sequences of each text (of all its words, where it has fewer than five),
    each one's text, and the prefix sums over the words."""
    sums = prefix_sums(words.codes(), WORD_BASE)
    start = np.arange(len(words.start))
    end = words.first[words.text + 1]
    keep = (start + SHINGLE_WORDS <= end) | (start == words.first[words.text])
    start, end = start[keep], np.minimum(start[keep] + SHINGLE_WORDS, end[keep])
    return span_codes(sums, start, end, WORD_BASE), words.text[keep], sums


def embed(batches: Batches) -> Batches:
    """(row, text) to the row, two codes of the words in order, the MinHash tokens and a sketch of
    one byte for each. Texts without words are left out."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            words = Words(data, offsets)
            if not len(words.start):
                continue
            codes, text, sums = shingles(words)
            own = np.flatnonzero(np.diff(words.first))
            begin = np.searchsorted(text, own)
            low = (codes >> np.uint64(32)).astype(np.uint32)
            tokens = np.stack([np.minimum.reduceat(low * f, begin) for f in FACTORS], axis=1)
            first, last = words.first[own], words.first[own + 1]
            other = prefix_sums(words.codes(), SECOND_BASE)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(own + lo)),
                pa.array(span_codes(sums, first, last, WORD_BASE).view(np.int64)),
                pa.array(span_codes(other, first, last, SECOND_BASE).view(np.int64)),
                pa.array([t.tobytes() for t in tokens], pa.binary()),
                pa.array([t.tobytes() for t in (tokens >> 7).astype(np.uint8)], pa.binary()),
            ], names=["row", "code", "code2", "tokens", "sketch"])


def step(paths: np.ndarray, tokens: np.ndarray, similarity: float
         ) -> tuple[np.ndarray, np.ndarray]:
    """The next paths, and the index of the path that each continues."""
    chance = np.uint64(2**64 / (similarity * TOKENS))
    made = mixed(paths[:, None] ^ (tokens.astype(np.uint64) * np.uint64(WORD_BASE) + PLACES))
    at, token = np.nonzero(made < chance)
    return mixed(made[at, token] + np.uint64(1)), at


def follow_paths(runs: int, similarity: float) -> Callable[[Batches], Batches]:
    """(row, tokens) to (path, row), for every path of every run."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for lo in range(0, len(batch), 4096):
                part = batch.slice(lo, 4096)
                tokens = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint32)
                tokens = tokens.reshape(-1, TOKENS)
                for seed in range(runs):
                    at = np.arange(len(tokens))
                    paths = np.full(len(at), mixed(np.array([seed + 1], np.uint64))[0])
                    for _ in range(STEPS):
                        paths, back = step(paths, tokens[at], similarity)
                        at = at[back]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(paths.view(np.int64)), part.column(0).take(pa.array(at))],
                        names=["path", "row"])
    return run


def follow_further(similarity: float) -> Callable[[Batches], Batches]:
    """(path, row, sketch) to (path, row) one step on; the sketch's bytes serve as tokens."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for lo in range(0, len(batch), 8192):
                part = batch.slice(lo, 8192)
                sketch = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8)
                paths, at = step(np.asarray(part.column(0)).view(np.uint64),
                                 sketch.reshape(-1, TOKENS), similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths.view(np.int64)), part.column(1).take(pa.array(at))],
                    names=["path", "row"])
    return run


def whole_buckets(batches: Batches, rows: int = 20_000) -> Iterator[pa.Table]:
    """Rows that arrive sorted by their first column, cut only where its value changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            key = np.asarray(table.column(0))
            cut = int(np.searchsorted(key == key[-1], True))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node of each node's component, for links between nodes below ``n``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def loose_links(least: int) -> Callable[[Batches], Batches]:
    """Sorted (path, row, sketch) to links between texts of a bucket whose sketches agree in
    ``least`` places: one for each text that is alike another, enough to hold them together."""
    def run(batches: Batches) -> Batches:
        for table in whole_buckets(batches):
            path = np.asarray(table.column(0))
            row = np.asarray(table.column(1))
            sketch = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8)
            sketch = sketch.reshape(-1, TOKENS)
            at, far, pairs = np.arange(len(path)), 1, []
            while len(at := at[at + far < len(path)]) and len(
                    at := at[path[at] == path[at + far]]):
                alike = at[(sketch[at] == sketch[at + far]).sum(axis=1) >= least]
                pairs.append((alike, alike + far))
                far += 1
            if pairs:
                a, b = (np.concatenate(x) for x in zip(*pairs))
                root = roots(len(path), a, b)
                linked = np.flatnonzero(root != np.arange(len(path)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[linked]), pa.array(row[root[linked]])], names=["a", "b"])
    return run


def in_blocks(rows: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Deal the rows of each large ``key`` into blocks and repeat them for each pair of blocks:
    ``bucket`` names the pair, ``part`` the row's block and ``cross`` tells that only pairs of
    different blocks are meant."""
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    return (rows.join(sizes.hint("merge"), key).withColumn("part", F.pmod(F.xxhash64("row"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("cross", F.col("part") != F.col("other"))
            .withColumn("bucket", F.when(F.col("size") <= BUCKET, F.col(key)).otherwise(F.xxhash64(
                key, F.least("part", "other"), F.greatest("part", "other")))))


def spell(batches: Batches) -> Batches:
    """(row, text, group) to the text's distinct shingle codes."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            codes, text, _ = shingles(Words(data, offsets))
            cuts = np.searchsorted(text, np.arange(hi - lo + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                 pa.array([np.unique(codes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])],
                          pa.binary())], names=["row", "group", "codes"])


def exact_links(similarity: float) -> Callable[[Batches], Batches]:
    """Sorted (bucket, row, part, cross, codes) to each text's number of links in its bucket,
    and the least text that holds it together with others."""
    def run(batches: Batches) -> Batches:
        for table in whole_buckets(batches, 2000):
            bucket = np.asarray(table.column(0))
            cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
            row, part = np.asarray(table.column(1)), np.asarray(table.column(2))
            cross = table.column(3).to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table.column(4).to_pylist()]
            n_links, root = np.zeros(len(row), np.int64), np.arange(len(row))
            for lo, hi in zip(cuts, cuts[1:]):
                size = np.array([len(x) for x in sets[lo:hi]])
                owner = np.repeat(np.arange(hi - lo), size)
                _, place, times = np.unique(np.concatenate(sets[lo:hi]), return_inverse=True,
                                            return_counts=True)
                shared = times[place] > 1
                owner, place = owner[shared], (np.cumsum(times > 1) - 1)[place[shared]]
                order = np.argsort(place, kind="stable")
                owner, place = owner[order], place[order]
                common = np.zeros((hi - lo, hi - lo), np.float32)
                for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
                    a, b = np.searchsorted(place, [first, first + 4096])
                    held = np.zeros((hi - lo, int(place[b - 1]) - first + 1), np.float32)
                    held[owner[a:b], place[a:b] - first] = 1
                    common += held @ held.T
                alike = common >= similarity * (size[:, None] + size - common) - 1e-3
                np.fill_diagonal(alike, False)
                if cross[lo:hi].any():
                    alike &= part[lo:hi, None] != part[lo:hi]
                n_links[lo:hi] = alike.sum(axis=1)
                root[lo:hi] = lo + roots(hi - lo, *np.nonzero(alike))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(row[root]), pa.array(n_links)], names=["a", "b", "links"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``.

    Returns one row per input row: the id, ``class_id`` (the least id that links lead to) and
    ``n_links`` (how many different texts are that similar to the document's own). Copies, which
    differ in white space at most, are one text. Texts of fewer than five words are one shingle.
    Documents without words, null texts included, are a class of their own. Null ids are allowed;
    a class of nothing but null ids has a null ``class_id``.
    """
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"))
    embedded = landed(texts.mapInArrow(embed, "row long, code long, code2 long, tokens binary, "
                                            "sketch binary"), "tokens")
    copies = embedded.groupBy("code", "code2").agg(F.min("row").alias("node"))
    nodes = landed(embedded.select("row", "code", "code2").distinct()
                   .join(copies, ["code", "code2"]).select("row", "node"), "copies")
    own = nodes.where("row = node").select("row")

    follow = follow_paths(runs_for(recall, similarity), similarity)
    fields = "path long, row long"
    # Most paths lead to a single text, so sketches are joined only where texts meet.
    sketches = embedded.select("row", "sketch").dropDuplicates(["row"]).hint("merge")
    buckets = landed(embedded.select("row", "tokens").dropDuplicates(["row"]).join(own, "row")
                     .mapInArrow(follow, fields), "paths")
    error = (similarity * (1 - similarity) / TOKENS) ** 0.5
    compare = loose_links(int((similarity - 3.3 * error) * TOKENS))
    links = None
    for turn in range(MORE_STEPS + 1):
        sizes = landed(buckets.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
                       .where("size > 1"), "path-sizes")
        last = turn == MORE_STEPS or not sizes.where(F.col("size") > BUCKET).limit(1).count()
        ready = in_blocks(buckets, "path", sizes if last else sizes.where(F.col("size") <= BUCKET))
        found = (ready.select("bucket", "row").join(sketches, "row")
                 .select("bucket", "row", "sketch").repartition("bucket")
                 .sortWithinPartitions("bucket", "row").mapInArrow(compare, "a long, b long"))
        links = found if links is None else links.unionByName(found)
        if last:
            break
        buckets = landed(buckets.join(sizes.where(F.col("size") > BUCKET).select("path"), "path")
                         .join(sketches, "row").select("path", "row", "sketch")
                         .mapInArrow(follow_further(similarity), fields), "paths")

    hung = components(links)
    groups = hung.select(F.col("a").alias("row"), F.col("b").alias("group")).unionByName(
        hung.select(F.col("b").alias("row"), F.col("b").alias("group")).distinct())
    sets = landed(texts.join(groups.hint("merge"), "row").dropDuplicates(["row"]).select("row", "text", "group")
                  .mapInArrow(spell, "row long, group long, codes binary"), "shingles")
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    exact = landed(in_blocks(sets, "group", sizes).select("bucket", "row", "part", "cross", "codes")
                   .repartition("bucket").sortWithinPartitions("bucket", "row")
                   .mapInArrow(exact_links(similarity), "a long, b long, links long"), "exact-links")

    hung = components(exact.select("a", "b")).select(F.col("a").alias("node"), F.col("b").alias("root"))
    counts = exact.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = landed(rows.join(nodes, "row", "left").join(hung, "node", "left")
                     .join(counts, "node", "left")
                     .select("id", F.coalesce("root", "node", "row").alias("class"),
                             F.coalesce("links", F.lit(0)).alias("n_links")), "classes")
    least = classes.groupBy("class").agg(F.min("id").alias("class_id"))
    return classes.join(least, "class").select(F.col("id").alias(id_col), "class_id", "n_links")
