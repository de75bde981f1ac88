"""The prefix trie of conversations: what the conversations that share their first turns save.

A node stands for one sequence of first turns and is named by its depth and the least conversation
that starts with it. Totals over everything below a node come from splitting the forest of parent
edges: first into pieces of about the square root of all turns, which Spark deals to its tasks, and
in each piece by centroids. A part's total is added to the nodes on the way from its centroid to the
top, so a long chain costs little more than a bushy tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.near_duplicates import whole_buckets
from shoplane.sources.landing import landed

WORD = r"[^\x20\x09-\x0D]+"
# A conversation's turns are sorted in ranges of so many turn numbers.
TURN_RANGE = 1000

Batches = Iterator[pa.RecordBatch]


def with_prefix_codes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, a, b, words) with ``depth`` (from 1), ``length`` of the conversation and two
    codes, ``pa`` and ``pb``, of all turns up to this one. Running values are made range by range and
    then across the ranges, so that no task sorts a whole long conversation."""
    key = ["conv_id", "range"]
    inside = Window.partitionBy(*key).orderBy("turn", "a", "b")
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.withColumn("range", F.coalesce(F.floor(F.col("turn") / TURN_RANGE), F.lit(-2**60)))
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
        *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.sum("n").over(whole).alias("length"))
    rows = rows.join(sizes, key).withColumn("depth", F.col("earlier") + F.row_number().over(inside))
    rows = landed(rows.select(*key, "depth", "length", "words",
                              F.xxhash64("depth", "a", "b").alias("a"),
                              F.xxhash64("b", "a", "depth").alias("b")), "turns")
    codes = rows.groupBy(*key).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        *key, *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"])
    upto = Window.partitionBy(*key).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(codes, key).select(
        "conv_id", "depth", "length", "words",
        *[F.bit_xor(c).over(upto).bitwiseXOR(F.col(f"{c}0")).alias(f"p{c}") for c in "ab"])


def sums_below(parent: list[int], values: np.ndarray) -> np.ndarray:
    """For every node of a forest, the sum of ``values`` over it and all nodes below it. Parents
    stand before their children; a top's parent is -1."""
    sums = np.zeros_like(values)
    trees: dict[int, list[int]] = {}
    top = []
    for node, above in enumerate(parent):
        top.append(node if above < 0 else top[above])
        trees.setdefault(top[node], []).append(node)
    size, part = [0] * len(parent), [0] * len(parent)
    open_parts = list(trees.values())
    while open_parts:
        nodes = open_parts.pop()
        for node in nodes:
            size[node] = 1
        for node in reversed(nodes[1:]):
            size[parent[node]] += size[node]
        # Those that hold half of the part or more lie on one path; the centroid is the lowest.
        centroid = next(n for n in reversed(nodes) if 2 * size[n] >= len(nodes))
        split: dict[int, list[int]] = {}
        for node in nodes:
            above = parent[node]
            if node == centroid:
                part[node] = node
            elif node == nodes[0]:
                part[node] = -1
            else:
                part[node] = node if above == centroid else part[above]
            split.setdefault(part[node], []).append(node)
        rest = split.pop(-1, None)
        total = values[[node for nodes_below in split.values() for node in nodes_below]].sum(axis=0)
        node = centroid
        sums[node] += total
        while node != nodes[0]:
            node = parent[node]
            sums[node] += total
        del split[centroid]
        open_parts += [*split.values(), *([rest] if rest else [])]
    return sums


def add_up(names: list[str]) -> Callable[[Batches], Batches]:
    """Sorted (piece, depth, node, above, values...) to piece, node and the sums below each node; a
    node that hangs on none of its piece is a top."""
    def run(batches: Batches) -> Batches:
        for table in whole_buckets(batches):
            piece, _, node, above = (c.to_pylist() for c in table.columns[:4])
            place = {key: i for i, key in enumerate(zip(piece, node))}
            parent = [place.get(key, -1) for key in zip(piece, above)]
            values = np.stack([np.asarray(table.column(n)) for n in names], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(table.column(i).combine_chunks() for i in (0, 2)),
                 *map(pa.array, sums_below(parent, values).T)], names=["piece", "node", *names])
    return run


def summed(nodes: DataFrame, names: list[str]) -> DataFrame:
    """The sums over each node and those below it in its piece, piece by piece."""
    return (nodes.select("piece", "depth", "node", "above", *names).repartition("piece")
            .sortWithinPartitions("piece", "depth")
            .mapInArrow(add_up(names), "piece long, node long, " + ", ".join(f"{n} long" for n in names)))


def digest_members(batches: Batches) -> Batches:
    """Sorted (id, depth, member) to the SHA-256 of each node's members, joined by commas. Members
    are hashed as they come, so a node may have any number of them."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, member in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(str(member).encode())
            else:
                digest.update(f",{member}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names=["id", "depth", "ends"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())],
                                         names=["id", "depth", "ends"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``ids`` names all conversations (``conv_id``), also those without turns; by default, those of
    ``turns``. Turns are ordered by ``turn``, null first; those of equal number have some fixed
    order, and repeated ones stay. A null role or text is empty; rows with a null ``conv_id`` are left
    out. No conversation, no rows.

    Returns ``conv_id`` (the least conversation that starts so), ``depth`` (0: the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below), ``saved_tokens`` (words that a shared cache of prefixes spares, at or below) and
    ``ends_sha256`` (of the ids of conversations that end here, ascending, joined by commas).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    coded = with_prefix_codes(landed(coded, "coded-turns"))
    ids = (turns if ids is None else ids).select("conv_id").where("conv_id is not null").distinct()
    lengths = coded.where("depth = length").select("conv_id", "length")
    roots = ids.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.coalesce("length", F.lit(0)).alias("length"),
        *[F.lit(0).cast("long").alias(c) for c in ("words", "pa", "pb")])
    steps = landed(coded.unionByName(roots), "steps")

    # A node's weight is the number of steps at or below it, so it falls along every conversation.
    prefix = ["depth", "pa", "pb"]
    limit = isqrt(steps.count()) + 1
    merged = landed(steps.groupBy(*prefix).agg(
        F.min("conv_id").alias("id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "prefixes")
    # Fewer nodes than the limit are shared by more conversations than that. They are sent to all
    # tasks, so that no task gets every conversation that starts alike.
    shared = F.broadcast(merged.where(F.col("n_convs") > limit))
    steps = landed(steps.join(shared, prefix).unionByName(
        steps.join(shared.select(prefix), prefix, "left_anti")
        .join(merged.where(F.col("n_convs") <= limit), prefix)).select(
        "conv_id", "depth", "length", "words", "id", "n_convs", "weight"), "placed-steps")

    # Pieces end where the weight passes a multiple of the limit. Below the first multiple, a piece
    # is a whole subtree; above, a chain; so none has more nodes than the limit, and there are at
    # most about as many chains.
    path = steps.withColumn("band", F.floor(F.col("weight") / limit))
    top = F.min(F.struct("depth", "id")).over(Window.partitionBy("conv_id", "band"))
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("id").alias("parent"))
    nodes = (path.withColumn("top", top).where("conv_id = id").join(above, ["conv_id", "depth"], "left")
             .select("id", "depth", "parent", "n_convs", (F.col("band") > 0).alias("heavy"),
                     F.xxhash64("top.depth", "top.id").alias("piece"),
                     F.xxhash64("depth", "id").alias("node"),
                     F.xxhash64(F.col("depth") - 1, "parent").alias("above"),
                     (F.col("top.depth") == F.col("depth")).alias("is_top"),
                     ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    at_parent = [F.col("parent").alias("id"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*at_parent).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = landed(nodes.join(children, ["id", "depth"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))).withColumn(
        "leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes")

    # Totals of whole subtrees go to the nodes that they hang on; then the chains, as single nodes,
    # are added up; then every piece with what hangs on its nodes.
    names = ["leaves", "saved"]
    sums = [F.sum(n).alias(n) for n in names]
    tops = nodes.where("is_top").select("piece", "id", "depth", "parent")
    light = (nodes.where("not heavy").groupBy("piece").agg(*sums).join(tops, "piece")
             .where("depth > 0").groupBy(*at_parent).agg(*sums))
    chains = landed(with_added(nodes.where("heavy"), light, names).groupBy("piece").agg(*sums)
                    .join(tops, "piece"), "chains")
    held_by = nodes.where("heavy").select(F.col("id").alias("parent"), (F.col("depth") + 1).alias("depth"),
                                          F.col("piece").alias("above"))
    linked = chains.join(held_by, ["parent", "depth"], "left")
    chain_sums = summed(linked.withColumns({"node": F.col("piece"), "piece": F.lit(0).cast("long")}),
                        names).select(F.col("node").alias("piece"), *names)
    hung = (chains.select("piece", "parent", "depth").join(chain_sums, "piece").where("depth > 0")
            .groupBy(*at_parent).agg(*sums).unionByName(light).groupBy("id", "depth").agg(*sums))
    totals = summed(with_added(nodes, hung, names), names)

    ends = (steps.where("depth = length").select("id", "depth", "conv_id").repartition("id", "depth")
            .sortWithinPartitions("id", "depth", "conv_id")
            .mapInArrow(digest_members, "id long, depth long, ends string"))
    return (nodes.drop(*names).join(totals, ["piece", "node"]).join(ends, ["id", "depth"], "left")
            .select(F.col("id").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
                    "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def with_added(nodes: DataFrame, more: DataFrame, names: list[str]) -> DataFrame:
    """Nodes with the values of ``more`` added to their own."""
    extra = more.select("id", "depth", *[F.col(n).alias(f"{n}_more") for n in names])
    return nodes.join(extra, ["id", "depth"], "left").withColumns(
        {n: F.col(n) + F.coalesce(f"{n}_more", F.lit(0)) for n in names})

