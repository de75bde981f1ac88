"""Mixing sources to target weights: a token budget for each leaf of a tree of groups.

The budget runs down the tree by weight. A group that has too few tokens, even when repeated, gets
what it has; its siblings share the rest, and only what all of them cannot use goes to the groups
beside their parent. A leaf then takes its documents in a seeded order until its budget is spent,
after whole epochs where the budget exceeds its tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.landing import landed
from shoplane.sources.dictionary import bounded_broadcast

# Each leaf's order is cut into so many ranges; only documents of one range are sorted.
RANGES = 4096
BROADCAST_LEAVES = 100_000


def allotted(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its ``nodes`` (with ``capacity`` and ``weight``).

    Siblings are taken by capacity per weight. The level at which the budget is spent is the
    greatest of (budget - capacities before) / (weights from here on); a node gets its weight times
    the level, or its capacity if that is less.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - F.coalesce(before, F.lit(0.0))) / left
    return (nodes.withColumn("level", level)
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("budget", F.least("capacity", F.col("level") * F.col("weight")))
            .drop("level"))


def leaf_budgets(sizes: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """``budget`` tokens dealt over the leaves in ``sizes`` (level columns and ``tokens``)."""
    leaves = sizes.where("tokens > 0").withColumn("capacity", F.col("tokens") * float(max_epochs))
    dealt = leaves.agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("budget"))
    for depth, name in enumerate(levels, 1):
        own = F.lit(1.0)
        for value, weight in weights.get(name, {}).items():
            own = F.when(F.col(name) == value, float(weight)).otherwise(own)
        nodes = (leaves.groupBy(*levels[:depth]).agg(F.sum("capacity").alias("capacity"))
                 .withColumns({"weight": own, "node": F.col(name)}).where("weight > 0"))
        above = levels[:depth - 1]
        nodes = nodes.join(dealt, above) if above else nodes.join(F.broadcast(dealt))
        dealt = allotted(nodes, above or [F.lit(0)]).select(*levels[:depth], "budget")
    return leaves.join(dealt, levels).select(*levels, "tokens", "budget")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        share: float = 0.5, max_epochs: int = 4, seed: int = 1, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Choose documents so that the groups' words follow the weights.

    ``levels`` names the tree's levels from the top, each with the column that groups by it; null
    is the group ``""``. ``weights`` gives a level's values their weights (others: 1; 0 leaves a
    group out). The budget is ``share`` of all words; no document is taken over ``max_epochs``
    times.

    Returns the chosen documents' input columns, once for each ``epoch`` (from 0) that takes them;
    an input column of that name gives way. A leaf exceeds its budget by less than one document.
    Documents without words are not chosen. The choice depends on ids, texts and the seed alone;
    rows equal in both are taken together.
    """
    names = list(levels)
    bits = RANGES.bit_length() - 1
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()],
        word_count(F.col(text_col)).alias("tokens"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("at"))
    ranges = landed(keyed.groupBy(*names, F.shiftrightunsigned("at", 64 - bits).alias("range"))
                    .agg(F.sum("tokens").alias("tokens")), "mix-ranges")
    sizes = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    # The order of an epoch is that of the documents' codes, each XORed with the epoch's code.
    leaves = (leaf_budgets(sizes, names, weights, share * total, max_epochs)
              .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
              .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"),
                                             F.lit(0.0)))
              .withColumn("turn", F.xxhash64(F.lit(seed), "whole"))
              .select(*names, "whole", "rest", "turn"))
    place = F.col("range").bitwiseXOR(F.shiftrightunsigned("turn", 64 - bits))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place")) - F.col("tokens")
    cut = (ranges.join(leaves, names).withColumn("place", place).withColumn("before", before)
           .where("before < rest").groupBy(*names, "whole", "rest", "turn")
           .agg(F.max("place").alias("last"), F.max_by("before", "place").alias("before")))
    plan = landed(leaves.join(cut.select(*names, "last", "before"), names, "left"), "mix-plan")

    found = (keyed.where("tokens > 0").join(bounded_broadcast(plan, BROADCAST_LEAVES), names)
             .withColumn("at", F.col("at").bitwiseXOR(F.col("turn")))
             .withColumn("range", F.shiftrightunsigned("at", 64 - bits)))
    full = found.where("whole > 0").select(
        "doc", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"))
    begun = found.where("range < last").select("doc", F.col("whole").alias("epoch"))
    order = Window.partitionBy(*names).orderBy("at")
    last = (found.where("range = last")
            .withColumn("sum", F.sum("tokens").over(order) - F.col("tokens"))
            .where("before + sum < rest").select("doc", F.col("whole").alias("epoch")))
    chosen = full.unionByName(begun).unionByName(last)
    return chosen.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "epoch"], "epoch")
