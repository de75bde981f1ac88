"""Test items inside documents: MinHash containment search over size partitions.

A text is the set of codes of its five-word shingles. Its signature is one-permutation MinHash:
the codes fall into bins by their leading bits, and the least code of each bin is kept. Documents
are partitioned by size, and a partition of documents twice as large has twice as many bins, so
the part of a document's shingles that the signature keeps does not shrink in long documents, and
a short item inside one is found as surely as in a short one. Documents that share a signature
code with an item, and are large enough to hold it, are candidates. The exact share of the item's
shingles that they hold decides. Only codes are sent to other tasks, never a text's whole set.

Items of less than five words have no shingle; they are searched as one exact sequence of words.
"""

from __future__ import annotations

from math import ceil, exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.landing import landed
from shoplane.sources.dictionary import bounded_broadcast

SHINGLE_WORDS = 5
# Scripts without spaces between words; each of their letters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
MISS_RATE = 1e-4
# Signature codes of items that are sent to every executor at most; above, both sides shuffle.
BROADCAST_CODES = 500_000


def shingle_sets(texts: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``n_words`` and ``held``, the distinct codes of the sequences of ``n`` words of
    ``text``, in order. Words are runs of letters and digits in lower case, or single letters in
    scripts without spaces. ``held`` is null where there are fewer than ``n``."""
    spaced = F.when(F.col("text").rlike(UNSPACED), F.regexp_replace("text", f"({UNSPACED})", " $1 ")
                    ).otherwise(F.col("text"))
    words = F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The codes are a column of their own: inside the next expression they would be made anew for
    # every shingle.
    codes = texts.select("id", F.transform(words, lambda w: F.xxhash64(w)).alias("codes"))
    made = F.transform(F.sequence(F.lit(0), F.size("codes") - n),
                       lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(n)]))
    return codes.select("id", F.size("codes").alias("n_words"), F.when(
        F.size("codes") >= n, F.sort_array(F.array_distinct(made))).alias("held"))


def extra_bits(fewest: int, containment: float) -> int:
    """How many times to double the bins, so that an item with ``fewest`` shingles, of which a
    document holds the least share that counts, is missed with ``MISS_RATE`` at most."""
    held = max(1, ceil(containment * fewest))
    for bits in range(24):
        others = 2.0**-bits  # shingles of the document for each bin, at most
        if held * log(1 - (1 - exp(-others)) / others) <= log(MISS_RATE):
            return bits
    return 24


def whole_items(texts: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Pairs of a text and an item of just ``n`` words that it holds."""
    own = shingle_sets(items, n).where(F.col("n_words") == n).select(
        F.col("id").alias("item"), F.explode("held").alias("code"))
    return (shingle_sets(texts, n).select("id", F.explode_outer("held").alias("code"))
            .join(bounded_broadcast(own, BROADCAST_CODES), "code")
            .select("id", "item", F.lit(1.0).alias("contained")))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", containment: float = 0.8,
               fewest_words: int = 1) -> DataFrame:
    """Pairs of a document and an item of which it holds ``containment`` of the shingles or more.

    Returns the two ids and ``contained``, the exact share; one row per pair of ids. Items of less
    than five words count where they stand as a whole. As those of one or two words stand in many
    texts by chance, ``fewest_words`` can leave them out. Items without a word are in no pair.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    wanted = landed(shingle_sets(items).select(
        F.monotonically_increasing_id().alias("row"), F.col("id").alias("item"), "n_words",
        F.col("held").alias("own")), "items")
    short = [r.n_words for r in wanted.where(F.col("n_words").between(
        max(fewest_words, 1), SHINGLE_WORDS - 1)).select("n_words").distinct().collect()]
    wanted = wanted.where((F.col("n_words") >= fewest_words) & F.col("own").isNotNull())
    fewest = wanted.agg(F.min(F.size("own"))).first()[0]
    bits = extra_bits(fewest or 1, containment)
    # A code is the least of its bin once the bins part it from the code before it.
    parted = F.when(F.col("i") == 0, 0).otherwise(
        65 - F.length(F.bin(F.col("code").bitwiseXOR(F.get("own", F.col("i") - 1)))))
    index = landed(
        wanted.select("row", "item", "own", F.posexplode("own").alias("i", "code"))
        .select("row", "item", F.size("own").alias("n_own"), "code", parted.alias("from_bits")),
        "item-codes")
    index = bounded_broadcast(index, BROADCAST_CODES)

    sized = shingle_sets(texts).select("id", "held", F.coalesce(
        F.ceil(F.log2(F.size("held"))).cast("int") + bits, F.lit(0)).alias("bits"))
    signature = F.filter("held", lambda x, i: (i == 0) | (F.call_function(
        "shiftrightunsigned", x.bitwiseXOR(F.get("held", i - 1)), 64 - F.col("bits")) != 0))
    # The outer form, and a size that is never null: else Spark would filter on them before the join
    # and, for that, make every set again.
    signed = (sized.withColumn("signature", signature)
              .select("id", F.coalesce(F.size("held"), F.lit(0)).alias("n_held"), "bits",
                      F.explode_outer("signature").alias("code")))
    candidates = landed(
        signed.join(index, "code")
        .where((F.col("from_bits") <= F.col("bits"))
               & (F.col("n_held") >= containment * F.col("n_own"))).select("id").distinct(),
        "candidates")

    # Documents may share an id, so each row gets a number, before it is spread over its codes.
    held = (shingle_sets(texts.join(candidates, "id", "left_semi"))
            .withColumn("doc", F.monotonically_increasing_id())
            .select("doc", "id", F.explode_outer("held").alias("code")))
    shared = F.count(F.lit(1)) / F.first("n_own")
    found = (held.join(index, "code").groupBy("doc", "id", "row", "item")
             .agg(shared.alias("contained")).where(F.col("contained") >= containment)
             .select("id", "item", "contained"))
    for n in short:
        found = found.unionByName(whole_items(texts, items, n))
    return (found.groupBy("id", "item").agg(F.max("contained").alias("contained"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "contained"))
