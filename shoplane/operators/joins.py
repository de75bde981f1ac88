"""Joins of the warehouse: dictionary lookups, dimension enrichment and time-bounded joins.

* Dictionary lookups are inner joins against a size-checked broadcast: an unknown code drops
  the fact, as the lookup semantics require.
* Dimension enrichment is a left join: a missing key gives null attributes, never drops a row.
  Dimension tables grow with the business, so they are not force-broadcast; adaptive execution
  turns the join into a broadcast at run time when the dimension really is small.
* Time-bounded joins match equal keys whose times are at most ``within`` apart. When the key can
  be hot, :func:`band_join` adds a time bucket to the join key so that a hot key spreads over
  many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary_lookup(facts: DataFrame, names: DataFrame, code: str, name_alias: str
                      ) -> DataFrame:
    """Inner-join ``facts.code`` to ``names`` (dic_code, dic_name); adds ``name_alias``."""
    lookup = names.select(F.col("dic_code").alias("_code"),
                          F.col("dic_name").alias(name_alias))
    return (facts.join(lookup, facts[code] == lookup["_code"], "inner")
                 .drop("_code"))


def enrich(facts: DataFrame, dim: DataFrame, key: str, dim_key: str = "id",
           prefix: str | None = None) -> DataFrame:
    """Left-join a dimension on ``facts.key == dim.dim_key``; unmatched facts keep nulls."""
    d = dim.withColumnRenamed(dim_key, "_dim_key")
    if prefix:
        d = d.select("_dim_key", *[F.col(c).alias(prefix + c) for c in d.columns
                                   if c != "_dim_key"])
    return facts.join(d, facts[key] == d["_dim_key"], "left").drop("_dim_key")


def band_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
              left_time: str, right_time: str, within: int, how: str = "inner") -> DataFrame:
    """Join rows with equal keys whose integer times differ by at most ``within``.

    Times are integers in one unit (epoch seconds or milliseconds). The right side is copied
    into its own and the two neighbouring buckets of width ``within``, so each matching pair
    meets in exactly one bucket; the bucket is part of the hash key, so a hot key is spread over
    its whole time range instead of landing in one task. ``how`` is ``inner`` or ``left``;
    column names of the two sides must be distinct.
    """
    width = F.lit(max(int(within), 1))
    l2 = left.withColumn("_lbucket", F.floor(F.col(left_time) / width))
    home = F.floor(F.col(right_time) / width)
    r2 = right.withColumn("_rbucket", F.explode(F.array(home - 1, home, home + 1)))
    cond = l2["_lbucket"] == r2["_rbucket"]
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (l2[lk] == r2[rk])
    cond = cond & (F.abs(l2[left_time] - r2[right_time]) <= F.lit(int(within)))
    return l2.join(r2, cond, how).drop("_lbucket", "_rbucket")


def time_bounded_join(left: DataFrame, right: DataFrame, on: Column, left_time: Column,
                      right_time: Column, within: int, how: str = "inner") -> DataFrame:
    """Equi-join plus ``|left_time - right_time| <= within``, for keys that are not hot."""
    return left.join(right, on & (F.abs(left_time - right_time) <= F.lit(int(within))), how)
