"""The code dictionary (``base_dic``): code to display name.

It is reference data of a few dozen rows, written once, so joins against it are broadcast
after the size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary that is broadcast; a larger one falls back to a shuffled join.
MAX_BROADCAST_CODES = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count runs once on the (small) reference table; beyond the bound the join stays a
    shuffled sort-merge join, which scales with the data.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def code_names(dictionary: DataFrame) -> DataFrame:
    """``dic_code -> dic_name`` pairs, ready for an inner lookup join."""
    names = dictionary.select("dic_code", "dic_name").where(F.col("dic_code").isNotNull())
    return bounded_broadcast(names, MAX_BROADCAST_CODES)
