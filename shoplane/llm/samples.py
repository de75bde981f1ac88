"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int = 5) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def balanced_sample(rows: DataFrame, id_col: str, label_col: str,
                    per_label: int | dict) -> DataFrame:
    """About ``per_label`` rows of each label (a number for all, or one for each label), or all
    where there are fewer. The choice depends on
    the ids alone, so a repeated run gets the same rows. Rows without a label are left out."""
    sizes = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()
             if r[label_col] is not None}
    if not sizes:
        return rows.where(F.lit(False))
    wanted = per_label if isinstance(per_label, dict) else dict.fromkeys(sizes, per_label)
    shares = F.create_map(*[F.lit(x) for label, n in sizes.items()
                            for x in (label, min(1.0, wanted[label] / n))])
    at = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.where(at < shares[F.col(label_col)])
