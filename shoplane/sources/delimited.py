"""Comma-separated text feeds: split, trim and validate each line into typed fields.

A line is kept only when it has exactly the declared number of fields and every field passes
its check; everything else is rejected (and can be quarantined with its text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Checks of one trimmed field: the pattern it must match and the type it is cast to.
FIELD_KINDS = {
    "text": (r"^.+$", "string"),
    "integer": (r"^[+-]?[0-9]+$", "bigint"),
    "decimal": (r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "double"),
}


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), 
                       lambda f: F.regexp_replace(f, r"^\s+|\s+\z", ""))


def valid_line(line: Column, kinds: list[str]) -> Column:
    parts = _fields(line)
    cond = line.isNotNull() & (F.size(parts) == F.lit(len(kinds)))
    for i, kind in enumerate(kinds):
        pattern, _ = FIELD_KINDS[kind]
        cond = cond & F.coalesce(F.get(parts, i).rlike(pattern), F.lit(False))
    return cond


def parse_delimited(lines: DataFrame, line_col: str, names: list[str], kinds: list[str],
                    keep: list[str]) -> DataFrame:
    """Valid lines as typed rows (``keep`` columns first, then the fields)."""
    parts = _fields(F.col(line_col))
    typed = [F.get(parts, i).try_cast(FIELD_KINDS[k][1]).alias(n)
             for i, (n, k) in enumerate(zip(names, kinds))]
    return (lines.where(valid_line(F.col(line_col), kinds))
                 .select(*keep, *typed))


def rejected_lines(lines: DataFrame, line_col: str, kinds: list[str]) -> DataFrame:
    """Lines that fail the checks, text as received."""
    return lines.where(~F.coalesce(valid_line(F.col(line_col), kinds), F.lit(False)))
