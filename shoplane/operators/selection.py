"""Selections over change records and pages.

These are plain filters and projections; Catalyst pushes them below joins and, for landed
typed changes partitioned by table, prunes partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_changes(records: DataFrame, table: str, types: Iterable[str] | None = None
                   ) -> DataFrame:
    """One source table's records, optionally of the given change types."""
    cond = F.col("table_name") == F.lit(table)
    if types is not None:
        cond = cond & F.col("type").isin(*list(types))
    return records.where(cond)


def status_transition(column: str, to: str, from_: str | None = None,
                      current: Column | None = None) -> Column:
    """Update whose ``old`` holds ``column`` and whose new value is ``to``
    (and, when ``from_`` is given, whose old value was ``from_``). ``current`` is the new
    value when it is already a column of its own (default ``data[column]``)."""
    new = F.col("data")[column] if current is None else current
    cond = ((F.col("type") == "update")
            & F.coalesce(F.map_contains_key(F.col("old"), F.lit(column)), F.lit(False))
            & (new == F.lit(to)))
    if from_ is not None:
        cond = cond & (F.col("old")[column] == F.lit(from_))
    return cond


def quantity_increase(column: str) -> Column:
    """Added quantity of a record: an insert adds the whole quantity, an update adds new minus
    old when ``old`` holds the column and the new value is larger; otherwise null."""
    new = (F.col("data")[column]).try_cast("bigint")
    old = (F.col("old")[column]).try_cast("bigint")
    has_old = F.coalesce(F.map_contains_key(F.col("old"), F.lit(column)), F.lit(False))
    return (F.when(F.col("type") == "insert", new)
             .when((F.col("type") == "update") & has_old & (new > old), new - old))


def is_entry_page() -> Column:
    """An entry page opens a session: it has no previous page."""
    return F.col("last_page_id").isNull()


def is_login_page() -> Column:
    """A login page: a known user, reached from nowhere or from the login page."""
    return (F.col("uid").isNotNull()
            & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))


def is_search_page() -> Column:
    """A search results page: reached from ``search`` with a keyword item."""
    return ((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword"))
