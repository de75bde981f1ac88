"""Typed access to change-record payloads.

Change records keep ``data`` and ``old`` as ``map<string,string>``: numbers arrive as their
JSON text (``10.5``, ``1.23456789E7``) and JSON null as a null value. These helpers turn one
field into the warehouse type: ids into ``bigint``, money into ``decimal(16,2)`` (exact, never
double), quantities into ``int`` and business times into instants. An uncastable value gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplane.functions.timefmt import business_time

MONEY = "decimal(16,2)"

# Field kinds understood by :func:`typed_field`.
KINDS = ("id", "int", "money", "time", "text", "date")


def typed_field(payload: Column, name: str, kind: str = "text") -> Column:
    """Read ``payload[name]`` as the given kind."""
    raw = payload[name]
    if kind == "id":
        return (raw).try_cast("bigint")
    if kind == "int":
        return (raw).try_cast("int")
    if kind == "money":
        return (raw).try_cast(MONEY)
    if kind == "time":
        return business_time(raw)
    if kind == "date":
        return F.substring(raw, 1, 10).try_cast("date")
    if kind == "text":
        return raw
    raise ValueError(f"unknown field kind {kind!r}")


def typed_fields(payload: Column, spec: dict[str, str], rename: dict[str, str] | None = None
                 ) -> list[Column]:
    """Columns for every ``name -> kind`` entry of ``spec``, optionally renamed."""
    rename = rename or {}
    return [typed_field(payload, name, kind).alias(rename.get(name, name))
            for name, kind in spec.items()]
