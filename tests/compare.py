"""Comparing a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

FEEDS = ["app_log", "db_changes", "db_bootstrap", "table_process", "base_dic",
         "material_tags", "sensor_readings", "sensor_names"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", repr(round(v, 6)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm_text(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return ("str", str(v))


def norm_text(x):
    """Map values are text; numbers may have different but equal forms."""
    if x is None:
        return None
    try:
        return ("num", repr(float(decimal.Decimal(x))))
    except (decimal.InvalidOperation, ValueError):
        return ("str", x)


def rows_of_spark(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(norm(d[c]) for c in columns)] += 1
    return out


def compare(spark_df, con, sql, columns=None, json_columns=()):
    """Return (missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    columns = list(columns or spark_df.columns)
    s = rows_of_spark(spark_df, columns)
    d = rows_of_duck(con, sql, columns)
    if json_columns:
        idx = [columns.index(c) for c in json_columns]

        def fix(counter):
            out = Counter()
            for k, n in counter.items():
                k = list(k)
                for i in idx:
                    if k[i] is not None:
                        k[i] = ("json", json.dumps(json.loads(k[i][1]), sort_keys=True))
                out[tuple(k)] += n
            return out
        s, d = fix(s), fix(d)
    return d - s, s - d
