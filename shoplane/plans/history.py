"""Dimensions over time: every version of every dimension row, and facts that look up what was valid
when they happened.

Versions come from the same records as the current dimension tables. A late record gives the same
history as one in time, as records are ordered by their commit time. Rows are sorted by key and day,
so neither a dimension row with very many changes nor a very popular product fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.values import MONEY
from shoplane.operators.sequence import fill_forward, with_next, with_previous
from shoplane.plans.dims import dimensions
from shoplane.plans.summaries import shop_and_records
from shoplane.sources.landing import landed

ROW = ["sink_table", "id"]
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
DAY_SECONDS = 86_400


def day_bucket(seconds: str) -> Column:
    return F.floor(F.col(seconds) / DAY_SECONDS)


def same_value(a: str, b: str) -> Column:
    """Whether two fields are equal; numbers may be written differently."""
    def number(c: str) -> Column:
        return F.when(F.col(c).rlike(JSON_NUMBER), F.col(c).try_cast("decimal(38,10)"))

    return F.col(a).eqNullSafe(F.col(b)) | F.coalesce(number(a) == number(b), F.lit(False))


def versions_of(routed: DataFrame) -> DataFrame:
    """Versions of dimension rows from routed records: ``sink_table``, ``id``, ``valid_from``,
    ``valid_to`` (epoch seconds, end exclusive, null for the current one) and ``attrs``.

    A field changes where its value differs from the one before. The first record of a row and every
    later change open a version, which holds the last value of each field that had come by then.
    """
    keyed = routed.where(F.col("id").isNotNull())
    cells = (keyed.select(*ROW, "ts", "change_offset", F.explode("cells").alias("field", "value"))
             .groupBy(*ROW, "field", "ts")
             .agg(F.max_by("value", "change_offset").alias("value")))
    steps = with_previous(cells, [*ROW, "field"], ["ts"], ["value"], day_bucket("ts"))
    changed = landed(steps.where(~F.col("prev_exists") | ~same_value("value", "prev_value"))
                     .select(*ROW, "field", "ts", F.struct("value").alias("cell")), "changed-fields")
    opened = landed(keyed.groupBy(*ROW).agg(F.min("ts").alias("ts"))
                    .unionByName(changed.select(*ROW, "ts")).distinct(), "version-starts")
    known = (opened.join(changed.select(*ROW, "field").distinct(), ROW)
             .join(changed, [*ROW, "field", "ts"], "left"))
    filled = fill_forward(known, [*ROW, "field"], ["ts"], "cell", day_bucket("ts"))
    attrs = (filled.where(F.col("cell").isNotNull()).groupBy(*ROW, "ts")
             .agg(F.map_from_entries(F.collect_list(F.struct("field", "cell.value"))).alias("attrs")))
    return (with_next(opened, ROW, ["ts"], ["ts"], day_bucket("ts"))
            .join(attrs, [*ROW, "ts"], "left")
            .select(*ROW, F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"),
                    F.coalesce("attrs", F.create_map().cast("map<string,string>")).alias("attrs")))


def valid_at(facts: DataFrame, key: str, time: str, versions: DataFrame, value: Column,
             name: str) -> DataFrame:
    """Facts with ``value`` of the version that was valid at their ``time`` (a timestamp), as
    ``name``; null where none was. ``versions`` holds one dimension, whose ``id`` the key names."""
    asked = facts.select(F.struct(*facts.columns).alias("_fact"), F.col(key).cast("string").alias("_key"),
                         F.unix_seconds(time).alias("_at"), F.lit(1).alias("_turn"))
    known = versions.select(F.col("id").alias("_key"), F.col("valid_from").alias("_at"),
                            F.lit(0).alias("_turn"), F.struct(value.alias("value")).alias("_valid"))
    both = asked.unionByName(known, allowMissingColumns=True)
    filled = fill_forward(both, ["_key"], ["_at", "_turn"], "_valid", day_bucket("_at"))
    return (filled.where(F.col("_turn") == 1)
            .select("_fact.*", F.when(F.col("_at").isNotNull(), F.col("_valid.value")).alias(name)))


# ---------------------------------------------------------------- jobs

def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every dimension row, written as a table by dimension."""
    return landed(versions_of(dimensions(spark, root).routed), "dimension_history", ("sink_table",))


def order_line_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Placed order lines beside the list price that was valid when the order was placed."""
    shop, d = shop_and_records(spark, root)
    skus = versions_of(d.routed.where(F.col("sink_table") == "dim_sku_info"))
    lines = shop.placed_lines.select("id", "order_id", "sku_id", "create_time", "order_price")
    priced = valid_at(lines, "sku_id", "create_time", skus, F.col("attrs")["price"].try_cast(MONEY),
                      "list_price")
    return priced.withColumn("price_gap", (F.col("order_price") - F.col("list_price")).cast(MONEY))
