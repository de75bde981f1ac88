"""Dimension jobs: current-state dimension tables from the change feed, routed and pruned by
the routing config, and the typed SKU, user and hierarchy views built on them.

A record upserts the dimension row whose key is the record's primary-key field. Each
configured column keeps the value of the latest record (by ``ts``, then offset) that carried
it, so a partial update changes only the columns it holds. Deletes upsert like any other
record unless ``apply_deletes`` is set, in which case a delete removes the row and a later
insert starts it afresh.

Plan: records are exploded into (table, key, column, value) cells, folded per cell with a
partial aggregation, and gathered per key into a map; a key's map holds at most one entry per
configured column, so no group ever grows with the data. The rule table is one row per source
table and is broadcast after a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.timefmt import business_time
from shoplane.operators.joins import enrich
from shoplane.sources import changes
from shoplane.sources.config import routing_rules
from shoplane.sources.dictionary import bounded_broadcast
from shoplane.sources.landing import landed
from shoplane.sources.tables import BOOTSTRAP_FEED, CHANGE_FEED, ROUTING_CONFIG, read_table

# Largest routing config that is broadcast (one rule per source table).
MAX_BROADCAST_RULES = 10_000


def load_records(bootstrap: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct typed records of the initial load and the change feed, all databases, with
    ``from_bootstrap`` telling which feed a record came from.

    The two feeds never share a line (their offsets and record types differ), so one
    de-duplication over their union is the same as one per feed; fact jobs that also need
    dimensions read the change-feed part of these records, so the feed is parsed once per plan.
    """
    raw = (bootstrap.select("change_offset", "value", F.lit(True).alias("from_bootstrap"))
           .unionByName(feed.select("change_offset", "value",
                                    F.lit(False).alias("from_bootstrap"))))
    return changes.whole_records(raw, carry=("from_bootstrap",))


def routed_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed records without load markers, tagged with their live rule; records of
    unconfigured tables are dropped."""
    records = changes.drop_bootstrap_markers(records)
    r = bounded_broadcast(rules, MAX_BROADCAST_RULES)
    joined = records.join(r, records["table_name"] == r["source_table"], "inner")
    columns = F.transform(F.split("sink_columns", ","), lambda c: F.trim(c))
    return joined.select(
        "sink_table", F.col("data")[F.col("sink_pk")].alias("id"), "type", "ts",
        "change_offset",
        F.map_filter("data", lambda k, v: F.array_contains(columns, k)).alias("cells"))


def fold_dimensions(routed: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Current row of every (sink_table, id): ``attrs`` and ``updated_ts``."""
    keyed = routed.where(F.col("id").isNotNull())
    latest = (keyed.groupBy("sink_table", "id")
              .agg(F.max(F.struct("ts", "change_offset", "type")).alias("_latest"),
                   F.max(F.when(F.col("type") == "delete",
                                F.struct("ts", "change_offset"))).alias("_deleted")))
    cells = keyed.select("sink_table", "id", "ts", "change_offset",
                         F.explode("cells").alias("field", "value"))
    if apply_deletes:
        cut = latest.where(F.col("_deleted").isNotNull()).select("sink_table", "id",
                                                                 "_deleted")
        cells = (cells.join(cut, ["sink_table", "id"], "left")
                 .where(F.col("_deleted").isNull()
                        | (F.struct("ts", "change_offset") > F.col("_deleted")))
                 .drop("_deleted"))
        latest = latest.where(F.col("_latest.type") != "delete")
    folded = (cells.groupBy("sink_table", "id", "field")
              .agg(F.max(F.struct("ts", "change_offset", "value")).alias("_v"))
              .groupBy("sink_table", "id")
              .agg(F.map_from_entries(F.collect_list(F.struct("field", "_v.value")))
                   .alias("attrs")))
    out = latest.join(folded, ["sink_table", "id"], "left")
    return out.select("sink_table", "id",
                      F.coalesce("attrs", F.create_map().cast("map<string,string>"))
                       .alias("attrs"),
                      F.col("_latest.ts").alias("updated_ts"))


# Typed columns of the dimensions the summaries read.
SKU_SPEC = {"id": "bigint", "spu_id": "bigint", "price": "decimal(16,2)",
            "sku_name": "string", "tm_id": "bigint", "category3_id": "bigint",
            "is_sale": "int", "create_time": "time"}
USER_SPEC = {"id": "bigint", "login_name": "string", "name": "string",
             "user_level": "string", "birthday": "date", "gender": "string",
             "create_time": "time", "operate_time": "time"}


def typed_dimension(dims: DataFrame, sink_table: str, spec: dict[str, str]) -> DataFrame:
    """One dimension table with its attributes cast (uncastable values give null)."""
    attrs = F.col("attrs")
    cols = []
    for name, kind in spec.items():
        if name == "id":
            cols.append(F.col("id").try_cast("bigint").alias("id"))
        elif kind == "time":
            cols.append(business_time(attrs[name]).alias(name))
        elif kind == "date":
            cols.append(F.substring(attrs[name], 1, 10).try_cast("date").alias(name))
        elif kind == "string":
            cols.append(attrs[name].alias(name))
        else:
            cols.append(attrs[name].try_cast(kind).alias(name))
    return dims.where(F.col("sink_table") == sink_table).select(*cols, "updated_ts")


class Dimensions:
    """Final dimension state and the lookups built on it."""

    def __init__(self, bootstrap: DataFrame | None, feed: DataFrame | None,
                 config_log: DataFrame | None, current: DataFrame | None = None,
                 records: DataFrame | None = None):
        """``bootstrap``, ``feed`` and ``config_log`` are the raw initial load, change feed and
        routing config. ``records`` may give their typed records (:func:`load_records`)
        instead of the two feeds; ``current`` may give already built dimension rows
        (``sink_table``, ``id``, ``attrs``, ``updated_ts``), for example a landed table."""
        self.bootstrap = bootstrap
        self.feed = feed
        self.config_log = config_log
        if records is not None:
            self.records = records
        if current is not None:
            self.current = current

    @cached_property
    def records(self) -> DataFrame:
        return load_records(self.bootstrap, self.feed)

    @cached_property
    def rules(self) -> DataFrame:
        return routing_rules(self.config_log)

    @cached_property
    def routed(self) -> DataFrame:
        return routed_records(self.records, self.rules)

    @cached_property
    def current(self) -> DataFrame:
        return fold_dimensions(self.routed)

    @cached_property
    def current_with_deletes(self) -> DataFrame:
        return fold_dimensions(self.routed, apply_deletes=True)

    def landed(self) -> Dimensions:
        """The same dimensions with their rows folded once, for jobs that look up several."""
        return Dimensions(None, None, None,
                          current=landed(self.current, "dimensions", ("sink_table",)))

    def attr_table(self, sink_table: str, spec: dict[str, str]) -> DataFrame:
        return typed_dimension(self.current, sink_table, spec).drop("updated_ts")

    @cached_property
    def skus(self) -> DataFrame:
        return typed_dimension(self.current, "dim_sku_info", SKU_SPEC)

    @cached_property
    def users(self) -> DataFrame:
        return typed_dimension(self.current, "dim_user_info", USER_SPEC).drop("updated_ts")

    @cached_property
    def provinces(self) -> DataFrame:
        return self.attr_table("dim_base_province", {"id": "bigint", "name": "string"})

    @cached_property
    def hierarchy(self) -> DataFrame:
        """SKU -> product family, trademark and three category levels (left joins, so a
        missing key gives nulls for its step and the steps it feeds)."""
        sku = self.skus.select(F.col("id").alias("sku_id"), "sku_name", "spu_id", "tm_id",
                               F.col("category3_id"))
        spu = self.attr_table("dim_spu_info", {"id": "bigint", "spu_name": "string"})
        tm = self.attr_table("dim_base_trademark", {"id": "bigint", "tm_name": "string"})
        c3 = self.attr_table("dim_base_category3", {"id": "bigint", "name": "string",
                                                    "category2_id": "bigint"}) \
                 .withColumnRenamed("name", "category3_name")
        c2 = self.attr_table("dim_base_category2", {"id": "bigint", "name": "string",
                                                    "category1_id": "bigint"}) \
                 .withColumnRenamed("name", "category2_name")
        c1 = self.attr_table("dim_base_category1", {"id": "bigint", "name": "string"}) \
                 .withColumnRenamed("name", "category1_name")
        h = enrich(sku, spu, "spu_id")
        h = enrich(h, tm, "tm_id")
        h = enrich(h, c3, "category3_id")
        h = enrich(h, c2, "category2_id")
        h = enrich(h, c1, "category1_id")
        return h.select("sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name",
                        "category3_id", "category3_name", "category2_id", "category2_name",
                        "category1_id", "category1_name")


def dimensions(spark: SparkSession, root: str) -> Dimensions:
    """Dimensions over the two feeds, parsed and de-duplicated once and landed by table."""
    records = load_records(read_table(spark, root, BOOTSTRAP_FEED),
                           read_table(spark, root, CHANGE_FEED))
    return Dimensions(None, None, read_table(spark, root, ROUTING_CONFIG),
                      records=landed(records, "records", ("table_name",)))


# ---------------------------------------------------------------- jobs

def routing_rules_current(spark: SparkSession, root: str) -> DataFrame:
    """The live routing rule of each source table."""
    return routing_rules(read_table(spark, root, ROUTING_CONFIG))


def sync_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Current-state dimension rows: (sink_table, id, attrs, updated_ts)."""
    return dimensions(spark, root).current


def sync_dimensions_apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows where a delete removes the row."""
    return dimensions(spark, root).current_with_deletes


def dimension_sku_current(spark: SparkSession, root: str) -> DataFrame:
    """Current SKU dimension with typed columns."""
    return dimensions(spark, root).skus


def dimension_user_current(spark: SparkSession, root: str) -> DataFrame:
    """Current user dimension with typed columns."""
    return dimensions(spark, root).users


def sku_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """SKU to product family, trademark and categories, pre-joined for lookups."""
    return dimensions(spark, root).landed().hierarchy
