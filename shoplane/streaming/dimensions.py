"""Dimension tables, one for each, that follow the change feed.

Every dimension is a Parquet table of its own below ``out``, with a text column for each name in its
routing rules, and exists even before a record reaches it. Rows are dealt into buckets by their key,
and a micro-batch rewrites only the buckets that it changes. Each row also keeps what it knows of every
field of its source, with the time of the record that said so (``_fields``). So applying records again
or late changes nothing that is newer, and a column that a rule gains is filled from earlier records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.sources import changes, logs, sinks
from shoplane.sources.config import routing_rules
from shoplane.sources.landing import landed, path_exists
from shoplane.streaming.corrected import start
from shoplane.streaming.jobs import feed_stream

BUCKETS = 16
FIELDS = "map<string,struct<ts:bigint,change_offset:bigint,value:string>>"


def table_columns(rules: DataFrame) -> dict[str, tuple[list[str], str]]:
    """Columns and key of each dimension table; rules of the same table share it. There is one rule
    for each source table, so they fit on one machine."""
    tables: dict[str, tuple[list[str], str]] = {}
    for rule in rules.where("sink_table is not null").orderBy("sink_table", "source_table").collect():
        columns, key = tables.setdefault(rule.sink_table, ([], rule.sink_pk))
        names = [c.strip() for c in (rule.sink_columns or "").split(",")]
        columns += [c for c in dict.fromkeys([key, *names, rule.sink_pk]) if c and c not in columns]
    return tables


def read_dimension(spark: SparkSession, out: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{table}").drop("_fields", "bucket")


def create_dimension(spark: SparkSession, path: str, columns: list[str]) -> None:
    """An empty bucket of its own holds the columns of a table that has no rows yet."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    spark.createDataFrame([], f"{schema}, _fields {FIELDS}").write.mode("overwrite").parquet(
        f"{path}/bucket=-1")


def upsert_dimension(news: DataFrame, path: str, columns: list[str], key: str) -> None:
    """Merge cells (id, field, ts, change_offset, value) into one table, which is created if it is not
    there and widened if ``columns`` has new ones. The latest value of each field wins, by time and then
    offset."""
    spark = news.sparkSession
    exists = path_exists(spark, path)
    old = spark.read.parquet(path) if exists else None
    news = news.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
    if exists and set(columns) <= set(old.columns):
        old = old.where(F.col("bucket").isin([r.bucket for r in news.select("bucket").distinct().collect()]))
    else:
        if exists:  # the new columns are filled in every bucket
            old = landed(old, "dimension-before")
        create_dimension(spark, path, columns)
    if exists:
        news = news.unionByName(old.select(
            F.col(key).alias("id"), "bucket", F.explode("_fields").alias("field", "f")).select(
            "id", "bucket", "field", "f.*"))
    rows = (news.groupBy("bucket", "id", "field")
            .agg(F.max(F.struct("ts", "change_offset", "value")).alias("f")).groupBy("bucket", "id")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "f"))).cast(FIELDS).alias("_fields")))
    rows = landed(rows.select(
        *[(F.col("id") if c == key else F.col("_fields")[c]["value"]).alias(c) for c in columns],
        "_fields", "bucket"), "dimension")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def store_dimensions(spark: SparkSession, feed: str, config: str, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep one table for each dimension below ``out``, by the routing rules as they are when a
    micro-batch starts. A record that came before, in whatever batch, is not applied again."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rules = landed(routing_rules(spark.read.parquet(config)), "rules")
        tables = table_columns(rules)
        raw = logs.with_digest(batch).withColumn("digest", F.col("_digest"))
        lines = changes.distinct_records(changes.parse_records(raw, ("_digest", "digest")), ("digest",))
        routed = (changes.drop_bootstrap_markers(lines)
                  .join(F.broadcast(rules), F.col("table_name") == F.col("source_table"))
                  .select("digest", "sink_table", F.col("data")[F.col("sink_pk")].alias("id"), "ts",
                          "change_offset", "data").where(F.col("id").isNotNull()))
        seen = f"{out}/_seen"
        sinks.write_summary(routed.select("digest"), seen, batch_id)
        before = spark.read.parquet(seen).where(F.col("batch_id") < batch_id).select("digest")
        cells = landed(routed.join(before, "digest", "left_anti").select(
            "sink_table", "id", "ts", "change_offset", F.explode("data").alias("field", "value")),
            "dimension-cells", ("sink_table",))
        touched = {r.sink_table for r in cells.select("sink_table").distinct().collect()}
        for table, (columns, key) in tables.items():
            path = f"{out}/{table}"
            news = cells.where(F.col("sink_table") == table).drop("sink_table")
            if table in touched or not path_exists(spark, path) or not (
                    set(columns) <= set(spark.read.parquet(path).columns)):
                upsert_dimension(news, path, columns, key)

    return start(feed_stream(spark, feed), write_batch, checkpoint, trigger)
