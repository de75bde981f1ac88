"""Routing configuration: which source tables become which dimension tables.

The config arrives as a change log of rules (snapshot ``r``, create ``c``, update ``u``,
delete ``d``) around five fields: ``source_table``, ``sink_table``, ``sink_columns``
(comma-separated), ``sink_pk`` (null means ``id``) and ``sink_extend``. Folding the log keeps
the latest row per source table by ``(ts_ms, binlog_offset)``; a delete removes the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PK = "id"


def routing_rules(config_log: DataFrame) -> DataFrame:
    """The live rule of each source table.

    Columns: ``source_table``, ``sink_table``, ``sink_columns``, ``sink_pk``, ``sink_extend``,
    ``ts_ms``. The fold is an aggregation per source table, so it is one small shuffle.
    """
    rule = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    versions = config_log.select(
        rule["source_table"].alias("source_table"),
        F.struct("ts_ms", "binlog_offset", "op", rule.alias("rule")).alias("v"),
    ).where(F.col("source_table").isNotNull())
    latest = versions.groupBy("source_table").agg(F.max("v").alias("v"))
    return (latest.where(F.col("v.op") != "d")
                  .select("source_table",
                          F.col("v.rule.sink_table").alias("sink_table"),
                          F.col("v.rule.sink_columns").alias("sink_columns"),
                          F.coalesce(F.col("v.rule.sink_pk"), F.lit(DEFAULT_PK)).alias("sink_pk"),
                          F.col("v.rule.sink_extend").alias("sink_extend"),
                          F.col("v.ts_ms").alias("ts_ms")))
