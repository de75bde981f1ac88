"""Landed feeds as Parquet tables.

Each feed is one Parquet dataset under a root folder (``<root>/<name>.parquet``), a single file
or a folder of part files that together form the feed. Reading is lazy, so Catalyst pushes
column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw topics and reference data the warehouse reads.
BEHAVIOUR_LOG = "app_log"
CHANGE_FEED = "db_changes"
BOOTSTRAP_FEED = "db_bootstrap"
ROUTING_CONFIG = "table_process"
CODE_DICTIONARY = "base_dic"
MATERIAL_TAGS = "material_tags"
SENSOR_READINGS = "sensor_readings"
SENSOR_NAMES = "sensor_names"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed or reference table."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    columns: list[str] | None = None) -> DataFrame:
    """Read a dictionary or dimension table from a database over JDBC; ``columns`` renames the
    columns in order (for sources whose column names differ from the warehouse's)."""
    df = spark.read.jdbc(url, table, properties=dict(properties))
    return df.toDF(*columns) if columns else df
