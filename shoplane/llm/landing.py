"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session, whose executors run in
    the driver's own process, may do without the setting; it then gets a new temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shoplane-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own below the shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation of what came before) and lets
    several later steps read one result.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
