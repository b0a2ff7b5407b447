"""Session settings the jobs rely on: the shared folder for lineage cuts and outputs."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-shared folder named by ``spark.checkpoint.dir``, or None when unset.

    When only the SparkContext has a checkpoint folder (set in code), its parent is used,
    since Spark adds a per-application subfolder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    return None


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables: ``spark.tillroll.outputDir`` if set, else a
    ``tillroll`` folder inside the shared checkpoint folder, else inside the session's
    warehouse folder (where managed tables live)."""
    root = spark.conf.get("spark.tillroll.outputDir", None)
    if not root:
        shared = shared_dir(spark)
        if shared:
            root = f"{shared}/tillroll"
        else:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillroll"
    return f"{root.rstrip('/')}/{name}"


def stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame reused by an iterative or multi-pass job.

    With a shared checkpoint folder the rows are written there (a lost executor then
    re-reads them instead of recomputing the whole upstream plan); otherwise they are
    persisted in memory and on disk.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        shared = shared_dir(spark)
        if not shared:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        sc.setCheckpointDir(shared)
    return df.checkpoint(eager=True)
