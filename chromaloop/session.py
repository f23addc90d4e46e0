"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Lookup tables (presets, chromosome sizes) are joined without broadcast
hints: the planner broadcasts a side only when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks the
measured size at run time, so a lookup that grows falls back to a shuffle join.

Tables that grow with the input are joined with a ``merge`` hint.  The planner
estimates a Parquet table by its size on disk, and sorted or repetitive columns
take there a small part of what they take in memory: without the hint, millions
of rows would be gathered on the driver to be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder; on a cluster a missing setting is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chromaloop-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for tables of this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/chromaloop/{name}-{uuid.uuid4().hex}"


#: Makes Spark delete the shuffle files of an execution when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame, name: str = "stage", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage of iterative jobs in one pass: ``checkpoint()`` on an
    unpersisted plan would compute it twice (once for the action, once for the
    checkpoint files).  The table lives in the cluster's shared folder, so a
    lost executor never forces recomputation of earlier rounds.  With
    ``free_shuffles`` the shuffle files of the write go as soon as it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles and before is None:
            spark.conf.unset(FREE_SHUFFLES)
        elif free_shuffles:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)
