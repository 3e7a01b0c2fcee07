"""Session helpers: where jobs write intermediate tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    write their intermediate tables, stream checkpoints and result folders
    below it so that they survive the loss of an executor. A session with a
    local master, where all tasks share one disk, gets a new temporary folder
    when neither is set; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="clickcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root, unique to this run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make RDD/DataFrame ``checkpoint()`` use the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below the shared checkpoint folder.

    Later passes over it (the passes of an iterative fit, one fit per fold)
    read the written rows instead of recomputing the lineage, and losing an
    executor costs a re-read instead of a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder, and read from there.

    Later steps read only the columns they use, and a lost executor costs a
    re-read. The folder is left to whoever clears the work folder, since the
    returned frame reads it lazily.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
