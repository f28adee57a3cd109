"""Where jobs keep their files, and how they read the named input tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Only a local session without one gets a fresh temporary folder;
    on a cluster a missing setting is an error, because a machine-local folder
    is not visible to executors and does not survive their loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="tradelens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame, name: str = "iteration-input") -> DataFrame:
    """``df`` written as a Parquet table under the shared folder and read back, with its lineage cut.

    Iterative jobs run many passes over their input; after this, a lost
    executor's cached blocks are rebuilt from these files instead of from the
    whole upstream plan.  Reading the files back also sizes the partitions by
    bytes (``spark.sql.files.maxPartitionBytes``), whatever the upstream
    shuffle left behind.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:16]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
