"""Intermediate tables of jobs that shuffle much."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelens.session import checkpointed

#: Settings while a table is written: shuffle files go once it is there, Python gets few long texts at a time, and the
#: table is compressed well.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Its shuffle files are deleted at once.  They would else stay on the
    executors' disks until the driver happens to collect its garbage, for all
    steps of a job.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            conf.set(key, value)
        return checkpointed(df, name)
    finally:
        for key, value in before.items():
            conf.set(key, value)
