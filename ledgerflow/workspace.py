"""Where jobs read their input tables and keep their intermediate files.

Input tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.

Intermediate files (staged snapshots, published table versions, streaming
checkpoints) go below the shared folder the cluster names in
``spark.checkpoint.dir``, or where that is unset below the warehouse folder,
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate files, from ``spark.checkpoint.dir`` or below the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerflow-work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for what only this run of ``job`` reads, removed at its end."""
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        remove(spark, path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the published tables when the caller names none."""
    return f"{shared_dir(spark)}/warehouse"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Every later consumer sees the same rows even if the source changes, and
    re-executing a lost partition reads the written files instead of
    recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
