"""Locations for written tables and small file-system queries.

Tables are written below the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local folder. Paths are
resolved through Hadoop's ``FileSystem`` so that the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables: ``<checkpoint>/<purpose>/<run id>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:10]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs: bool = True) -> list[str]:
    """Names of the direct sub-folders (or files) of ``path``; empty if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if bool(status.isDirectory()) == dirs:
            out.append(status.getPath().getName())
    return sorted(out)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (``_SUCCESS`` present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    read it back, cutting the lineage. Unlike an eager RDD checkpoint, the
    plan runs once and the copy is columnar."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
