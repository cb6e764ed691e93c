"""Shared storage locations taken from the Spark session.

Jobs that need scratch space (loaded tables of a one-off run, streaming
checkpoints, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  When
the session has none, a folder under the warehouse directory is used and
registered as the checkpoint directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_recordflow"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/recordflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared root and read them back.

    They are computed once and survive lost executors.  Their size is known
    afterwards, and a join on them can split a hot key.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path object for ``path`` (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run what is inside with a session setting changed, and put the setting back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
