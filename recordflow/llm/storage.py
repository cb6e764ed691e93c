"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    The rows are computed once, survive lost executors, and carry no
    partitioning, so a later join shuffles both of its sides and adaptive
    execution can split a hot key.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
