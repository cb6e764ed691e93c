"""The greatest value so far, per key and in order, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import shared_root


def running_max(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among a row and the rows of its key that come before it.

    Rows are range-partitioned by key and order, so a key with most of the
    rows spans several tasks; what earlier partitions reached is handed on as
    one value for each partition.  ``partitions`` defaults to the session's
    shuffle partitions.
    """
    shared_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so that both uses see the same partitions even after a lost executor.
    ranged = df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can have begun before it, so these rows are fewer than the partitions.
    reached = ranged.groupBy("_pid", key).agg(F.max(value).alias("_top")).select(
        "_pid", F.col(key).alias("_key"), F.max("_top").over(earlier).alias("_reached")).where("_reached is not null")
    rows = ranged.withColumn(name, F.max(value).over(so_far))
    same = (rows["_pid"] == reached["_pid"]) & rows[key].eqNullSafe(reached["_key"])
    return rows.join(F.broadcast(reached), same, "left").select(
        *[rows[c] for c in df.columns], F.greatest(rows[name], "_reached").alias(name))
