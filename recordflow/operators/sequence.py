"""The previous row of each key in a global order, without one task per key.

``lag`` over a window partitioned by key sorts every key inside one task, so
a key holding a third of all rows becomes one huge task.  Here the rows are
range-partitioned on (key, order...), so a hot key spans several
partitions, and the previous value is taken within each (partition, key)
segment.  Only the first row of a segment can have its predecessor in an
earlier partition; that predecessor is the last row of the nearest earlier
non-empty partition when it has the same key.  Those last rows are one per
partition, a set bounded by the partition count, so they are broadcast.
The ranged rows are checkpointed first, so both passes see the same
partitions even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import shared_root


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``_prev`` (the previous row's ``value`` for the same key) and ``_first`` (no previous row).

    Rows are ordered by ``order`` within a key; the order must be unique
    within a key.  ``partitions`` defaults to the session's shuffle
    partitions.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    seg = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.withColumn("_prev", F.lag(value).over(seg)).withColumn("_pos", F.row_number().over(seg))

    order_struct = F.struct(F.col(key), *[F.col(c) for c in order])
    last = ranged.groupBy("_pid").agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), order_struct).alias("_last"))
    # For each partition, the last row of the nearest earlier non-empty partition.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(
        "_pid", F.last("_last", ignorenulls=True).over(before).alias("_carry")
    ).where(F.col("_carry").isNotNull())
    starts = local.where(F.col("_pos") == 1).join(F.broadcast(carried), "_pid", "left")
    joined_first = starts.select(
        *[c for c in local.columns if c not in ("_prev",)],
        F.when(F.col("_carry.k").eqNullSafe(F.col(key)), F.col("_carry.v")).alias("_prev"),
        F.col("_carry.k").eqNullSafe(F.col(key)).alias("_has_prev"),
    )
    rest = local.where(F.col("_pos") > 1).withColumn("_has_prev", F.lit(True))
    out = rest.unionByName(joined_first)
    return out.withColumn("_first", ~F.col("_has_prev")).drop("_pid", "_pos", "_has_prev")
