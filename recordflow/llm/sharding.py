"""Shards that keep rows of similar metadata together, along a Hilbert curve.

Several metadata columns are quantised to equally filled steps and taken as
coordinates; rows are sorted by their place on the Hilbert curve through that
grid, and the order is cut into runs of equal row counts.  Neighbours on the
curve are close in every dimension, so each shard covers a narrow range of all
of them, and a reader that filters on any of the columns skips most files by
their minimum and maximum.

Shard sizes in rows differ by one at most, whatever the data: rows with the
same coordinates are ordered by a hash of the tie column, so a source that holds
a third of all rows spreads over as many tasks and shards as it needs.

Defined cases: nulls take the lowest step of their dimension.  Repeated rows
each get a place of their own.  With fewer rows than shards some shards
are empty.  Input columns named like a result (``position``, ``shard``, ``slot``)
are kept as ``input_position`` and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.ordering import with_global_position
from recordflow.llm.storage import saved


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each column of ``coordinates`` (dimensions x points, values below 2^bits).

    John Skilling's method: undo the curve's rotations from the highest bit
    down, Gray-encode, and interleave the bits.
    """
    x = coordinates.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in x:
            flip = (axis >> b & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for above, axis in zip(x, x[1:]):
        axis ^= above
    turn = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> b & 1)
    return place


def _text_borders(rows: DataFrame, column: str, steps: int) -> list[str]:
    """The value at each of ``steps`` - 1 equally filled steps of a text column; whole values are compared.

    Only running counts of distinct values are brought into order.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = saved(counts.repartitionByRange(tasks, "value").withColumn("part", F.spark_partition_id()), "value-counts")
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("in_part")).select(
        "part", F.sum("in_part").over(everything).alias("total"),
        (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    reached = ranged.join(parts, "part").select("value", "n", "total", upto.alias("upto")).select(
        "value", F.expr(f"(upto - n) * {steps} div total").alias("after"), F.expr(f"upto * {steps} div total").alias("last"))
    found = reached.where("last > after").orderBy("value").collect()  # at most one value per step
    return [r.value for r in found for _ in range(r.after, r["last"])][:steps - 1]


def _beside(found: DataFrame, *added: str) -> DataFrame:
    """The columns inside ``row`` and the ``added`` ones; an own column of such a name becomes ``input_<name>``."""
    own = found.schema["row"].dataType.names

    def free(name: str) -> str:
        new = name
        while new in added or (new != name and new in own):
            new = f"input_{new}"
        return new

    return found.select(*[F.col("row")[c].alias(free(c)) for c in own], *added)


def _placed(rows: DataFrame, dimensions: Sequence[str], tie: str, bits: int) -> DataFrame:
    """(row, position): each row's gapless place (from 0) in the order along the curve.

    A dimension's coordinate is the number of its step, so the grid is filled
    evenly.  The step borders are quantiles over all rows.
    """
    if bits * len(dimensions) > 62:
        raise ValueError("too many dimensions for the number of bits")
    steps = 1 << bits
    texts = {d for d in dimensions if rows.schema[d].dataType.simpleString() == "string"}
    numbers = [d for d in dimensions if d not in texts]
    quantiles = [i / steps for i in range(1, steps)]
    found = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(d).cast("double"), quantiles, 10_000) for d in numbers]).first()
    borders = {d: np.array(b or [], np.float64) for d, b in zip(numbers, found[1:])}

    def coordinate(d: str) -> Column:
        if d in borders:
            return F.col(d).cast("double")
        passed = F.filter(F.array(*map(F.lit, _text_borders(rows, d, steps))).cast("array<string>"), lambda b: b < F.col(d))
        return F.coalesce(F.size(passed), F.lit(0)).cast("double")

    @F.pandas_udf("bigint")
    def curve(*columns: pd.Series) -> pd.Series:
        grid = [np.searchsorted(borders[d], c.fillna(-np.inf).to_numpy(), side="left") if d in borders else c.to_numpy(np.int64)
                for d, c in zip(dimensions, columns)]
        return pd.Series(hilbert_index(np.stack(grid), bits))

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.select(F.struct("*").alias("row"), curve(*map(coordinate, dimensions)).alias("curve"), F.xxhash64(tie).alias("tie"))
    order = ["curve", "tie", F.col("row")[tie]]
    ordered = placed.repartitionByRange(tasks, "curve", "tie").sortWithinPartitions(*order)
    # The generated id holds the task's number above bit 33 and the row's place in the task below.
    kept = saved(ordered.select("row", F.monotonically_increasing_id().alias("at")), "curve-order")
    parts = kept.select("row", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("nth"))
    return with_global_position(parts, "part", "nth", "position")


def hilbert_order(rows: DataFrame, dimensions: Sequence[str], tie: str, bits: int = 6) -> DataFrame:
    """``rows`` plus ``position``, each row's gapless place (from 0) in the order along the curve."""
    return _beside(_placed(rows, dimensions, tie, bits), "position")


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, tie: str, bits: int = 6) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and ``slot``, the row's gapless place in its shard."""
    total = rows.count()
    placed = _placed(rows, dimensions, tie, bits).withColumn(
        "shard", F.expr(f"position * {shards} div {max(total, 1)}").cast("int"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return _beside(placed.withColumn("slot", F.col("position") - first), "shard", "slot")


def write_shards(rows: DataFrame, path: str, dimensions: Sequence[str], shards: int, tie: str) -> None:
    """Write ``rows`` as Parquet under ``path``, one folder per shard, rows in curve order within each file."""
    placed = hilbert_shards(rows, dimensions, shards, tie)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
