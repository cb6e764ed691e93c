"""Gapless positions in a distributed order, without bringing the rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(rows: DataFrame, part: str, nth: str, name: str, by: str | None = None) -> DataFrame:
    """Turn positions within each task's output into positions over all rows, counted from 0.

    ``part`` numbers the task that wrote a row and ``nth`` the row's place
    among that task's rows (of the same ``by`` value, if given; values of
    ``by`` follow each other from the largest down).  Only one count per task
    and value is brought into order.
    """
    keys = [part, *([by] if by else [])]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(by).desc()] if by else []
    before = Window.orderBy(*order, part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(offsets, keys).withColumn(name, F.col("_before") + F.col(nth)).drop("_before", part, nth)
