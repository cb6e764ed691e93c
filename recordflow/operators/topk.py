"""Exact top-k rows per group without putting a whole group in one task.

Spark applies a limit on ``row_number`` before the shuffle already: every task
keeps only its own best ``k`` rows of each group.  So the final ranking sees at
most ``k`` rows per group and task, however large a group is, and few rows are
shuffled.  Spark does so for ``k`` up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``order`` must be a total order within a group (add a unique tie-breaker)
    so that the ranks are deterministic.
    """
    in_order = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(in_order)).where(F.col(rank_col) <= k)
