"""Keep the latest row per key.

Implemented as a grouped ``max_by`` over a struct of ordering columns rather
than a ``row_number`` window: the aggregate combines partially on the map
side, so a key that holds a large share of all rows is reduced inside every
input task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` tuple.

    ``order`` should make rows unique within a key so that the choice is
    deterministic.  Returns ``keys`` followed by ``values`` (default: every
    other column), with the ``order`` columns kept when listed in values.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_rf_latest")
    )
    return picked.select(*keys, *[F.col("_rf_latest")[c].alias(c) for c in values])
