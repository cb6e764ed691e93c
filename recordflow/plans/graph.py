"""Reviewer-business communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.components import component_table, connected_components


def user_business_components(valid: DataFrame) -> DataFrame:
    """Connected groups of reviewers (``u:<id>``) and businesses (``b:<id>``) linked by reviews."""
    edges = valid.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select(
        F.concat(F.lit("u:"), F.col("user_id")).alias("u"), F.concat(F.lit("b:"), F.col("business_id")).alias("b")
    )
    return component_table(connected_components(edges, "u", "b"))
