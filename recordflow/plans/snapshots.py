"""Merging listing snapshots into keyed business tables, any number of them at a time.

``BusinessState`` keeps one current row per business: a snapshot row
replaces the stored one when its (file_ts, path, line_no) is greater, and a
business missing from a snapshot keeps its row.  ``BusinessHistory`` keeps
one row per version of a business: a snapshot adds the businesses that
differ from their version before it, and a version ends where the next one
begins.  Both keep a snapshot's rows under its own load id, so applying it
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.classify import classify_lines
from recordflow.operators.latest import latest_by_key
from recordflow.session import shared_root
from recordflow.sources.lines import LINE_SCHEMA
from recordflow.sources.tables import LOAD_ID, KeyedTable, read_loads, write_many_loads
from recordflow.specs import BUSINESS

LINE_ORDER = ["file_ts", "path", "line_no"]
CONTENT = [c for c in BUSINESS.columns if c != "business_id"]


class BusinessState:
    """Current row per business, merged snapshot by snapshot."""

    def __init__(self, spark, path: str):
        schema = T.StructType([*BUSINESS.schema.fields, *[LINE_SCHEMA[c] for c in LINE_ORDER]])
        self.table = KeyedTable(spark, path, schema, "business_id", LINE_ORDER)

    def apply(self, snapshot_rows: DataFrame) -> None:
        """Merge rows of one or more snapshots, which carry their snapshot's load id."""
        self.table.merge(snapshot_rows)

    def read(self) -> DataFrame:
        return self.table.read().select(*BUSINESS.columns, F.col("file_ts").alias("updated_ts"))


class BusinessHistory:
    """Validity intervals per business, extended snapshot by snapshot in the order of their times."""

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path
        self.schema = T.StructType([*BUSINESS.schema.fields, T.StructField("valid_from", T.TimestampNTZType())])

    def apply(self, snapshot_rows: DataFrame) -> None:
        """Add the versions that one or more snapshots begin; their rows carry their snapshot's load id.

        Each row is compared with what the business was just before: in the
        snapshot before it, or in the last version that earlier runs stored.
        """
        listed = latest_by_key(snapshot_rows, ["business_id", LOAD_ID], ["file_ts", "path", "line_no"], [*CONTENT, "file_ts"])
        listed = listed.withColumnRenamed("file_ts", "valid_from").withColumn("_new", F.lit(True))
        # What these snapshots themselves stored before is replaced.
        stored = read_loads(self.spark, self.path, self.schema).join(
            snapshot_rows.select(LOAD_ID).distinct(), LOAD_ID, "left_anti").withColumn("_new", F.lit(False))
        before = F.lag(F.struct(*CONTENT)).over(Window.partitionBy("business_id").orderBy(LOAD_ID))
        changed = listed.unionByName(stored).withColumn("_before", before).where("_new").where(
            F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*CONTENT)))
        write_many_loads(changed.select(*self.schema.names, LOAD_ID), self.path)

    def read(self) -> DataFrame:
        """All versions; the window holds at most one row per snapshot and business."""
        following = F.lead("valid_from").over(Window.partitionBy("business_id").orderBy("valid_from"))
        return read_loads(self.spark, self.path, self.schema).drop(LOAD_ID).withColumn(
            "valid_to", following).withColumn("is_current", F.col("valid_to").isNull())


def apply_snapshots(lines: DataFrame, table: BusinessState | BusinessHistory) -> None:
    """Apply every snapshot among the business ``lines``, one per file_ts, in one merge.

    The table is the same as after a merge for each snapshot in file_ts order.
    """
    data = classify_lines(lines.select(*LINE_ORDER, "value"), BUSINESS).where(F.col("error_kind").isNull())
    # Load ids sort in the order of the snapshots' times.
    digits = F.rpad(F.regexp_replace(F.col("file_ts").cast("string"), "[^0-9]", ""), 20, "0")
    shared_root(lines.sparkSession)
    table.apply(data.select(*BUSINESS.columns, *LINE_ORDER, F.concat(F.lit("at-"), digits).alias(LOAD_ID)).checkpoint())
