"""Bursts of updates: several messages of one business, each soon after the one before.

Each micro-batch joins its own messages into groups and adds these to a table.
Groups can be joined further, so reading the table joins those that lie close
together, whichever batch they came with: a late message extends a burst, or
turns two into one, and only the joined burst is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.classify import classify_messages
from recordflow.sources.tables import Warehouse
from recordflow.specs import COVID
from recordflow.streaming.batches import start_batches
from recordflow.streaming.dedupe import first_deliveries


def joined_groups(groups: DataFrame, gap: str) -> DataFrame:
    """Join groups (business_id, burst_start, burst_end, updates) that are at most ``gap`` apart."""
    in_order = Window.partitionBy("business_id").orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("burst_start") > reached + F.expr(f"interval {gap}"), F.lit(True))
    numbered = groups.withColumn("_begins", begins.cast("int")).withColumn("_group", F.sum("_begins").over(in_order))
    return numbered.groupBy("business_id", "_group").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("updates").alias("updates"),
    ).drop("_group")


class UpdateBursts:
    """Bursts of a message stream; redelivered messages count once."""

    SCHEMA = "business_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, updates bigint"

    def __init__(self, warehouse: Warehouse, table: str, gap: str = "1 hour", least: int = 3):
        self.warehouse = warehouse
        self.table = table
        self.gap = gap
        self.least = least

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        data = classify_messages(batch.select("publish_ts", "value"), COVID).where("error_kind is null and business_id is not null")
        alone = data.select("business_id", F.col("publish_ts").alias("burst_start"), F.col("publish_ts").alias("burst_end"),
                            F.lit(1).cast("bigint").alias("updates")).where("burst_start is not null")
        self.warehouse.append(joined_groups(alone, self.gap), self.table, load_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        messages = stream.select("message_id", "msg_offset", "publish_ts", "value")  # a broker's own columns need no shuffle
        return start_batches(first_deliveries(messages), self.write_batch, checkpoint, available_now)

    def read(self) -> DataFrame:
        """All bursts as they stand now."""
        schema = self.warehouse.spark.createDataFrame([], self.SCHEMA).schema
        return joined_groups(self.warehouse.read(self.table, schema), self.gap).where(F.col("updates") >= self.least)
