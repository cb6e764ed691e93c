"""Streaming message counts per publish hour.

Each micro-batch is reduced to one row per publish hour and business and
written under its own load id; reading the table adds the rows up.  So a
message counts in its hour however late it arrives, no state grows with the
stream, an hour with very many messages is counted by all tasks, and a
replayed micro-batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.classify import classify_messages
from recordflow.sources.tables import Warehouse
from recordflow.specs import COVID
from recordflow.streaming.batches import start_batches

HOURLY_SCHEMA = "window_start timestamp_ntz, business_id string, messages bigint, data_messages bigint"


def hourly_business_counts(messages: DataFrame) -> DataFrame:
    """Messages and data messages per publish hour and business (null for rejected messages)."""
    classified = classify_messages(messages.select("publish_ts", "value"), COVID)
    is_data = F.col("error_kind").isNull()
    return classified.groupBy(
        F.window("publish_ts", "1 hour")["start"].alias("window_start"),
        F.when(is_data, F.col("business_id")).alias("business_id"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_data).alias("data_messages"))


class HourlyCounts:
    """Counts per publish hour of a message stream, kept in a table of partial counts."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse = warehouse
        self.table = table

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        self.warehouse.append(hourly_business_counts(batch), self.table, load_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return start_batches(stream, self.write_batch, checkpoint, available_now)

    def read(self) -> DataFrame:
        """Per hour with messages: all messages, data messages and distinct businesses."""
        schema = self.warehouse.spark.createDataFrame([], HOURLY_SCHEMA).schema
        return self.warehouse.read(self.table, schema).groupBy("window_start").agg(
            F.sum("messages").alias("messages"),
            F.sum("data_messages").alias("data_messages"),
            F.count_distinct("business_id").alias("businesses"),
        )
