"""Streaming reports of records that arrive behind newer ones.

Each micro-batch is reduced to a few counts, written under its own load id
and added up on reading.  What must outlive a micro-batch is the newest time
seen so far per key: every micro-batch saves it in a folder of its own and
begins from the one before, so results depend neither on how the stream is
cut into batches nor on restarts, and no record is too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.classify import classify_messages
from recordflow.operators.running import running_max
from recordflow.plans.loads import DEFAULT_ERROR_TABLE
from recordflow.sources.tables import Warehouse
from recordflow.specs import RecordSpec
from recordflow.streaming.batches import start_batches
from recordflow.streaming.ingest import StreamLoad


class NewestTimes:
    """The newest time per key that a stream has shown, saved with each micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def follow(self, batch: DataFrame, key: str, order: str, time: str, load_id: str) -> DataFrame:
        """``batch`` plus ``newest``: the newest ``time`` of the key up to each row, earlier micro-batches included."""
        seen = running_max(batch, key, [order], time, "newest")
        tops = batch.groupBy(key).agg(F.max(time).alias("_before"))
        query, _, number = load_id.rpartition("-")
        if int(number):
            before = batch.sparkSession.read.parquet(f"{self.path}/{query}-{int(number) - 1}")
            tops = tops.unionByName(before).groupBy(key).agg(F.max("_before").alias("_before"))
            seen = seen.join(before, key, "left").withColumn("newest", F.greatest("newest", "_before")).drop("_before")
        tops.write.mode("overwrite").parquet(f"{self.path}/{load_id}")
        return seen


class LateArrivals:
    """Per hour of arrival, how many messages came in and how many of them were late.

    Messages arrive in ``msg_offset`` order.  A message's arrival time is the
    newest publish time up to it, and it is late when published more than
    ``delay`` before that.  Messages before the first publish time have no
    arrival time and are left out.
    """

    SCHEMA = "arrival_hour timestamp_ntz, messages bigint, late_messages bigint"

    def __init__(self, warehouse: Warehouse, table: str, delay: str = "1 hour"):
        self.warehouse = warehouse
        self.table = table
        self.delay = delay
        self.newest = NewestTimes(warehouse.path(f"{table}_newest"))

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        messages = batch.select(F.lit("all").alias("stream"), "msg_offset", "publish_ts")
        late = F.col("publish_ts") < F.col("newest") - F.expr(f"interval {self.delay}")
        counts = self.newest.follow(messages, "stream", "msg_offset", "publish_ts", load_id).where(
            "newest is not null").groupBy(F.window("newest", "1 hour")["start"].alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"))
        self.warehouse.append(counts, self.table, load_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return start_batches(stream, self.write_batch, checkpoint, available_now)

    def read(self) -> DataFrame:
        schema = self.warehouse.spark.createDataFrame([], self.SCHEMA).schema
        return self.warehouse.read(self.table, schema).groupBy("arrival_hour").agg(
            F.sum("messages").alias("messages"), F.sum("late_messages").alias("late_messages"))


class TopicLoad(StreamLoad):
    """Load records with a broker's own columns and account for every partition of the topic.

    The stream has partition, offset, timestamp and value, as Spark's Kafka
    source gives them; offsets rise within a partition.
    """

    SCHEMA = ("partition int, records bigint, data_rows bigint, error_rows bigint, "
              "first_offset bigint, last_offset bigint, out_of_order bigint")

    def __init__(self, spec: RecordSpec, warehouse: Warehouse, table: str, partition_table: str,
                 error_table: str | None = DEFAULT_ERROR_TABLE):
        super().__init__(spec, warehouse, table, error_table)
        self.partition_table = partition_table
        self.newest = NewestTimes(warehouse.path(f"{partition_table}_newest"))

    def classify(self, batch: DataFrame) -> DataFrame:
        return classify_messages(batch.select("partition", "offset", "timestamp", "value"), self.spec)

    def _account(self, classified: DataFrame, load_id: str) -> None:
        records = classified.select("partition", "offset", "timestamp", F.col("error_kind").isNull().alias("is_data"))
        seen = self.newest.follow(records, "partition", "offset", "timestamp", load_id)
        self.warehouse.append(seen.groupBy("partition").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("is_data").alias("data_rows"),
            F.count_if(~F.col("is_data")).alias("error_rows"), F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"), F.count_if(F.col("timestamp") < F.col("newest")).alias("out_of_order"),
        ), self.partition_table, load_id)

    def partitions(self) -> DataFrame:
        """One row per partition: records loaded, rejected, never delivered and out of order."""
        schema = self.warehouse.spark.createDataFrame([], self.SCHEMA).schema
        first, last = F.min("first_offset"), F.max("last_offset")
        return self.warehouse.read(self.partition_table, schema).groupBy("partition").agg(
            *[F.sum(c).alias(c) for c in ("records", "data_rows", "error_rows")],
            first.alias("first_offset"), last.alias("last_offset"),
            (last - first + 1 - F.sum("records")).alias("missing_offsets"), F.sum("out_of_order").alias("out_of_order"))
