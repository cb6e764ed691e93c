"""Streaming upsert of the newest status per key.

Each micro-batch's newest data message per key is added to a keyed status
table (see ``KeyedTable``), where the row with the greater (publish_ts,
msg_offset) wins.  Replaying a batch after a restart leaves the table
unchanged, and late messages never overwrite newer ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.classify import classify_messages
from recordflow.plans.loads import DEFAULT_ERROR_TABLE, error_rows
from recordflow.sources.messages import MESSAGE_SCHEMA
from recordflow.sources.tables import KeyedTable, Warehouse
from recordflow.specs import COVID, RecordSpec
from recordflow.streaming.batches import start_batches

ORDER = ["publish_ts", "msg_offset"]


class StatusUpsert:
    """Keep one newest row per key of a message stream in a status table."""

    def __init__(self, warehouse: Warehouse, table: str, error_table: str | None = DEFAULT_ERROR_TABLE,
                 spec: RecordSpec = COVID, key: str = "business_id",
                 error_columns: tuple[str, ...] = ("error",)):
        self.warehouse = warehouse
        self.table = table
        self.error_table = error_table or DEFAULT_ERROR_TABLE
        self.spec = spec
        self.key = key
        self.error_columns = error_columns
        self.values = [c for c in spec.columns if c != key]
        schema = T.StructType([*spec.schema.fields, *[MESSAGE_SCHEMA[c] for c in ORDER]])
        self.status = KeyedTable(warehouse.spark, warehouse.path(table), schema, key, ORDER)

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        classified = classify_messages(batch.select("msg_offset", "publish_ts", "value"), self.spec).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            self.warehouse.append(error_rows(classified, self.spec, self.error_columns), self.error_table, load_id)
            data = classified.where(F.col("error_kind").isNull() & F.col(self.key).isNotNull())
            self.status.merge(data, load_id)
        finally:
            classified.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return start_batches(stream, self.write_batch, checkpoint, available_now)

    def read(self) -> DataFrame:
        """The status table: the key, the value columns and ``updated_ts``."""
        return self.status.read().select(self.key, *self.values, F.col("publish_ts").alias("updated_ts"))
