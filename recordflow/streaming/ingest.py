"""Continuous loads: a stream of messages or landing files into two tables.

Each micro-batch is classified with the same record spec as the batch load
and written by ``foreachBatch`` to the data table and the error table.  The
writes are idempotent: a micro-batch writes its own ``_load_id`` partition
(query id + batch number) by dynamic partition overwrite, so a batch
replayed after a failure, even one that failed between the two writes,
replaces its earlier output instead of duplicating it.  A new checkpoint has
a new identity, so a fresh run appends beside earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.plans.loads import DEFAULT_ERROR_TABLE, write_outcomes
from recordflow.sources.messages import read_messages
from recordflow.sources.tables import Warehouse
from recordflow.specs import RecordSpec
from recordflow.streaming.batches import start_batches
from recordflow.streaming.dedupe import FirstDeliveries


class StreamLoad:
    """Load a stream of JSON records of one kind into a data and an error table."""

    def __init__(self, spec: RecordSpec, warehouse: Warehouse, table: str,
                 error_table: str | None = DEFAULT_ERROR_TABLE, *, payload: str = "messages",
                 error_columns: tuple[str, ...] = ("error",), data_extra: tuple[str, ...] = (),
                 value: str = "value"):
        if payload not in ("messages", "lines"):
            raise ValueError("payload must be 'messages' (binary UTF-8) or 'lines' (text)")
        self.spec = spec
        self.warehouse = warehouse
        self.table = table
        self.error_table = error_table or DEFAULT_ERROR_TABLE
        self.payload = payload
        self.error_columns = error_columns
        self.data_extra = data_extra
        self.value = value

    def classify(self, batch: DataFrame) -> DataFrame:
        cols = [*self.data_extra, self.value]
        if self.payload == "messages":
            return classify_messages(batch.select(*cols), self.spec, self.value)
        return classify_lines(batch.select(*cols), self.spec, self.value)

    def _after_data_write(self) -> None:
        """Hook between the two writes of a micro-batch (no-op)."""

    def _account(self, classified: DataFrame, load_id: str) -> None:
        """Hook after both writes of a micro-batch (no-op)."""

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        write_outcomes(self.classify(batch), self.spec, self.warehouse, self.table, self.error_table, load_id,
                       self.error_columns, self.data_extra, self._after_data_write,
                       lambda classified: self._account(classified, load_id))

    def start(self, stream: DataFrame | FirstDeliveries, checkpoint: str, *, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the load; with ``available_now`` it stops once the input present at start is consumed."""
        return start_batches(stream, self.write_batch, checkpoint, available_now, processing_time)


def stream_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A message stream (see :func:`recordflow.sources.messages.read_messages`)."""
    return read_messages(spark, source, fmt, max_files_per_trigger=max_files_per_trigger, options=options)


def stream_line_files(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land: each file arrives whole and is read once.

    Lines are split on LF only and blank lines are kept, as in the batch
    reader.  The file source remembers the files it has read in the
    checkpoint, so a restart never loads a file twice.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_glob)
