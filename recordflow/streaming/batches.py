"""Micro-batches with an identity that outlives restarts."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordflow.streaming.dedupe import FirstDeliveries


def start_batches(stream: DataFrame | FirstDeliveries, write: Callable[[DataFrame, str], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Call ``write(batch, load_id)`` for every micro-batch of ``stream``, which ``first_deliveries`` may have filtered.

    The load id joins the query's id, which Spark keeps in the checkpoint,
    and the batch number.  A batch replayed after a restart has the load id
    it had before; a new or emptied checkpoint gives new ones.
    """
    query_id: Future[str] = Future()  # the first batch may begin before start() returns
    first = stream if isinstance(stream, FirstDeliveries) else None

    def write_batch(batch: DataFrame, number: int) -> None:
        write(first.pick(batch) if first else batch, f"{query_id.result()}-{number}")

    writer = (first.marked if first else stream).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query_id.set_result(query.id)
    return query
