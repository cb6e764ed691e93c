"""Dropping redelivered messages from a stream.

Spark's ``dropDuplicates`` remembers the keys of a stream, but keeps any of
the copies that one micro-batch holds.  So it sees only the keys here and tells
which of them are new; each micro-batch then picks the first copy of those.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FirstDeliveries(NamedTuple):
    """A stream for ``start_batches``, whose micro-batches hold only the first message of each key."""

    marked: DataFrame  # (key, copy): a row for every message, and one without a copy for every new key
    order: str

    def pick(self, batch: DataFrame) -> DataFrame:
        """The messages of a micro-batch of ``marked`` that count."""
        place = F.col(f"copy.{self.order}")
        first = F.min_by("copy", F.when(F.col("copy").isNotNull(), F.struct(place.isNull(), place)))  # without a place: last
        return batch.groupBy("key").agg(first.alias("first"), F.count_if(F.col("copy").isNull()).alias("new")).where(
            "new > 0").select("first.*")


def first_deliveries(messages: DataFrame, key: str = "message_id", order: str = "msg_offset") -> FirstDeliveries:
    """The message with the least ``order`` for each ``key`` of a stream that arrives in that order.

    Of copies in one micro-batch the first counts, and later micro-batches add
    nothing for a key, also after a restart.  Spark's state store remembers
    every key for good; for a long stream choose its RocksDB store, which keeps
    them on disk.
    """
    keys = messages.select(F.col(key).alias("key"))
    copies = messages.select(F.col(key).alias("key"), F.struct(*messages.columns).alias("copy"))
    return FirstDeliveries(copies.unionByName(keys.dropDuplicates(), allowMissingColumns=True), order)
