"""Message topics: publishing lines as messages and reading message streams.

On a cluster the topic is Kafka (``fmt="kafka"`` with the usual options);
here a message folder of Parquet files plays the topic and the streaming
checkpoint plays the subscription.  A message row has the payload ``value``
(binary) and, when the broker provides them, ``msg_offset``, ``message_id``
and ``publish_ts``; rows from Kafka also keep Kafka's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.times import utc_instant_as_ntz

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_ts", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def broker_messages(records: DataFrame, keep_own: bool = False) -> DataFrame:
    """A broker's records (topic, partition, offset, timestamp, key, value) as message rows.

    The message id is the record's place in its topic; the publish time is in
    UTC.  With ``keep_own`` the broker's own columns stay too, for jobs that
    account for partitions.
    """
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.concat_ws("-", "topic", "partition", "offset").alias("message_id"),
        utc_instant_as_ntz(F.col("timestamp")).alias("publish_ts"),
        *(records.columns if keep_own else ["value"]),
    )


def read_messages(
    spark: SparkSession,
    source: str | None,
    fmt: str = "parquet",
    schema: T.StructType = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Open an unbounded stream of messages.

    ``fmt="parquet"`` (or another file format) watches the folder
    ``source``; ``fmt="kafka"`` takes its connection settings from
    ``options`` and ``source`` may be None.
    """
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        return broker_messages(reader.load(), keep_own=True)
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a bounded message log (a Parquet table of messages) as a batch."""
    from recordflow.sources.lines import spread

    return spread(spark.read.parquet(path))


def publish_lines(lines: DataFrame, destination: str | None, fmt: str = "parquet", value: str = "value",
                  options: dict[str, str] | None = None) -> int:
    """Publish every line, unparsed and UTF-8 encoded, as one message.

    Blank, malformed and repeated lines are all published; two equal lines
    give two messages.  Nothing is trimmed or re-encoded.  The write is one
    Spark job: it commits every message or fails, and never waits forever
    on acknowledgements.  Returns the number of messages written.
    """
    observation = Observation("published")
    messages = lines.select(F.encode(F.col(value), "UTF-8").alias("value")).observe(
        observation, F.count(F.lit(1)).alias("messages")
    )
    writer = messages.write.format(fmt).mode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if destination is None:
        writer.save()
    else:
        writer.save(destination)
    return int(observation.get["messages"])
