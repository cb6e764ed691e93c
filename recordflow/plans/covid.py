"""COVID feature status from the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.utf8 import decode_utf8
from recordflow.operators.latest import latest_by_key
from recordflow.operators.sequence import previous_in_order
from recordflow.specs import COVID

#: What ``covid_redelivered_messages`` returns, as DuckDB SQL over the landing tables.
REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT (sha256(value), publish_ts)) = 1 AS same_payload
FROM covid_messages GROUP BY message_id HAVING count(*) >= 2
"""

FEATURES = [c for c in COVID.columns if c != "business_id"]
# ``yyyy-MM-ddTHH:mm:ss.SSSZ``: a UTC time with milliseconds.
UNTIL_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})Z\z"


def covid_latest_status(covid_data: DataFrame) -> DataFrame:
    """Current features per business: the message with the greatest (publish_ts, msg_offset).

    A message that arrived later but was published earlier never replaces a
    newer one.  ``covid_data`` holds data rows with publish_ts and msg_offset.
    """
    keyed = covid_data.where(F.col("business_id").isNotNull())
    latest = latest_by_key(keyed, ["business_id"], ["publish_ts", "msg_offset"], FEATURES + ["publish_ts"])
    return latest.select("business_id", *FEATURES, F.col("publish_ts").alias("updated_ts"))


def covid_status_changes(covid_data: DataFrame, flag: str = "delivery_or_takeout") -> DataFrame:
    """Messages where a business's ``flag`` differs from its previous message's, in publish order.

    The previous message is found over range partitions of (business,
    publish_ts, msg_offset), so a business with a large share of all
    messages is spread over several tasks.
    """
    keyed = covid_data.where(F.col("business_id").isNotNull()).select("msg_offset", "business_id", "publish_ts", flag)
    marked = previous_in_order(keyed, "business_id", ["publish_ts", "msg_offset"], flag)
    changed = marked.where(~F.col("_first") & ~F.col("_prev").eqNullSafe(F.col(flag)))
    return changed.select("msg_offset", "business_id", "publish_ts", F.col("_prev").alias("previous"),
                          F.col(flag).alias("current"))


def covid_temporary_closures(latest: DataFrame) -> DataFrame:
    """Businesses whose current status announces a temporary closure, with the reopening time."""
    until = F.col("Temporary_Closed_Until")
    # The text names a UTC time; its fields become a time without time zone,
    # independent of the session zone.
    y, mo, d, h, mi, sec, ms = (F.regexp_extract(until, UNTIL_PATTERN, i).cast("int") for i in range(1, 8))
    real = until.rlike(UNTIL_PATTERN) & (y >= 1) & (sec <= 59)
    ts = F.when(real, F.try_make_timestamp_ntz(y, mo, d, h, mi, (sec + ms / 1000).cast("decimal(8,3)")))
    return latest.where(until.isNotNull() & (until != "FALSE")).select(
        "business_id", until.alias("until"), ts.alias("until_ts")
    )


def covid_flags_by_state(latest: DataFrame, business_latest: DataFrame) -> DataFrame:
    """Per state: businesses with current COVID status and how many offer each feature."""
    joined = latest.join(business_latest.select("business_id", "state"), "business_id")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("delivery_or_takeout") == "TRUE").alias("delivery"),
        F.count_if(F.col("Grubhub_enabled") == "TRUE").alias("grubhub"),
        F.count_if(F.col("Virtual_Services_Offered") == "TRUE").alias("virtual"),
        F.count_if(F.col("Covid_Banner").isNotNull() & (F.col("Covid_Banner") != "FALSE")).alias("banner"),
    ).withColumn("delivery_share", F.col("delivery") / F.col("businesses"))


def covid_redelivered_messages(messages: DataFrame) -> DataFrame:
    """Message ids seen more than once, and whether all copies match byte for byte."""
    out = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct(F.sha2(F.col("value"), 256), F.col("publish_ts")).alias("_variants"),
        F.count_if(F.col("value").isNull() | F.col("publish_ts").isNull()).alias("_nulls"),
    )
    return out.where(F.col("copies") >= 2).select(
        "message_id", "copies", "first_offset", "last_offset",
        ((F.col("_variants") == 1) & (F.col("_nulls") == 0)).alias("same_payload"),
    )


def decode_covid_payloads(messages: DataFrame) -> DataFrame:
    """Strict UTF-8 decode of every payload; invalid ones are flagged, never replaced."""
    text = decode_utf8(F.col("value"))
    return messages.select("msg_offset", text.isNotNull().alias("valid"), text.alias("text"))
