"""Conversions between times without time zone and UTC instants.

A broker stamps its messages with instants (TIMESTAMP); the tables hold
wall-clock times without time zone.  They are read as UTC, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant_as_ntz(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, without time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
