"""Text and time helpers for review analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review date is usable when it is exactly ``yyyy-MM-dd HH:mm:ss``.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# Word separators: anything that is not a Unicode letter or decimal digit.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def usable_datetime(text: Column) -> Column:
    """Timestamp (no time zone) named by ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The text must match the pattern exactly and name a real calendar time:
    ``2021-02-30 10:00:00`` and ``24:00:00`` give null.
    """
    y, mo, d, h, mi, sec = (F.regexp_extract(text, DATETIME_PATTERN, i).cast("int") for i in range(1, 7))
    real = text.rlike(DATETIME_PATTERN) & (y >= 1) & (sec <= 59)
    return F.when(real, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def usable_date_text(text: Column) -> Column:
    """The date text itself when usable, else null (for comparisons as text)."""
    return F.when(usable_datetime(text).isNotNull(), text)


def words(text: Column) -> Column:
    """Array of words: maximal runs of letters and digits, each lower-cased."""
    parts = F.split(text, NON_WORD)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.lower(w))
