"""Opening-hours text such as ``8:0-17:30``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``H:M-H:M`` with one or two digits each.
HOURS_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"


def open_close_minutes(text: Column) -> Column:
    """``struct<open int, close int>`` minutes after midnight, or null when the text is unusable.

    Usable text is exactly ``H:M-H:M`` with hours 0-23 and minutes 0-59.
    """
    parts = F.transform(F.split(F.regexp_replace(text, "-", ":"), ":"), lambda p: p.try_cast("int"))
    oh, om, ch, cm = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3, 4))
    valid = text.rlike(HOURS_PATTERN) & (oh <= 23) & (ch <= 23) & (om <= 59) & (cm <= 59)
    return F.when(valid, F.struct((oh * 60 + om).alias("open"), (ch * 60 + cm).alias("close")))


def open_minutes(text: Column) -> Column:
    """Minutes open in a day; a close not after the open runs past midnight (+1440)."""
    oc = open_close_minutes(text)
    span = oc["close"] - oc["open"]
    return F.when(oc.isNotNull(), F.when(span > 0, span).otherwise(span + 1440))
