"""Strict UTF-8 decoding of binary payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column | str) -> Column:
    """Decode a binary column as UTF-8, or return null when it is not valid.

    Casting binary to string copies the bytes unchanged; ``try_validate_utf8``
    then rejects stray continuation bytes, overlong forms, surrogates and cut
    sequences instead of replacing them, so no replacement character is ever
    produced and a bad payload never fails the job.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(col.cast("string"))
