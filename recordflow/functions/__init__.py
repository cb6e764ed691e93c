"""Column functions built from Spark's own expressions (no Python UDFs)."""

from recordflow.functions.json import (
    JSON_NUMBER_PATTERN,
    bigint_value,
    double_value,
    last_value,
    strip_one_cr,
)
from recordflow.functions.utf8 import decode_utf8

__all__ = [
    "JSON_NUMBER_PATTERN",
    "bigint_value",
    "decode_utf8",
    "double_value",
    "last_value",
    "strip_one_cr",
]
