"""Strict JSON syntax checks and value coercion with built-in expressions.

Spark's JSON reader is lenient: it ignores trailing text after the first
value.  The document check therefore parses the text wrapped in an array
followed by a sentinel that holds the MD5 of the text.  The sentinel can
only come back intact when the parser consumed the text as exactly one JSON
value, so trailing junk, two objects on a line, cut lines and unbalanced
quotes are all caught, in a single parse per valid object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 number syntax.  Spark renders a JSON number read into a string
# field as Java text (``1.0E20``), which this pattern also accepts.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Bare numerals that Spark's parser accepts but strict JSON (with the usual
# NaN, Infinity and -Infinity extension) does not.
_EXTRA_NUMERALS = r"(\+INF|-INF|(?<![A-Za-z])INF(?![A-Za-z])|\+Infinity|[+-]NaN)"
# Escape sequences, then string literals (which then hold no backslash), are
# blanked out before looking for bare numerals.  Both patterns are plain
# character-class loops, which the JVM's regex engine runs without
# recursion, so long texts cannot overflow its stack.
_ESCAPE = r"\\."
_PLAIN_STRING = r'"[^"]*"'

# Strict JSON: no single-quoted strings (Spark allows them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false"}

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def strip_one_cr(value: Column | str) -> Column:
    """Drop one trailing carriage return, as a line reader splitting on LF leaves it."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def object_wrapper(text: Column, digest: Column) -> Column:
    """Parse ``[text, {"#": digest}]``: element 1 is the object's entries when text is one object."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"#":"'), digest, F.lit('"}]')), "array<map<string,string>>", JSON_OPTIONS
    )


def object_wrapper_ok(wrapped: Column, digest: Column) -> Column:
    """True when the parser consumed the whole text and reached the sentinel."""
    return F.coalesce(
        (F.size(wrapped) == 2) & (F.try_element_at(F.try_element_at(wrapped, F.lit(2)), F.lit("#")) == digest),
        F.lit(False),
    )


def value_wrapper_ok(text: Column, digest: Column) -> Column:
    """True when ``text`` is exactly one JSON value of any kind (parsed as ``[text, "digest"]``)."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == digest), F.lit(False))


def has_extra_numeral(text: Column) -> Column:
    """True when the text holds a bare numeral such as ``+INF`` that strict JSON rejects."""
    suspicious = (F.instr(text, "INF") > 0) | (F.instr(text, "+Infinity") > 0) | (F.instr(text, "NaN") > 0)
    outside_strings = F.regexp_replace(F.regexp_replace(text, _ESCAPE, "_"), _PLAIN_STRING, '""')
    return suspicious & outside_strings.rlike(_EXTRA_NUMERALS)


def key_position(doc: Column, key: str) -> Column:
    """1-based position of the last entry with exactly this key, or 0 when absent."""
    keys = F.map_keys(doc)
    pos_from_end = F.array_position(F.reverse(keys), F.lit(key)).cast("int")
    return F.when(pos_from_end > 0, F.size(keys) - pos_from_end + 1).otherwise(F.lit(0))


def last_value(doc: Column, key: str) -> Column:
    """Text of the last entry with exactly this key (the value a JSON loader keeps)."""
    pos = key_position(doc, key)
    return F.when(pos > 0, F.try_element_at(F.map_values(doc), pos))


def double_value(text: Column) -> Column:
    """A finite double from a JSON number or JSON-number string, else null."""
    d = F.when(text.rlike(JSON_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def bigint_value(text: Column) -> Column:
    """A bigint from a whole JSON number (``4``, ``4.0``, ``"4"``) in 64-bit range, else null."""
    dec = F.when(text.rlike(JSON_NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    whole = (dec == F.floor(dec)) & (dec >= F.lit(_INT64_MIN)) & (dec <= F.lit(_INT64_MAX))
    return F.when(whole, dec.cast("bigint"))
