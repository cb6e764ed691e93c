"""A plain-Python model of the record rules, used to check the Spark classifier.

It applies the same ordered rules with the standard library's JSON parser,
one record at a time, so it is only suitable for small test inputs.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal, InvalidOperation

from recordflow.specs import BIGINT, DAY_FIELDS, DOUBLE, HOURS, RecordSpec

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INT64 = (-(2**63), 2**63 - 1)


def parse(text):
    """(status, pairs) where pairs keeps every top-level entry of an object in order."""
    if text is None:
        return None, None
    try:
        value = json.loads(text, object_pairs_hook=lambda pairs: ("__obj__", pairs))
    except ValueError:
        return "malformed", None
    if isinstance(value, tuple) and value and value[0] == "__obj__":
        return "object", value[1]
    return "not_object", None


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "__obj__":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        try:
            f = float(v)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None
    if isinstance(v, str) and NUMBER.fullmatch(v):
        f = float(v)
        return f if math.isfinite(f) else None
    return None


def _bigint(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v) or not v.is_integer():
            return None
        n = int(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
        if d != d.to_integral_value():
            return None
        n = int(d)
    else:
        return None
    return n if INT64[0] <= n <= INT64[1] else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def classify(text, spec: RecordSpec):
    """(error_kind, error, row) for one record text; row is a dict of typed values for data."""
    if text is None:
        return "invalid_utf8", "invalid UTF-8", None
    status, pairs = parse(text)
    if status == "malformed":
        return "malformed_json", "malformed JSON", None
    if status == "not_object":
        return "not_an_object", "not a JSON object", None
    doc = dict(pairs)
    for key in spec.source_keys:
        if key not in doc:
            return "missing_key", "'" + key + "'", None
    for f in spec.fields:
        if f.required and doc[f.source_key] is None:
            return "required_null", f"{f.name} is required", None
    row = {}
    for f in spec.fields:
        v = doc[f.source_key]
        if f.dtype == DOUBLE:
            row[f.name] = _double(v)
            bad = v is not None and row[f.name] is None
        elif f.dtype == BIGINT:
            row[f.name] = _bigint(v)
            bad = v is not None and row[f.name] is None
        elif f.dtype == HOURS:
            is_obj = isinstance(v, tuple) and v and v[0] == "__obj__"
            bad = v is not None and not is_obj
            row[f.name] = None if not is_obj else {d: _text(dict(v[1]).get(d)) for d in DAY_FIELDS}
        else:
            row[f.name] = _text(v)
            bad = False
        if bad:
            return "type_mismatch", f"{f.name} has the wrong type", None
    for f in spec.fields:
        v = doc[f.source_key]
        if f.dtype == HOURS and v is not None:
            for k, _ in v[1]:
                if k not in DAY_FIELDS:
                    return "unknown_field", f"{f.name}.{k} is unknown", None
    return None, None, row


def strip_cr(value: str) -> str:
    return value[:-1] if value.endswith("\r") else value


def decode(payload: bytes):
    try:
        return payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
