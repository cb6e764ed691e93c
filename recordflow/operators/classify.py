"""The record classifier: one pass from raw text to a typed row or an error.

Every input record gets exactly one outcome.  The rules apply in order and
the first match wins:

1. ``invalid_utf8``   the payload or line is not valid UTF-8
2. ``malformed_json`` the text is not exactly one JSON value
3. ``not_an_object``  valid JSON that is not an object
4. ``missing_key``    an expected source key is absent (null counts as present)
5. ``required_null``  a required column holds null
6. ``type_mismatch``  a value does not coerce to its column type
7. ``unknown_field``  a key inside ``hours`` is not an exact-case day name

Rules 4-7 report the first offending column in spec order.  Keys are
case-sensitive, the last repeated key wins and extra keys are ignored.

Everything is built from Spark expressions, so the classifier runs inside
the scan stage with no shuffle and no Python evaluation.  The parse results
sit behind a one-row ``inline`` generator: Catalyst cannot push a later
filter through it, which would otherwise copy the JSON parse into the filter
and parse every record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json import (
    JSON_OPTIONS,
    bigint_value,
    double_value,
    has_extra_numeral,
    last_value,
    object_wrapper,
    object_wrapper_ok,
    strip_one_cr,
    value_wrapper_ok,
)
from recordflow.functions.utf8 import decode_utf8
from recordflow.specs import BIGINT, DAY_FIELDS, DOUBLE, HOURS, RecordSpec

ERROR_TEXT = {
    "invalid_utf8": "invalid UTF-8",
    "malformed_json": "malformed JSON",
    "not_an_object": "not a JSON object",
}

_P = "_rf_"  # prefix of internal columns


def _barrier(df: DataFrame) -> DataFrame:
    """Materialise the current columns behind a generator that blocks filter pushdown."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def parse_text(df: DataFrame, text: Column, spec: RecordSpec | None = None) -> DataFrame:
    """Add the parsed document of ``text`` to ``df``.

    Adds ``_rf_text`` (the text), ``_rf_status`` (object, not_object,
    malformed, or null when the text itself is null) and ``_rf_doc`` (the
    top-level entries of an object, in document order with repeated keys,
    values as text).  For a spec with an ``hours`` record it also adds
    ``_rf_hours_<key>``, the object under the last such key as a map in
    document order (null when that value is not an object).

    Each step sits behind a barrier so that every JSON parse runs once per
    record: one parse for a valid object, a second one only for texts that
    are not objects.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    t, d = F.col(f"{_P}text"), F.col(f"{_P}digest")
    step1 = _barrier(df.select(*keep, text.alias(f"{_P}text")).withColumn(f"{_P}digest", F.md5(F.col(f"{_P}text"))))
    step2 = _barrier(step1.select(*keep, t, d, object_wrapper(t, d).alias(f"{_P}wrapped")))
    wrapped = F.col(f"{_P}wrapped")
    object_ok = object_wrapper_ok(wrapped, d)
    step3 = _barrier(step2.select(
        *keep, t,
        object_ok.alias(f"{_P}object_ok"),
        F.try_element_at(wrapped, F.lit(1)).alias(f"{_P}first"),
        F.when(~object_ok, value_wrapper_ok(t, d)).alias(f"{_P}value_ok"),
    ))
    ok, first, value_ok = F.col(f"{_P}object_ok"), F.col(f"{_P}first"), F.col(f"{_P}value_ok")
    parsed = (
        F.when(t.isNull(), F.lit(None))
        .when(ok & first.isNotNull(), F.lit("object"))
        .when(ok | value_ok, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
    step4 = _barrier(step3.select(*keep, t, parsed.alias(f"{_P}parsed"), first))
    p = F.col(f"{_P}parsed")
    status = F.when(p.isNotNull() & (p != "malformed") & has_extra_numeral(t), F.lit("malformed")).otherwise(p)
    cols = [*keep, t, status.alias(f"{_P}status")]
    step5 = _barrier(step4.select(*cols, first))
    st = F.col(f"{_P}status")
    out = [*keep, t, st, F.when(st == "object", F.col(f"{_P}first")).alias(f"{_P}doc")]
    if spec is not None and any(f.dtype == HOURS for f in spec.fields):
        hours_keys = [f.source_key for f in spec.fields if f.dtype == HOURS]
        schema = "struct<" + ",".join(f"`{k}`:map<string,string>" for k in hours_keys) + ">"
        nested = F.from_json(t, schema, JSON_OPTIONS)
        for k in hours_keys:
            out.append(F.when(st == "object", nested[k]).alias(f"{_P}hours_{k}"))
    return _barrier(step5.select(*out))


def _first_name(conditions: list[tuple[Column, str]]) -> Column:
    """Name attached to the first true condition, or null."""
    if not conditions:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in conditions])


def _hours_struct(hmap: Column) -> Column:
    return F.when(
        hmap.isNotNull(),
        F.struct(*[last_value(hmap, day).alias(day) for day in DAY_FIELDS]),
    )


def _stage_raw(parsed: DataFrame, spec: RecordSpec, keep: list[str]) -> DataFrame:
    """Look up the last value of every declared key and the first absent key."""
    doc = F.col(f"{_P}doc")
    expected = F.array(*[F.lit(k) for k in spec.expected_keys]).cast("array<string>")
    extra = [F.col(c) for c in parsed.columns if c.startswith(f"{_P}hours_")]
    return _barrier(
        parsed.select(
            *[F.col(f"`{c}`") for c in keep],
            F.col(f"{_P}status"),
            *[last_value(doc, f.source_key).alias(f"{_P}raw{i}") for i, f in enumerate(spec.fields)],
            F.try_element_at(F.array_except(expected, F.map_keys(doc)), F.lit(1)).alias(f"{_P}missing"),
            *extra,
        )
    )


def _stage_typed(raw: DataFrame, spec: RecordSpec, keep: list[str]) -> DataFrame:
    """Coerce every raw value to its column type and name the first offending columns."""
    typed: list[Column] = []
    required_null: list[tuple[Column, str]] = []
    mismatch: list[tuple[Column, str]] = []
    unknown: list[Column] = []
    for i, f in enumerate(spec.fields):
        rv = F.col(f"{_P}raw{i}")
        if f.dtype == DOUBLE:
            value = double_value(rv)
            bad = rv.isNotNull() & value.isNull()
        elif f.dtype == BIGINT:
            value = bigint_value(rv)
            bad = rv.isNotNull() & value.isNull()
        elif f.dtype == HOURS:
            hmap = F.col(f"{_P}hours_{f.source_key}")
            value = _hours_struct(hmap)
            bad = rv.isNotNull() & hmap.isNull()
            unknown_key = F.try_element_at(
                F.array_except(F.map_keys(hmap), F.array(*map(F.lit, DAY_FIELDS))), F.lit(1)
            )
            unknown.append(F.when(unknown_key.isNotNull(), F.concat(F.lit(f"{f.name}."), unknown_key)))
        else:
            value = rv
            bad = None
        typed.append(value.cast(f.spark_type).alias(f.name))
        if f.required:
            required_null.append((rv.isNull(), f.name))
        if bad is not None:
            mismatch.append((bad, f.name))
    return _barrier(
        raw.select(
            *[F.col(f"`{c}`") for c in keep],
            F.col(f"{_P}status"),
            *typed,
            F.col(f"{_P}missing"),
            _first_name(required_null).alias(f"{_P}required_null"),
            _first_name(mismatch).alias(f"{_P}mismatch"),
            (F.coalesce(*unknown) if unknown else F.lit(None).cast("string")).alias(f"{_P}unknown"),
        )
    )


def _classify_parsed(parsed: DataFrame, spec: RecordSpec, keep: list[str]) -> DataFrame:
    typed = _stage_typed(_stage_raw(parsed, spec, keep), spec, keep)
    status = F.col(f"{_P}status")
    missing, req_null = F.col(f"{_P}missing"), F.col(f"{_P}required_null")
    mismatch, unknown = F.col(f"{_P}mismatch"), F.col(f"{_P}unknown")
    kind = (
        F.when(status.isNull(), F.lit("invalid_utf8"))
        .when(status == "malformed", F.lit("malformed_json"))
        .when(status == "not_object", F.lit("not_an_object"))
        .when(missing.isNotNull(), F.lit("missing_key"))
        .when(req_null.isNotNull(), F.lit("required_null"))
        .when(mismatch.isNotNull(), F.lit("type_mismatch"))
        .when(unknown.isNotNull(), F.lit("unknown_field"))
    )
    message = (
        F.when(status.isNull(), F.lit(ERROR_TEXT["invalid_utf8"]))
        .when(status == "malformed", F.lit(ERROR_TEXT["malformed_json"]))
        .when(status == "not_object", F.lit(ERROR_TEXT["not_an_object"]))
        .when(missing.isNotNull(), F.concat(F.lit("'"), missing, F.lit("'")))
        .when(req_null.isNotNull(), F.concat(req_null, F.lit(" is required")))
        .when(mismatch.isNotNull(), F.concat(mismatch, F.lit(" has the wrong type")))
        .when(unknown.isNotNull(), F.concat(unknown, F.lit(" is unknown")))
    )
    is_data = (
        status.eqNullSafe("object") & missing.isNull() & req_null.isNull() & mismatch.isNull() & unknown.isNull()
    )
    # Data rows carry their typed values; rejected rows carry nulls there.
    return typed.select(
        *[F.col(f"`{c}`") for c in keep],
        *[F.when(is_data, F.col(f"`{n}`")).alias(n) for n in spec.columns],
        kind.alias("error_kind"),
        message.alias("error"),
    )


def classify_text(df: DataFrame, spec: RecordSpec, text: Column) -> DataFrame:
    """Classify a text column of JSON documents with ``spec``.

    Returns every column of ``df`` followed by the spec's typed columns,
    ``error_kind`` and ``error``.  A null text counts as undecodable
    (``invalid_utf8``).  Data rows have null ``error_kind``; rejected rows
    have null typed columns.
    """
    keep = list(df.columns)
    parsed = parse_text(df, text, spec)
    return _barrier(_classify_parsed(parsed, spec, keep))


def classify_lines(df: DataFrame, spec: RecordSpec, value: str = "value") -> DataFrame:
    """Classify text lines; one trailing carriage return is dropped first.

    Text files may hold lines that are not valid UTF-8; those are ``invalid_utf8``.
    """
    return classify_text(df, spec, strip_one_cr(decode_utf8(F.col(value))))


def classify_messages(df: DataFrame, spec: RecordSpec, value: str = "value") -> DataFrame:
    """Classify binary message payloads: strict UTF-8 decode, then the JSON rules.

    White space around the JSON, such as a trailing newline, is allowed.
    """
    return classify_text(df, spec, decode_utf8(F.col(value)))


__all__ = [
    "ERROR_TEXT",
    "classify_lines",
    "classify_messages",
    "classify_text",
    "parse_text",
]
