"""Data-quality reports over landing lines and loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.json import strip_one_cr
from recordflow.operators.classify import classify_lines, parse_text
from recordflow.specs import ERROR_KINDS, REVIEW, RecordSpec

#: What ``resolve_record_kind`` returns, as DuckDB SQL over the landing tables.
RECORD_KINDS_SQL = """
SELECT request_id,
       CASE WHEN contains(table_name, 'review') AND NOT contains(table_name, 'business') THEN 'review'
            WHEN contains(table_name, 'business') AND NOT contains(table_name, 'review') THEN 'business'
       END AS inferred_kind,
       CASE WHEN kind IN ('review', 'business') THEN kind
            WHEN kind IS NULL THEN
                CASE WHEN contains(table_name, 'review') AND NOT contains(table_name, 'business') THEN 'review'
                     WHEN contains(table_name, 'business') AND NOT contains(table_name, 'review') THEN 'business'
                END
       END AS kind,
       contains(table_name, 'review') = contains(table_name, 'business') AS legacy_mismatch
FROM load_requests
"""


def _parsed(lines: DataFrame) -> DataFrame:
    return parse_text(lines, strip_one_cr(F.col("value")))


def validate_json_lines(lines: DataFrame, source: str) -> DataFrame:
    """JSON syntax status of each line: object, not_object or malformed."""
    return _parsed(lines.select("line_id", "value")).select(
        F.lit(source).alias("source"), "line_id", F.col("_rf_status").alias("status")
    )


def find_missing_keys(lines: DataFrame, spec: RecordSpec = REVIEW) -> DataFrame:
    """For object lines: the first absent declared key and how many are absent."""
    parsed = _parsed(lines.select("line_id", "value")).where(F.col("_rf_status") == "object")
    expected = F.array(*[F.lit(k) for k in spec.source_keys])
    absent = F.array_except(expected, F.map_keys(F.col("_rf_doc")))
    return parsed.select(
        "line_id",
        F.try_element_at(absent, F.lit(1)).alias("missing_key"),
        F.size(absent).cast("bigint").alias("missing_count"),
    )


def check_review_types(lines: DataFrame, spec: RecordSpec = REVIEW) -> DataFrame:
    """For objects holding every declared key: the first required-null or mistyped column."""
    c = classify_lines(lines.select("line_id", "value"), spec)
    complete = c.where(
        F.col("error_kind").isNull() | F.col("error_kind").isin("required_null", "type_mismatch", "unknown_field")
    )
    problem = F.when(F.col("error_kind").isin("required_null", "type_mismatch"), F.col("error_kind"))
    return complete.select(
        "line_id", problem.alias("problem"), F.when(problem.isNotNull(), F.substring_index("error", " ", 1)).alias("bad_column")
    )


def unexpected_keys_report(sources: dict[str, tuple[DataFrame, RecordSpec]]) -> DataFrame:
    """Top-level keys of object lines that the source's spec does not declare, with line counts."""
    parts = []
    for name, (lines, spec) in sources.items():
        parsed = _parsed(lines.select("value")).where(F.col("_rf_status") == "object")
        declared = F.array(*[F.lit(k) for k in spec.source_keys])
        keys = F.array_except(F.map_keys(F.col("_rf_doc")), declared)
        parts.append(parsed.select(F.lit(name).alias("source"), F.explode(keys).alias("key_name")))
    return reduce(DataFrame.unionByName, parts).groupBy("source", "key_name").agg(F.count(F.lit(1)).alias("lines"))


def column_null_rates(data: dict[str, tuple[DataFrame, RecordSpec]]) -> DataFrame:
    """Rows and null counts of every loaded column, per source."""
    parts = []
    for name, (rows, spec) in data.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(spec.columns)
        ]
        agg = rows.agg(*aggs)
        stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(spec.columns))
        parts.append(
            agg.select(
                F.lit(name).alias("source"),
                F.col("_rows").alias("rows"),
                F.expr(f"stack({len(spec.columns)}, {stacked}) as (column_name, nulls)"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "source", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls"), F.col("rows")).alias("null_share"),
    )


def error_rate_by_file(classified: dict[str, DataFrame]) -> DataFrame:
    """Per landing file: lines, data rows, error rows and the most common error kind (ties by name); one pass over the lines."""
    lines = reduce(DataFrame.unionByName, [
        c.select(F.lit(s).alias("source"), "path", "file_ts", "error_kind") for s, c in classified.items()])
    counts = lines.groupBy("source", "path").agg(
        F.max("file_ts").alias("file_ts"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("error_kind").isNull()).alias("data_rows"),
        *[F.count_if(F.col("error_kind") == k).alias(k) for k in ERROR_KINDS])
    errors = F.col("lines") - F.col("data_rows")
    first = F.array_min(F.array(*[F.struct((-F.col(k)).alias("n"), F.lit(k).alias("kind")) for k in ERROR_KINDS]))
    return counts.select("source", "path", "file_ts", "lines", "data_rows", errors.alias("error_rows"),
                         F.when(errors > 0, first["kind"]).alias("top_error"))


def quarantine_rows(classified: DataFrame, source: str) -> DataFrame:
    """Rejected lines with their raw text, location and reason."""
    return classified.where(F.col("error_kind").isNotNull()).select(
        F.lit(source).alias("source"), "path", "line_no", F.col("value").alias("raw"), "error_kind", "error"
    )


def outcome_summary(classified: dict[str, DataFrame]) -> DataFrame:
    """Records per source and outcome (data or an error kind)."""
    return reduce(
        DataFrame.unionByName,
        [
            c.select(F.lit(s).alias("source"), F.coalesce(F.col("error_kind"), F.lit("data")).alias("outcome"))
            for s, c in classified.items()
        ],
    ).groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def inferred_kind(table_name: Column) -> Column:
    """review or business when the name holds exactly one of the two words (case-sensitive), else null."""
    r = F.coalesce(table_name.contains("review"), F.lit(False))
    b = F.coalesce(table_name.contains("business"), F.lit(False))
    return F.when(r & ~b, F.lit("review")).when(b & ~r, F.lit("business"))


def resolve_record_kind(requests: DataFrame) -> DataFrame:
    """The record kind that drives projection and sink for each load request.

    ``legacy_mismatch`` flags names holding both words or neither, where a
    rule that tested the words separately for the rows and for the schema
    would have taken rows of one kind and the schema of the other.
    """
    inferred = inferred_kind(F.col("table_name"))
    kind = F.when(F.col("kind").isin("review", "business"), F.col("kind")).when(F.col("kind").isNull(), inferred)
    r = F.coalesce(F.col("table_name").contains("review"), F.lit(False))
    b = F.coalesce(F.col("table_name").contains("business"), F.lit(False))
    return requests.select(
        "request_id", inferred.alias("inferred_kind"), kind.alias("kind"), (r == b).alias("legacy_mismatch")
    )


def landing_gaps(lines: DataFrame, kind: str, folder: str, unit: str) -> DataFrame:
    """Periods in which nothing or less than half the usual number of lines landed.

    A line's period is the day or month (``unit``) of the date in its path's
    ``<folder>=yyyy-MM-dd`` folder; lines without a real date there are left
    out.  All periods from the first to the last with lines are looked at.
    The usual number is the median of the periods that have lines.
    """
    date = F.regexp_extract("path", rf"(?:^|/){folder}=(\d{{4}}-\d{{2}}-\d{{2}})/", 1)
    day = F.when(date != "", date).try_cast("date")
    counts = lines.select(F.trunc(day, "month").alias("period") if unit == "month" else day.alias("period")).where(
        "period is not null").groupBy("period").agg(F.count(F.lit(1)).alias("lines"))
    span = counts.agg(F.min("period").alias("a"), F.max("period").alias("b"), F.median("lines").alias("usual_lines"))
    periods = span.where("a is not null").select(
        "usual_lines", F.explode(F.sequence("a", "b", F.expr(f"interval 1 {unit}"))).alias("period"))
    found = F.coalesce("lines", F.lit(0)).cast("bigint")
    return periods.join(counts, "period", "left").where(found < F.col("usual_lines") / 2).select(
        F.lit(kind).alias("kind"), "period", found.alias("lines"), "usual_lines")
