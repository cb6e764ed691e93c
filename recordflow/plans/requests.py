"""Running batch load requests.

A request names a glob of landing files, a destination table, an optional
error table and an optional record kind.  Requests without a clear kind are
refused before any input is read.  The globs are matched against the
distinct landing paths (a small set: one row per file), by an equi-join on
each glob's literal leading folders and a pattern test, never by pairing
every line with every request.  All matched lines of a kind are classified
in one pass and written with one append per destination table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.classify import classify_lines
from recordflow.plans.loads import DEFAULT_ERROR_TABLE
from recordflow.plans.quality import inferred_kind
from recordflow.sources.lines import glob_escape, matching_files, read_files
from recordflow.sources.tables import LOAD_ID, Warehouse, new_load_id
from recordflow.specs import RecordSpec, spec_for


def _glob_regex(col: Column) -> Column:
    """Anchored regex for a file glob: ``*`` is any run of characters except ``/``, ``?`` one of them."""
    escaped = F.regexp_replace(col, r"([.\\+^$()|{}\[\]])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(escaped, r"\*", "[^/]*"), r"\?", "[^/]"), F.lit("$"))


def _literal_prefix(col: Column) -> Column:
    """The leading folders of a glob before its first wildcard (with a trailing slash)."""
    head = F.regexp_extract(col, r"^([^*?\[]*)", 1)
    return F.regexp_extract(head, r"^(.*/)", 1)


def resolve_requests(requests: DataFrame, default_error_table: str = DEFAULT_ERROR_TABLE) -> DataFrame:
    """Add the resolved kind, a refusal status (or null) and the effective error table."""
    explicit = F.col("kind")
    kind = F.when(explicit.isin("review", "business"), explicit).when(explicit.isNull(), inferred_kind(F.col("table_name")))
    refusal = F.when(explicit.isNotNull() & ~explicit.isin("review", "business"), F.lit("bad_kind")).when(
        kind.isNull(), F.lit("ambiguous_kind")
    )
    err = F.when(F.col("error_table").isNull() | (F.col("error_table") == ""), F.lit(default_error_table)).otherwise(
        F.col("error_table")
    )
    return requests.select(
        "request_id", "input_path", "table_name", kind.alias("kind"), refusal.alias("refusal"), err.alias("error_table")
    )


def match_paths(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """(request_id, path) for every distinct landing path matching a request's glob."""
    paths = lines.select("path").distinct()
    ancestors = paths.select(
        "path",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(F.split("path", "/"))),
                lambda i: F.when(i == 1, "").otherwise(  # the folders above the path, none first
                    F.concat(F.array_join(F.slice(F.split("path", "/"), 1, i - 1), "/"), F.lit("/"))),
            )
        ).alias("_prefix"),
    )
    pats = requests.select("request_id", _literal_prefix(F.col("input_path")).alias("_prefix"),
                           _glob_regex(F.col("input_path")).alias("_re"))
    joined = ancestors.join(pats, "_prefix")
    return joined.where(F.regexp_like(F.col("path"), F.col("_re"))).select("request_id", "path").distinct()


def _load_matched(lines: DataFrame, spec: RecordSpec, warehouse: Warehouse, run_id: str) -> dict[int, tuple[int, int]]:
    """Load lines (request_id, table_name, error_table, value) into their requests' tables.

    Returns the data and error rows of each request that had lines.
    """
    classified = classify_lines(lines, spec).withColumn(
        LOAD_ID, F.concat(F.lit(run_id + "-"), F.col("request_id").cast("string"))).persist(StorageLevel.MEMORY_AND_DISK)
    is_data = F.col("error_kind").isNull()
    try:
        # One small row per request; the request table is a bounded control table.
        counts = classified.groupBy("request_id", "table_name", "error_table").agg(
            F.count_if(is_data).alias("data_rows"), F.count_if(~is_data).alias("error_rows")).collect()
        for table in sorted({r.table_name for r in counts}):
            data = classified.where(is_data & (F.col("table_name") == table))
            warehouse.append(data.select(*spec.columns, LOAD_ID), table)
        for table in sorted({r.error_table for r in counts if r.error_rows}):
            bad = classified.where(~is_data & (F.col("error_table") == table))
            warehouse.append(bad.select("error", LOAD_ID), table)
        return {r.request_id: (r.data_rows, r.error_rows) for r in counts}
    finally:
        classified.unpersist()


def run_load_requests(requests: DataFrame, landing: dict[str, DataFrame], warehouse: Warehouse,
                      default_error_table: str = DEFAULT_ERROR_TABLE, run_id: str | None = None) -> DataFrame:
    """Run every load request and report one row per request.

    ``landing`` maps a record kind to its landing lines (path, value, ...).
    Status is ``loaded``, ``no_input`` (no file matches), ``bad_kind`` (an
    explicit kind other than review or business) or ``ambiguous_kind``
    (no kind and a table name with neither or both words).  Each loaded
    request appends its data rows to its table and its error rows to its
    error table under its own load id; a request repeated under a new id
    loads again.
    """
    run_id = run_id or new_load_id()
    resolved = resolve_requests(requests, default_error_table)
    counts: dict[int, tuple[int, int]] = {}
    for kind, lines in landing.items():
        todo = resolved.where(F.col("refusal").isNull() & (F.col("kind") == kind))
        matched = match_paths(todo, lines).join(todo.select("request_id", "table_name", "error_table"), "request_id")
        counts |= _load_matched(lines.select("path", "value").join(matched, "path"), spec_for(kind), warehouse, run_id)
    loaded = requests.sparkSession.createDataFrame(
        [(k, *v) for k, v in counts.items()], "request_id bigint, data_rows bigint, error_rows bigint")
    found = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    status = F.coalesce("refusal", F.when(F.col("data_rows").isNull(), "no_input").otherwise("loaded"))
    return resolved.join(loaded, "request_id", "left").select(
        "request_id", "kind", status.alias("status"), found("data_rows"), found("error_rows"), "error_table")


def run_requests_on_files(requests: DataFrame, root: str, warehouse: Warehouse,
                          default_error_table: str = DEFAULT_ERROR_TABLE, run_id: str | None = None) -> DataFrame:
    """Run every load request on the landing files under the folder ``root``.

    A request's ``input_path`` is a pattern for whole paths below ``root``, in
    which ``*`` stands for any run of characters except ``/``, also for a dot
    or underscore at the front of a name; everything else is meant literally.
    Files may be plain or gzip-compressed, and each is read once however many
    requests name it.  Their lines are taken as records of the request's kind.
    Status and tables are as in :func:`run_load_requests`; ``files`` counts
    the matching files, empty ones included.
    """
    spark, run_id = requests.sparkSession, run_id or new_load_id()
    resolved = resolve_requests(requests, default_error_table)
    # The requests are a control table, and what they match is a list of file names.
    todo = resolved.where("refusal is null").collect()
    files = {p: matching_files(spark, "*".join(map(glob_escape, f"{root}/{p}".split("*")))) for p in {r.input_path for r in todo}}
    counts: dict[int, tuple[int, int]] = {}
    for kind in sorted({r.kind for r in todo if files[r.input_path]}):
        wanted = [(path, r.request_id, r.table_name, r.error_table) for r in todo if r.kind == kind for path in files[r.input_path]]
        matched = spark.createDataFrame(wanted, "path string, request_id bigint, table_name string, error_table string")
        lines = read_files(spark, sorted({w[0] for w in wanted}))
        counts |= _load_matched(lines.select("path", "value").join(matched, "path"), spec_for(kind), warehouse, run_id)
    report = [(r.request_id, len(files[r.input_path]), *counts.get(r.request_id, (0, 0))) for r in todo]
    loaded = spark.createDataFrame(report, "request_id bigint, files bigint, data_rows bigint, error_rows bigint")
    found = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    status = F.coalesce("refusal", F.when(F.col("files") > 0, "loaded").otherwise("no_input"))
    return resolved.join(loaded, "request_id", "left").select(
        "request_id", F.when(F.col("refusal").isNull(), F.col("kind")).alias("kind"), status.alias("status"),
        found("files"), found("data_rows"), found("error_rows"))
