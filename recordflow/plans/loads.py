"""Batch loads: landing lines into a typed data table and an error table.

One load classifies its lines once, keeps the classified rows (memory, then
local disk) and writes the two outputs from them, so each line is parsed a
single time even though there are two writes.  Both writes are idempotent
per load id; the data and error tables still commit separately, as two
independent appends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.sources.lines import list_files, read_lines
from recordflow.sources.tables import LOAD_ID, Warehouse, new_load_id
from recordflow.specs import ERROR_KINDS, RecordSpec

DEFAULT_ERROR_TABLE = "test.error"

# Opt-in columns of the error table, beside the default ``error`` text.
ERROR_COLUMNS = ("error", "error_kind", "source", "raw")

# Columns of the table that accounts for every loaded file.
FILE_COLUMNS = ("path", "table_name", "lines", "data_rows", "error_rows")


@dataclass
class LoadResult:
    load_id: str
    table: str
    error_table: str
    outcomes: dict[str, int] = field(default_factory=dict)

    @property
    def data_rows(self) -> int:
        return self.outcomes.get("data", 0)

    @property
    def error_rows(self) -> int:
        return sum(n for k, n in self.outcomes.items() if k != "data")


def error_rows(classified: DataFrame, spec: RecordSpec, columns: tuple[str, ...] = ("error",),
               raw: str = "value") -> DataFrame:
    """The rejected records as error-table rows with the chosen columns, and with their load id if they carry one."""
    bad = classified.where(F.col("error_kind").isNotNull())
    exprs = {
        "error": F.col("error"),
        "error_kind": F.col("error_kind"),
        "source": F.lit(spec.kind),
        "raw": F.col(raw).cast("binary") if raw in classified.columns else F.lit(None).cast("binary"),
    }
    unknown = [c for c in columns if c not in exprs]
    if unknown or "error" not in columns:
        raise ValueError(f"error columns must include 'error' and come from {ERROR_COLUMNS}")
    return bad.select(*[exprs[c].alias(c) for c in columns], *[c for c in bad.columns if c == LOAD_ID])


def write_outcomes(classified: DataFrame, spec: RecordSpec, warehouse: Warehouse, table: str,
                   error_table: str, load_id: str, error_columns: tuple[str, ...] = ("error",),
                   data_extra: tuple[str, ...] = (), after_data_write=None,
                   account: Callable[[DataFrame], None] | None = None) -> dict[str, int]:
    """Write one classified frame to its data and error tables; returns outcome counts.

    ``data_extra`` names input columns kept in front of the spec's columns
    in the data table (such as a message id).  ``account`` is called with the
    classified rows after both writes, while they are still kept.
    """
    kept = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The outcome counts are observed while the data write runs, so they
        # cost no extra pass over the records.
        observation = Observation("outcomes")
        outcome = F.coalesce(F.col("error_kind"), F.lit("data"))
        observed = kept.observe(observation, *[F.count_if(outcome == k).alias(k) for k in ("data", *ERROR_KINDS)])
        data = observed.where(F.col("error_kind").isNull()).select(*data_extra, *spec.columns)
        warehouse.append(data, table, load_id)
        counts = {k: int(v) for k, v in observation.get.items() if v}
        if after_data_write is not None:
            after_data_write()
        warehouse.append(error_rows(kept, spec, error_columns), error_table, load_id)
        if account is not None:
            account(kept)
        return counts
    finally:
        kept.unpersist()


def load_lines(lines: DataFrame, spec: RecordSpec, warehouse: Warehouse, table: str,
               error_table: str | None = DEFAULT_ERROR_TABLE, *, error_columns: tuple[str, ...] = ("error",),
               load_id: str | None = None, value: str = "value") -> LoadResult:
    """Load landing lines of one record kind into ``table`` and ``error_table``.

    Each line (one trailing carriage return dropped) becomes a typed row of
    ``table`` or an error row of ``error_table``; data rows plus error rows
    equal input lines.  Loading the same lines again appends them again.
    """
    error_table = error_table or DEFAULT_ERROR_TABLE
    load_id = load_id or new_load_id()
    src = lines.select(value)
    classified = classify_lines(src, spec, value)
    outcomes = write_outcomes(classified, spec, warehouse, table, error_table, load_id, error_columns)
    return LoadResult(load_id, table, error_table, outcomes)


def load_messages(messages: DataFrame, spec: RecordSpec, warehouse: Warehouse, table: str,
                  error_table: str | None = DEFAULT_ERROR_TABLE, *, error_columns: tuple[str, ...] = ("error",),
                  load_id: str | None = None, value: str = "value") -> LoadResult:
    """Load a bounded set of binary messages (UTF-8 JSON payloads) into two tables."""
    error_table = error_table or DEFAULT_ERROR_TABLE
    load_id = load_id or new_load_id()
    classified = classify_messages(messages.select(value), spec, value)
    outcomes = write_outcomes(classified, spec, warehouse, table, error_table, load_id, error_columns)
    return LoadResult(load_id, table, error_table, outcomes)


def load_files(spark: SparkSession, input_path: str, spec: RecordSpec, warehouse: Warehouse, table: str,
               error_table: str | None = DEFAULT_ERROR_TABLE, file_table: str = "test.loaded_files") -> DataFrame:
    """Load the landing files that match the glob ``input_path``, plain or gzip-compressed.

    Appends one row per file, empty files included, to ``file_table`` (path,
    table_name, lines, data_rows, error_rows) and returns this load's rows of it.
    """
    load_id = new_load_id()

    def account(classified: DataFrame) -> None:
        is_data = F.col("error_kind").isNull()
        counts = classified.groupBy("path").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(is_data).alias("data_rows"), F.count_if(~is_data).alias("error_rows"))
        files = list_files(spark, input_path).join(counts, "path", "left").fillna(0)
        warehouse.append(files.withColumn("table_name", F.lit(table)).select(*FILE_COLUMNS), file_table, load_id)

    lines = read_lines(spark, input_path).select("path", "value")
    write_outcomes(classify_lines(lines, spec), spec, warehouse, table, error_table or DEFAULT_ERROR_TABLE, load_id,
                   account=account)
    return warehouse.read(file_table, with_load_id=True).where(F.col(LOAD_ID) == load_id).select(*FILE_COLUMNS)
