"""Incremental loads of landing files into the deduplicated review table.

A run loads only the lines of files newer than the stored high-water mark
of file times, merges their review rows into the keyed review table (a row
replaces the stored one when its (file_ts, path, line_no) is greater) and
appends their rejected lines to the error table.  It then stores the new
mark.  Re-running after the last increment finds no newer files and changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.classify import classify_lines
from recordflow.plans.loads import DEFAULT_ERROR_TABLE, error_rows
from recordflow.sources.lines import LINE_SCHEMA
from recordflow.sources.tables import KeyedTable, Warehouse
from recordflow.specs import REVIEW

_MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType())])
ORDER = ["file_ts", "path", "line_no"]


class IncrementalReviewLoad:
    """The deduplicated review table of a warehouse and its high-water mark."""

    def __init__(self, warehouse: Warehouse, table: str = "test.review_current",
                 error_table: str = DEFAULT_ERROR_TABLE, mark_table: str = "ops.review_marks"):
        self.warehouse = warehouse
        self.error_table = error_table
        self.mark_table = mark_table
        self.reviews = KeyedTable(
            warehouse.spark, warehouse.path(table),
            T.StructType([*REVIEW.schema.fields, *[LINE_SCHEMA[c] for c in ORDER]]), "review_id", ORDER)

    def mark(self) -> dt.datetime | None:
        if not self.warehouse.exists(self.mark_table):
            return None
        return self.warehouse.read(self.mark_table, _MARK_SCHEMA).agg(F.max("mark")).first()[0]

    def run(self, lines: DataFrame, until: dt.datetime | None = None) -> int:
        """Load lines newer than the stored mark (and at most ``until``); returns the lines loaded."""
        previous = self.mark()
        todo = lines
        if previous is not None:
            todo = todo.where(F.col("file_ts") > F.lit(str(previous)).cast("timestamp_ntz"))
        if until is not None:
            todo = todo.where(F.col("file_ts") <= F.lit(str(until)).cast("timestamp_ntz"))
        new_mark = todo.agg(F.max("file_ts")).first()[0]
        if new_mark is None:
            return 0
        # A run repeated after a failure has the same marks, so it replaces what it wrote.
        load_id = "-".join(f"{t:%Y%m%dT%H%M%S%f}" if t else "start" for t in (previous, new_mark))
        classified = classify_lines(todo.select(*ORDER, "value"), REVIEW).persist()
        try:
            self.warehouse.append(error_rows(classified, REVIEW), self.error_table, load_id)
            self.reviews.merge(classified.where(F.col("error_kind").isNull()), load_id)
            loaded = classified.count()
        finally:
            classified.unpersist()
        spark = self.warehouse.spark
        self.warehouse.append(spark.createDataFrame([(new_mark,)], _MARK_SCHEMA), self.mark_table, load_id)
        return loaded

    def read(self) -> DataFrame:
        return self.reviews.read().select(*REVIEW.columns)
