"""One page row per business, brought up to date day by day.

Each run takes the landing files of one day: listings and reviews go to keyed
tables, and what the day's reviews change in their businesses' totals is stored
as differences.  Only the pages of businesses that the run touched are made
anew.  Status records are taken in a run of their own.  The runs of several
days can be made together, which costs little more than one.

Runs are named so that their names sort in the order of their times, and each
reads only what earlier runs stored.  Running a day again therefore writes the
same rows in the same places, and changes no page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.plans.loads import DEFAULT_ERROR_TABLE, error_rows
from recordflow.sources.lines import LINE_SCHEMA, files_with_times, read_files
from recordflow.sources.tables import LOAD_ID, KeyedTable, Warehouse, read_loads, write_many_loads
from recordflow.specs import BUSINESS, COVID, REVIEW, RecordSpec

LINE_ORDER = ["file_ts", "path", "line_no"]
LISTED = ["name", "city", "state", "is_open", "stars"]
STATUS = ["delivery_or_takeout", "Temporary_Closed_Until"]
RATED = ["business_id", "stars"]

_TOTALS = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("reviews", T.LongType()),
                        T.StructField("rated", T.LongType()), T.StructField("stars", T.DoubleType())])


#: Runs in the order of their times; what a compaction joined is from before.
_IN_ORDER = f"if({LOAD_ID} = 'compacted', '', {LOAD_ID})"


def _day_run(file_ts: Column) -> Column:
    """The name of the run that takes a file, by the UTC day of its time."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(file_ts.cast("timestamp")) / 86400).cast("int"))
    return F.concat(F.lit("day-"), F.date_format(day, "yyyyMMdd"))


def _columns(spec: RecordSpec, *names: str) -> list[T.StructField]:
    return [T.StructField(n, spec.field(n).spark_type) for n in names]


class BusinessPages:
    """The page table ``table`` of a warehouse, with the tables that it is made from beside it."""

    def __init__(self, warehouse: Warehouse, table: str = "site.business_pages", error_table: str = DEFAULT_ERROR_TABLE):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.error_table = error_table
        path = warehouse.path(table)
        lines = [LINE_SCHEMA[c] for c in LINE_ORDER]
        records = [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("record_id", T.LongType())]
        keyed = lambda name, fields, key, order: KeyedTable(self.spark, f"{path}_{name}", T.StructType(fields), key, order)
        self.reviews = keyed("reviews", [*_columns(REVIEW, "review_id", *RATED), *lines], "review_id", LINE_ORDER)
        self.listings = keyed("listings", [*_columns(BUSINESS, "business_id", *LISTED), *lines], "business_id", LINE_ORDER)
        self.status = keyed("status", [*_columns(COVID, "business_id", *STATUS), *records], "business_id", ["timestamp", "record_id"])
        self.totals = f"{path}_totals"
        self.pages = KeyedTable(self.spark, path, T.StructType([
            *_columns(BUSINESS, "business_id", "name", "city", "state", "is_open"), T.StructField("listed_stars", T.DoubleType()),
            T.StructField("reviews", T.LongType()), T.StructField("avg_stars", T.DoubleType()), *_columns(COVID, *STATUS),
            T.StructField("run", T.StringType())]), "business_id", ["run"])

    def run_day(self, day: dt.date, reviews_glob: str, listings_glob: str) -> None:
        """Take the files of one day, by their modification times, and refresh the pages they touch."""
        self.run_days([day], reviews_glob, listings_glob)

    def run_days(self, days: Iterable[dt.date], reviews_glob: str, listings_glob: str) -> None:
        """Catch up on several days at once; every table then holds the same rows as after one run for each day in order."""
        days = set(days)
        runs = [f"day-{day:%Y%m%d}" for day in days]
        for spec, glob, table in ((REVIEW, reviews_glob, self.reviews), (BUSINESS, listings_glob, self.listings)):
            files = [path for path, at in files_with_times(self.spark, glob) if at.date() in days]
            if files:
                lines = read_files(self.spark, files, numbered=True).withColumn(LOAD_ID, _day_run(F.col("file_ts")))
                found = classify_lines(lines, spec).select("error_kind", "error", LOAD_ID, *table.schema.names).persist(
                    StorageLevel.MEMORY_AND_DISK)
                errors = error_rows(found, spec).withColumn(LOAD_ID, F.concat(LOAD_ID, F.lit(f"-{spec.kind}")))
                self.warehouse.append(errors.hint("rebalance", LOAD_ID), self.error_table)
                table.merge(found.where("error_kind is null"))
                found.unpersist()
        self._add_totals(runs)
        totals = read_loads(self.spark, self.totals, _TOTALS)
        self._refresh(totals.select("business_id", LOAD_ID).unionByName(
            self.listings.loads().select("business_id", LOAD_ID)).where(F.col(LOAD_ID).isin(runs)))

    def run_status(self, records: DataFrame, run: str) -> None:
        """Take status records (record_id, timestamp, value) and refresh their businesses' pages."""
        run = f"status-{run}"
        found = classify_messages(records.select("record_id", "timestamp", "value"), COVID).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.warehouse.append(error_rows(found, COVID), self.error_table, run)
            self.status.merge(found.where("error_kind is null and business_id is not null"), run)
        finally:
            found.unpersist()
        self._refresh(self.status.loads().where(F.col(LOAD_ID) == run).select("business_id", LOAD_ID))

    def _add_totals(self, runs: list[str]) -> None:
        """Store what each run's reviews add to their businesses, and take from those that earlier versions named."""
        of_runs = F.col(LOAD_ID).isin(runs)
        versions = self.reviews.loads()
        versions = versions.join(versions.where(of_runs).select("review_id").distinct(), "review_id", "left_semi")
        before = F.max(F.struct(*LINE_ORDER, *RATED)).over(
            Window.partitionBy("review_id").orderBy(F.expr(_IN_ORDER)).rowsBetween(Window.unboundedPreceding, -1))
        signed = lambda sign, row: F.struct(*[row[c].alias(c) for c in RATED], F.lit(sign).alias("sign"))
        new, old = signed(1, F.struct(*RATED)), signed(-1, F.col("before"))
        changes = versions.withColumn("before", before).where(of_runs).select(
            LOAD_ID, F.inline(F.when(F.col("before").isNull(), F.array(new)).otherwise(F.array(new, old))))
        write_many_loads(changes.groupBy("business_id", LOAD_ID).agg(
            F.sum("sign").alias("reviews"), F.sum(F.when(F.col("stars").isNotNull(), F.col("sign")).otherwise(0)).alias("rated"),
            F.coalesce(F.sum(F.col("sign") * F.col("stars")), F.lit(0.0)).alias("stars")), self.totals)

    def _refresh(self, touched: DataFrame) -> None:
        """Make a page for each of the ``touched`` (business and run), from what that run and those before it stored.

        A business has at most one row per run, so its rows are few, however many reviews it has.
        """
        touched = touched.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            businesses = touched.select("business_id").distinct()
            listed = self.listings.loads().select("business_id", LOAD_ID, F.struct(*LINE_ORDER, *LISTED).alias("listed"))
            stored = listed.unionByName(read_loads(self.spark, self.totals, _TOTALS), allowMissingColumns=True).join(
                businesses, "business_id", "left_semi")
            by_run = stored.unionByName(touched.withColumn("touched", F.lit(True)), allowMissingColumns=True).groupBy(
                "business_id", LOAD_ID).agg(F.max("listed").alias("listed"), F.max("touched").alias("touched"),
                                            *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars")])
            so_far = Window.partitionBy("business_id").orderBy(F.expr(_IN_ORDER)).rowsBetween(Window.unboundedPreceding, 0)
            total = lambda name: F.sum(name).over(so_far)
            pages = by_run.select(
                "business_id", LOAD_ID, "touched", F.max("listed").over(so_far).alias("listed"),
                F.coalesce(total("reviews"), F.lit(0)).alias("reviews"),
                (total("stars") / F.nullif(total("rated"), F.lit(0))).alias("avg_stars")).where("touched and listed is not null")
            shown = [F.col("listed")[c].alias("listed_stars" if c == "stars" else c) for c in LISTED]
            self.pages.merge(pages.select("business_id", LOAD_ID, F.col(LOAD_ID).alias("run"), *shown, "reviews", "avg_stars").join(
                self.status.read(businesses), "business_id", "left"))
        finally:
            touched.unpersist()

    def read(self) -> DataFrame:
        return self.pages.read().drop("run")
