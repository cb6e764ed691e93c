"""A quarantine for rejected lines, and their replay once the record specs are relaxed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.classify import classify_lines
from recordflow.session import work_dir
from recordflow.sources.tables import LOAD_ID, VersionedTable, Warehouse, new_load_id, read_loads, write_loads
from recordflow.specs import RecordSpec

SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("error", T.StringType()),
])


class Quarantine(VersionedTable):
    """Rejected lines with their raw text, where they came from and why."""

    def add(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Add rejected lines; the same load id replaces what it added before."""
        write_loads(rows.select(*SCHEMA.names).withColumn(LOAD_ID, F.lit(load_id or new_load_id())),
                    self._folder(self._version()))

    def read(self) -> DataFrame:
        return read_loads(self.spark, self._folder(self._version()), SCHEMA).drop(LOAD_ID)

    def replay(self, targets: dict[str, tuple[RecordSpec, str]], warehouse: Warehouse) -> DataFrame:
        """Classify the lines of each source again, with its new spec, and load those that now pass.

        ``targets`` names the spec and the table of every source to replay.
        Recovered rows are appended to the table and leave the quarantine;
        the others stay with their new reason.  Their load ids derive from
        the quarantined load, so a replay that failed half-way can be run
        again without repeating rows.  Returns one row per replayed line.
        """
        version = self._version()
        held = read_loads(self.spark, self._folder(version), SCHEMA)
        origin = ["source", "path", "line_no", "raw", LOAD_ID]
        still_bad = [held.where(~F.coalesce(F.col("source").isin(*targets), F.lit(False)))]
        verdicts = []
        for source, (spec, table) in targets.items():
            lines = held.where(F.col("source") == source).select(F.struct(*origin).alias("_line"), "raw")
            folder = work_dir(self.spark, f"replay-{source}")
            found = classify_lines(lines, spec, "raw").drop("raw")
            found.write.parquet(folder)
            found = self.spark.read.schema(found.schema).parquet(folder)
            replayed = F.concat(F.col(f"_line.{LOAD_ID}"), F.lit(f"-replay-{version}")).alias(LOAD_ID)
            warehouse.append(found.where("error_kind is null").select(*spec.columns, replayed), table)
            still_bad.append(found.where("error_kind is not null").select("_line.*", "error_kind", "error"))
            verdicts.append(found.select(
                "_line.source", "_line.path", "_line.line_no", F.col("error_kind").isNull().alias("recovered"),
                "error_kind", "error"))
        self.replace(reduce(DataFrame.unionByName, still_bad).select(*SCHEMA.names, LOAD_ID))
        return reduce(DataFrame.unionByName, verdicts)
