"""Append-only tables with idempotent writes.

A ``Warehouse`` maps table names such as ``test.review`` or
``project:test.review`` to Parquet folders under one root.  Every write
belongs to a load id and lands in its own ``_load_id`` partition through a
dynamic partition overwrite: a retried or replayed write replaces exactly
its own partition, so it never duplicates rows, while every other load's
rows stay in place.  A new load id per run keeps reloading an append.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.latest import latest_by_key
from recordflow.session import hadoop_fs, path_exists

LOAD_ID = "_load_id"


class SchemaMismatch(ValueError):
    """Raised when rows do not fit the schema of an existing table."""


def new_load_id() -> str:
    return uuid.uuid4().hex


def write_loads(rows: DataFrame, path: str) -> None:
    """Write each load's rows to its own partition of the table, in place of what the load wrote before."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID).parquet(path)


def write_many_loads(rows: DataFrame, path: str) -> None:
    """``write_loads`` for rows of many loads: each load's rows meet in one task, or in several if they are many."""
    write_loads(rows.hint("rebalance", LOAD_ID), path)


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table with their load id; none if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


class VersionedTable:
    """A table folder whose content can be replaced as a whole.

    A replacement is written to a new version folder, which later writes and
    reads use once it is complete.  Earlier versions stay for readers that
    still use them.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> list[int]:
        """All versions begun, in rising order."""
        fs, folder = hadoop_fs(self.spark, self.path)
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return sorted(int(f.getPath().getName().removeprefix("version-")) for f in found)

    def _version(self) -> int:
        """The newest complete version; 0 is the one that writes begin with."""
        return next((v for v in reversed(self._versions()) if path_exists(self.spark, self._marker(v))), 0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_complete"

    def current(self) -> str | None:
        """The folder of the newest complete version, or null while there is none."""
        version = self._version()
        return self._folder(version) if version else None

    def merged_loads(self) -> DataFrame | None:
        """The ids of the loads whose rows the current version replaced, if it keeps them."""
        loads = f"{self._folder(self._version())}/_loads"
        return self.spark.read.parquet(loads) if path_exists(self.spark, loads) else None

    def replace(self, rows: DataFrame, loads: DataFrame | None = None) -> None:
        """Make ``rows``, which carry their load id, the table's whole content; ``loads`` are the loads they are from."""
        version = max(self._versions(), default=0) + 1
        write_loads(rows, self._folder(version))
        if loads is not None:
            loads.write.parquet(f"{self._folder(version)}/_loads")
        fs, marker = hadoop_fs(self.spark, self._marker(version))
        fs.create(marker).close()


class Warehouse:
    """Parquet tables under one root folder, addressed by ``[project:]dataset.table``.

    ``compact`` merges a table's files.  Loads whose rows it merged are
    remembered, so that a load replayed afterwards adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}

    def path(self, name: str) -> str:
        clean = name.strip()
        project, _, rest = clean.rpartition(":")
        parts = [p for p in ([project] if project else []) + rest.split(".") if p]
        if not parts:
            raise ValueError(f"bad table name {name!r}")
        return self.root + "/" + "/".join(parts)

    def _compacted(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path(name)}.compacted")

    def folder(self, name: str) -> str:
        """Where the table's rows are now: in its own folder, or in what the last compaction wrote."""
        return self._compacted(name).current() or self.path(name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.folder(name))

    def _existing_schema(self, name: str) -> T.StructType | None:
        """The table's schema, or null while it has no rows; one load's files tell it, however many there are."""
        if name not in self._schemas and self.exists(name):
            fs, folder = hadoop_fs(self.spark, self.folder(name))
            entries = fs.listStatusIterator(folder)
            while entries.hasNext() and name not in self._schemas:
                load = entries.next().getPath()
                if load.getName().startswith(f"{LOAD_ID}="):
                    self._schemas[name] = self.spark.read.parquet(load.toString()).schema
        return self._schemas.get(name)

    def append(self, df: DataFrame, name: str, load_id: str | None = None) -> str | None:
        """Append ``df`` to table ``name`` (created if missing) under ``load_id``.

        Re-running with the same load id replaces that load's rows instead of
        adding them again.  Rows may instead carry their own ``_load_id``
        column, for one write that serves several loads.  Returns the load id.
        """
        carries_id = LOAD_ID in df.columns
        load_id = load_id or (None if carries_id else new_load_id())
        existing = self._existing_schema(name)
        if existing is not None:
            want = [(f.name, f.dataType) for f in existing.fields if f.name != LOAD_ID]
            got = [(f.name, f.dataType) for f in df.schema.fields if f.name != LOAD_ID]
            if want != got:
                raise SchemaMismatch(f"table {name!r} has columns {want}, rows have {got}")
        merged = self._compacted(name).merged_loads()
        if merged is not None and load_id is None:
            df = df.join(merged, LOAD_ID, "left_anti").select(*df.columns)
        elif merged is not None and not merged.where(F.col(LOAD_ID) == load_id).isEmpty():
            df.write.format("noop").mode("overwrite").save()  # runs what the caller observes
            return load_id
        write_loads(df if load_id is None else df.withColumn(LOAD_ID, F.lit(load_id)), self.folder(name))
        return load_id

    def read(self, name: str, schema: T.StructType | None = None, with_load_id: bool = False) -> DataFrame:
        """Read a table; ``schema`` lets an empty table be read.

        Compaction gives the rows it merges one common load id.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(LOAD_ID, T.StringType())]))
        df = reader.parquet(self.folder(name))
        return df if with_load_id else df.drop(LOAD_ID)

    def compact(self, name: str, file_bytes: int = 128 << 20) -> None:
        """Rewrite the table as files of at least ``file_bytes``, or as one.

        The rows stay the same, repeats included.  Nothing else may write to
        the table meanwhile; readers see the old files until the new ones are
        complete.  The old files are left to whoever cleans the storage.
        """
        if self._existing_schema(name) is None:
            return
        fs, folder = hadoop_fs(self.spark, self.folder(name))
        files = max(1, fs.getContentSummary(folder).getLength() // file_bytes)
        rows = self.spark.read.parquet(self.folder(name))
        loads = rows.select(LOAD_ID).distinct()
        merged = self._compacted(name).merged_loads()
        self._compacted(name).replace(rows.repartition(files).withColumn(LOAD_ID, F.lit("compacted")),
                                      loads if merged is None else loads.unionByName(merged).distinct())


class CatalogTables(Warehouse):
    """A warehouse whose tables are in the session's catalog, so that SQL can name them.

    ``dataset.table`` is that table of the database ``dataset`` (with a
    project, ``project_dataset``).  A table that the catalog has is appended
    to where it lies; a missing one is created under ``root``.  The load id is
    a column of each table.
    """

    def identifier(self, name: str) -> str:
        *dataset, table = re.split(r"[:.]", name.strip())
        return f"`{'_'.join(dataset) or 'default'}`.`{table}`"

    def path(self, name: str) -> str:
        table = self.identifier(name)
        if not self.spark.catalog.tableExists(table):
            return super().path(name)
        return self.spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]

    def _register(self, name: str, load_ids: list[str]) -> None:
        """Tell the catalog about these loads only; those without rows have no folder."""
        table, folder = self.identifier(name), self.folder(name)
        for load_id in load_ids:
            if path_exists(self.spark, f"{folder}/{LOAD_ID}={load_id}"):
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({LOAD_ID} = '{load_id}') "
                               f"LOCATION '{folder}/{LOAD_ID}={load_id}'")
        self.spark.catalog.refreshTable(table)

    def append(self, df: DataFrame, name: str, load_id: str | None = None) -> str | None:
        load_id = super().append(df, name, load_id)
        table = self.identifier(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != LOAD_ID)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {LOAD_ID} string) USING parquet "
                       f"PARTITIONED BY ({LOAD_ID}) LOCATION '{self.path(name)}'")
        self._register(name, [load_id] if load_id else [r[0] for r in df.select(LOAD_ID).distinct().collect()])
        return load_id

    def compact(self, name: str, file_bytes: int = 128 << 20) -> None:
        """As for any warehouse; while the catalog changes over, queries that begin may miss rows."""
        super().compact(name, file_bytes)
        table = self.identifier(name)
        if self._existing_schema(name) is not None:
            old = [r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]  # one per load
            if old:
                gone = ", ".join(f"PARTITION ({LOAD_ID} = '{load_id}')" for load_id in old)
                self.spark.sql(f"ALTER TABLE {table} DROP {gone}")
            self._register(name, ["compacted"])


class KeyedTable(VersionedTable):
    """A table with one row per key: the one with the greatest ``order`` of all that were merged.

    A merge writes only its own rows, at most one per key, under its load
    id; reading picks the greatest row per key.  So a merge costs as much as
    its own rows, and one that fails or is replayed harms no stored key.
    ``compact`` writes the current rows to a new version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: list[str]):
        super().__init__(spark, path)
        self.schema = schema
        self.key = key
        self.order = list(order)

    def merge(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Merge ``rows``, which hold the table's columns; the same load id replaces what it merged before.

        Rows may instead carry their own ``_load_id`` column, for one merge that serves several loads.
        """
        folder = self._folder(self._version())
        if load_id is None and LOAD_ID in rows.columns:
            write_many_loads(latest_by_key(rows.select(*self.schema.names, LOAD_ID), [self.key, LOAD_ID], self.order), folder)
        else:
            newest = latest_by_key(rows.select(*self.schema.names), [self.key], self.order)
            write_loads(newest.withColumn(LOAD_ID, F.lit(load_id or new_load_id())), folder)

    def compact(self) -> None:
        """Keep one stored row per key."""
        self.replace(self.read().withColumn(LOAD_ID, F.lit("compacted")))

    def loads(self) -> DataFrame:
        """All stored rows with the id of the load that merged them; ``compact`` gives the rows it keeps the id ``compacted``."""
        return read_loads(self.spark, self._folder(self._version()), self.schema)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The current row of every key, or of the ``keys`` (a table with the key's column)."""
        rows = self.loads().drop(LOAD_ID)
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        return latest_by_key(rows, [self.key], self.order)
