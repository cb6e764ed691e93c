"""Appending to tables and compacting them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.sources.tables import CatalogTables, Warehouse


@pytest.fixture(params=["folders", "catalog"])
def warehouse(request, spark, scratch):
    kind = Warehouse if request.param == "folders" else CatalogTables
    return lambda: kind(spark, f"{scratch}/wh")


def rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def content(wh, name):
    return Counter(r.n for r in wh.read(name).collect())


def test_compaction_keeps_rows_and_replayed_loads_add_none(spark, warehouse):
    wh, name = warehouse(), f"c{id(warehouse)}.t"
    for i in range(5):
        wh.append(rows(spark, i, i, 7).repartition(3), name, f"q-{i}")
    expected = Counter([*range(5), *range(5), *[7] * 5])
    for again in range(3):
        wh.compact(name)
        wh = warehouse()
        assert content(wh, name) == expected
        assert len(wh.read(name).inputFiles()) == 1
        wh.append(rows(spark, 4, 4, 7), name, "q-4")  # replayed after the compaction
        wh.append(rows(spark, 4, 100).withColumn("_load_id", F.when(F.col("n") == 4, "q-4").otherwise(f"r-{again}")), name)
        expected[100] += 1
        assert content(wh, name) == expected
        wh.append(rows(spark, 8), name, "new")
        wh.append(rows(spark, 9), name, "new")  # replaces what it wrote
        expected[9] = 1
        assert content(wh, name) == expected
    if isinstance(wh, CatalogTables):
        assert Counter(r.n for r in spark.sql(f"SELECT n FROM {wh.identifier(name)}").collect()) == expected


def test_large_tables_keep_several_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.compact("t.none")
    assert not wh.exists("t.none")
    wh.append(spark.range(20000).selectExpr("cast(id as int) n"), "t.n")
    size = sum(len(open(f.removeprefix("file://"), "rb").read()) for f in wh.read("t.n").inputFiles())
    wh.compact("t.n", file_bytes=size // 3)
    assert len(wh.read("t.n").inputFiles()) == 3 and wh.read("t.n").count() == 20000


def test_an_append_registers_only_its_own_load(spark, scratch):
    wh = CatalogTables(spark, scratch)
    name = f"reg{abs(hash(scratch))}.t"
    wh.append(rows(spark, 1), name, "first")
    spark.sql(f"ALTER TABLE {wh.identifier(name)} DROP PARTITION (_load_id = 'first')")
    wh.append(rows(spark, 2), name, "second")
    wh.append(rows(spark).where("false"), name, "empty")
    assert [r.n for r in spark.sql(f"SELECT n FROM {wh.identifier(name)}").collect()] == [2]
