"""Batch loads and the append-only, idempotent table sink."""

import os

import pytest

from recordflow.plans.loads import load_lines
from recordflow.sources.lines import read_lines
from recordflow.sources.tables import SchemaMismatch, Warehouse
from recordflow.specs import BUSINESS, REVIEW


def _lines(spark, sf001, table="review_lines"):
    return spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))


def test_load_splits_every_line(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    lines = _lines(spark, sf001)
    res = load_lines(lines, REVIEW, wh, "test.review", "test.error")
    data = wh.read("test.review", REVIEW.schema)
    errors = wh.read("test.error")
    assert data.count() + errors.count() == lines.count()
    assert res.data_rows == data.count() and res.error_rows == errors.count()
    assert errors.columns == ["error"]
    assert data.columns == REVIEW.columns


def test_second_load_appends_again(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    lines = _lines(spark, sf001, "business_lines")
    first = load_lines(lines, BUSINESS, wh, "test.business")
    load_lines(lines, BUSINESS, wh, "test.business")
    assert wh.read("test.business", BUSINESS.schema).count() == 2 * first.data_rows
    assert wh.read("test.error").count() == 2 * first.error_rows


def test_replayed_load_id_does_not_duplicate(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    lines = _lines(spark, sf001, "business_lines")
    other = load_lines(lines, BUSINESS, wh, "test.business")
    again = load_lines(lines, BUSINESS, wh, "test.business", load_id="fixed")
    load_lines(lines, BUSINESS, wh, "test.business", load_id="fixed")
    assert wh.read("test.business", BUSINESS.schema).count() == other.data_rows + again.data_rows


def test_empty_load_creates_both_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    empty = spark.createDataFrame([], "value string")
    res = load_lines(empty, REVIEW, wh, "test.review", "test.error")
    assert res.data_rows == 0 and res.error_rows == 0
    assert wh.exists("test.review") and wh.exists("test.error")
    assert wh.read("test.review", REVIEW.schema).count() == 0


def test_schema_mismatch_is_refused(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    load_lines(_lines(spark, sf001), REVIEW, wh, "test.review")
    with pytest.raises(SchemaMismatch):
        load_lines(_lines(spark, sf001, "business_lines"), BUSINESS, wh, "test.review")


def test_shared_error_table_with_opt_in_columns(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    cols = ("error", "error_kind", "source")
    r = load_lines(_lines(spark, sf001), REVIEW, wh, "test.review", error_columns=cols)
    b = load_lines(_lines(spark, sf001, "business_lines"), BUSINESS, wh, "test.business", error_columns=cols)
    errors = wh.read("test.error")
    assert errors.count() == r.error_rows + b.error_rows
    by_source = {x["source"]: x["count"] for x in errors.groupBy("source").count().collect()}
    assert by_source == {"review": r.error_rows, "business": b.error_rows}


def test_read_lines_from_text_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up landing file: a valid line, a blank line, a CRLF line and a bare CR inside a line.
    with open(os.path.join(folder, "a.json"), "w", newline="") as f:
        f.write('{"a":1}\n\n{"b":2}\r\nx\ry\n')
    lines = read_lines(spark, folder + "/*.json")
    assert sorted(r["value"] for r in lines.collect()) == sorted(['{"a":1}', "", '{"b":2}\r', "x\ry"])
    assert {r["path"].rsplit("/", 1)[-1] for r in lines.collect()} == {"a.json"}


def test_globs_match_from_the_root(spark):
    from recordflow.plans.requests import match_paths

    lines = spark.createDataFrame([("/x/a.json",), ("/x/y/a.json",), ("x/a.json",)], "path string")
    globs = [(1, "/*/a.json"), (2, "*/a.json"), (3, "/x/*/a.json"), (4, "/x/a.json")]
    got = match_paths(spark.createDataFrame(globs, "request_id long, input_path string"), lines)
    assert sorted(map(tuple, got.collect())) == [(1, "/x/a.json"), (2, "x/a.json"), (3, "/x/y/a.json"), (4, "/x/a.json")]


def test_broker_columns_become_message_rows(spark):
    import datetime as dt

    from recordflow.sources.messages import MESSAGE_SCHEMA, broker_messages

    # A made-up broker record.
    record = spark.sql("select cast(null as binary) key, cast('{}' as binary) value, 'covid' topic, 3 partition, 17L offset, "
                       "timestamp '2022-03-13 02:30:00+00:00' timestamp")
    got = broker_messages(record)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    assert tuple(got.first())[:3] == (17, "covid-3-17", dt.datetime(2022, 3, 13, 2, 30))
