"""Loading landing files into named tables, and replaying what was rejected."""

import gzip
import json
import uuid
from dataclasses import replace

import pytest

from recordflow.operators.classify import classify_lines
from recordflow.plans.loads import load_files
from recordflow.plans.quality import quarantine_rows
from recordflow.plans.quarantine import Quarantine
from recordflow.plans.requests import run_requests_on_files
from recordflow.sources.lines import read_lines
from recordflow.sources.tables import CatalogTables, Warehouse
from recordflow.specs import BUSINESS, REVIEW

# A made-up review.
REVIEW_ROW = {"review_id": "r", "user_id": "u", "business_id": "b", "stars": 4, "date": "2022-01-01 10:00:00",
              "text": "Grüße", "useful": 0, "funny": 0, "cool": 0}


def review(**changes):
    return json.dumps({k: v for k, v in {**REVIEW_ROW, **changes}.items() if v != "absent"}, ensure_ascii=False)


@pytest.fixture()
def landing(tmp_path):
    good = review().encode()
    files = {
        "a/plain.json": good + b"\n\n" + good + b"\n",
        "a/windows.json": good + b"\r\n" + good + b"\r\nnot json",
        "b/latin.json": good.replace("ü".encode(), b"\xfc") + b"\n" + good,
        "b/two members.json.gz": gzip.compress(good + b"\n" + good[:9]) + gzip.compress(good[9:] + b"\n[1]\n"),
        "b/empty.json": b"",
        "b/empty.json.gz": gzip.compress(b""),
        "b/_draft 1.json.gz": gzip.compress(good + b"\n{"),
        "a/.part+a%20b[1].json": good,
        "a/_nothing": b"",
    }
    for name, content in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "landing")


def test_files_load_into_tables_that_sql_can_name(spark, landing, scratch):
    data = f"d{uuid.uuid4().hex[:8]}"
    for run in (1, 2):  # each run appends; the second finds the tables through the catalog
        wh = CatalogTables(spark, f"{scratch}/tables{run}")
        files = load_files(spark, f"{landing}/*/*", REVIEW, wh, f"{data}.review", f"{data}.error", f"{data}.files")
        got = {r.path.rpartition("/")[2]: (r.table_name, r.lines, r.data_rows, r.error_rows)
               for r in files.collect()}
        assert got == {name: (f"{data}.review", *counts) for name, counts in {
            "plain.json": (3, 2, 1), "windows.json": (3, 2, 1), "latin.json": (2, 1, 1),
            "two members.json.gz": (3, 2, 1), "empty.json": (0, 0, 0), "empty.json.gz": (0, 0, 0),
            "_draft 1.json.gz": (2, 1, 1), ".part+a%20b[1].json": (1, 1, 0), "_nothing": (0, 0, 0)}.items()}
        assert spark.sql(f"SELECT count(*), min(text) FROM {data}.review").first()[:] == (9 * run, "Grüße")
        errors = {r.error: r.n for r in spark.sql(f"SELECT error, count(*) n FROM {data}.error GROUP BY error").collect()}
        assert errors == {"malformed JSON": 3 * run, "invalid UTF-8": run, "not a JSON object": run}


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    for name, n in (("a", 3000), ("b", 10), ("c", 900)):
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = read_lines(spark, str(tmp_path), numbered=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 3910
    assert all(r.value == f"{r.path[-1]}{r.line_no}" for r in got)


def test_replay_recovers_lines_that_lack_optional_keys(spark, scratch):
    lines = [review(stars="absent"), review(stars="absent", useful="absent") + "\r", review(user_id="absent", text="absent"),
             review(text="absent", cool="many"), "{", review(stars="absent")]
    listings = ['{"business_id": "b"}', '{"name": "n"}', '{"business_id": "c", "hours": {"monday": "8:0-9:0"}}']
    table = lambda rows: spark.createDataFrame(
        [("f", i, v) for i, v in enumerate(rows)], "path string, line_no bigint, value string")
    quarantine, wh = Quarantine(spark, f"{scratch}/quarantine"), Warehouse(spark, scratch)
    quarantine.add(quarantine_rows(classify_lines(table(lines), REVIEW), "review"))
    quarantine.add(quarantine_rows(classify_lines(table(listings), BUSINESS), "business"))
    quarantine.add(quarantine.read().limit(1).selectExpr("'other' source", "path", "line_no", "raw", "error_kind", "error"))
    targets = {"review": (replace(REVIEW, optional_keys=True), "t.review"),
               "business": (replace(BUSINESS, optional_keys=True), "t.business")}
    got = {(r.source, r.line_no): (r.recovered, r.error) for r in quarantine.replay(targets, wh).collect()}
    rejected = {("review", 2): "'user_id'", ("review", 3): "cool has the wrong type", ("review", 4): "malformed JSON",
                ("business", 1): "'business_id'", ("business", 2): "hours.monday is unknown"}
    recovered = [("review", 0), ("review", 1), ("review", 5), ("business", 0)]
    assert got == {k: (False, e) for k, e in rejected.items()} | {k: (True, None) for k in recovered}
    held = {(r.source, r.line_no): r.error for r in quarantine.read().where("source != 'other'").collect()}
    assert held == rejected and quarantine.read().count() == len(rejected) + 1
    assert not quarantine.replay(targets, wh).where("recovered").count()  # a second replay adds nothing
    reviews, businesses = wh.read("t.review", REVIEW.schema), wh.read("t.business", BUSINESS.schema)
    assert [r.stars for r in reviews.collect()] == [None] * 3
    assert [(r.business_id, r.hours) for r in businesses.collect()] == [("b", None)]


def test_requests_load_the_files_themselves(spark, tmp_path):
    good, bad = review().encode(), b"{"
    listing = b'{"business_id": "b"}'
    contents = {"x/a.json": good + b"\n" + bad, "x/_b.json": good, "x/.c.json": bad, "x/d.json.gz": gzip.compress(good + b"\n" + good),
                "x/[e] f.json": listing, "x/deep/g.json": good, "y/empty.json": b"", "y/A.json": good}
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    rows = [  # made-up requests: id, pattern, table, error table, kind; then the expected kind, status and counts
        (1, "x/*.json", "t.review", None, None, "review", "loaded", 4, 2, 3),
        (2, "x/*.json", "t.review", "", None, "review", "loaded", 4, 2, 3),
        (3, "x/*", "t.places", "t.bad", "review", "review", "loaded", 5, 4, 3),
        (4, "x/[e]*", "p:t.business", "t.bad", None, "business", "loaded", 1, 0, 1),
        (5, "y/e*", "t.review", None, None, "review", "loaded", 1, 0, 0),
        (6, "y/a.json", "t.review", None, None, "review", "no_input", 0, 0, 0),
        (7, "x/*", "t.both_review_business", None, None, None, "ambiguous_kind", 0, 0, 0),
        (8, "x/*", "t.review", None, "Review", None, "bad_kind", 0, 0, 0),
        (9, "*/a.json", "t.late_review", None, None, "review", "loaded", 1, 1, 1),
    ]
    requests = spark.createDataFrame([r[:5] for r in rows], "request_id bigint, input_path string, table_name string, error_table string, kind string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = run_requests_on_files(requests, str(tmp_path / "in"), wh).collect()
    assert sorted(map(tuple, got)) == [(r[0], *r[5:]) for r in rows]
    assert [wh.read(t).count() for t in ("t.review", "t.places", "t.late_review", "test.error", "t.bad")] == [4, 4, 1, 7, 4]
