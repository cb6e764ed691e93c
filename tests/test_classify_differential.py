"""The Spark classifier against the plain-Python rules model, record by record."""

import os
import random

import pyarrow.parquet as pq
import pytest

import rules_model as M
from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.specs import BUSINESS, COVID, REVIEW

TABLES = [("review_lines", REVIEW), ("business_lines", BUSINESS), ("covid_lines", COVID), ("covid_messages", COVID)]


def _compare(got, expected_text, spec):
    kind, error, row = M.classify(expected_text, spec)
    assert (got["error_kind"], got["error"]) == (kind, error), expected_text
    if row is not None:
        for col in spec.columns:
            value = got[col].asDict() if col == "hours" and got[col] is not None else got[col]
            assert value == row[col], (col, expected_text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,spec", TABLES)
def test_tables_match_model(spark, data_dir, folder, table, spec):
    path = os.path.join(data_dir, folder, f"{table}.parquet")
    df = spark.read.parquet(path)
    messages = table == "covid_messages"
    key = "msg_offset" if messages else "line_id"
    out = (classify_messages if messages else classify_lines)(df, spec)
    got = {r[key]: r for r in out.collect()}
    rows = pq.read_table(path).to_pylist()
    assert len(got) == len(rows)
    for r in rows:
        text = M.decode(r["value"]) if messages else M.strip_cr(r["value"])
        _compare(got[r[key]], text, spec)


def _mutations(seed: int, base_lines: list[str], n: int) -> list[str]:
    """Randomly damaged copies of real lines: cuts, insertions, swaps and doubled keys."""
    rng = random.Random(seed)
    pieces = ['"', "'", ",", "}", "{", "[", "]", ":", " ", "\\", "null", "1e999", "NaN", "-", "0", "\r", "\t", "é"]
    out = []
    for _ in range(n):
        s = rng.choice(base_lines)
        op = rng.randrange(5)
        pos = rng.randrange(len(s) + 1)
        if op == 0:
            s = s[:pos]
        elif op == 1:
            s = s[:pos] + rng.choice(pieces) + s[pos:]
        elif op == 2 and len(s) > 1:
            s = s[:pos] + s[pos + 1:]
        elif op == 3:
            s = s[:-1] + ',"stars":' + rng.choice(['"5"', "5.5", "true", "[1]", "{}", "null", '"1e3"', "1E2"]) + "}"
        else:
            s = " " + s + rng.choice(["", " ", "\n", " x", ","])
        out.append(s)
    return out


def test_random_mutations_match_model(spark, sf001):
    base = [r["value"] for r in pq.read_table(os.path.join(sf001, "review_lines.parquet")).to_pylist()[:300]]
    lines = _mutations(7, base, 3000)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {r["line_id"]: r for r in classify_lines(df, REVIEW).collect()}
    for i, s in enumerate(lines):
        _compare(got[i], M.strip_cr(s), REVIEW)


def test_partitioning_does_not_change_outcomes(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    one = classify_lines(df.coalesce(1), REVIEW).select("line_id", "error_kind", "error")
    many = classify_lines(df.repartition(13), REVIEW).select("line_id", "error_kind", "error")
    assert sorted(one.collect()) == sorted(many.collect())
