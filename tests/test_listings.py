"""Attributes, earlier versions, doubles and competitors of business listings, against plain-Python versions."""

import datetime as dt
import json
import math
import random
import re

import numpy as np
import pandas as pd
from recordflow.plans.listings import (
    business_attributes, duplicate_listings, load_listings_with_extras, reviews_with_listing_then, similar_sets,
)
from recordflow.sources.tables import Warehouse
from recordflow.specs import BUSINESS

DAY = dt.datetime(2022, 1, 1)
# A made-up listing without opening hours.
LISTING = {"business_id": "b", "name": "n", "address": "a", "city": "c", "state": "s", "postal_code": "1", "latitude": 1, "longitude": 2,
           "stars": 3, "review_count": 4, "is_open": 1, "categories": "x", "hours": None}


def listing(business, extra=""):
    return json.dumps({**LISTING, "business_id": business})[:-1] + extra + "}"


def test_attributes_of_the_latest_listing(spark, scratch):
    full = (', "by": 7, "attributes": {"old": 1}, "attributes": {"WiFi": "u\'free\'", " a B": true, "n": 5.5, "i": 12, "none": null, '
            '"o": {"k": [1, 2]}, "l": ["é"], "n": 6, "text": "7"}')
    lines = [("a", 1, listing("1", ', "attributes": {"gone": 1}')), ("b", 1, listing("1", full) + "\r"), ("b", 2, "{"),
             ("a", 1, listing("2", ', "attributes": {"x": 1}')), ("b", 3, listing("2")), ("a", 4, listing("3", ', "attributes": "{\\"x\\": 1}"')),
             ("a", 5, listing("4", ', "attributes": {}')), ("a", 6, listing("5", ', "Attributes": {"x": 1}, "attributes": [{"x": 1}]')),
             ("a", 7, listing("6", ', "attributes": null'))]
    df = spark.createDataFrame([(DAY, *line) for line in lines], "file_ts timestamp_ntz, path string, line_no long, value string")
    table = load_listings_with_extras(df, Warehouse(spark, scratch), "t.full")
    got = {(r.business_id, r.attribute): (r.type, r.value) for r in business_attributes(table).collect()}
    assert got == {("1", k): v for k, v in {
        "WiFi": ("string", "u'free'"), " a B": ("boolean", "true"), "n": ("number", "6"), "i": ("number", "12"), "none": ("null", None),
        "o": ("object", '{"k":[1,2]}'), "l": ("array", '["é"]'), "text": ("string", "7")}.items()}
    table.createOrReplaceTempView("full_listings")
    assert spark.sql("SELECT try_variant_get(extra['by'], '$', 'int') by FROM full_listings WHERE extra['by'] IS NOT NULL").first().by == 7


def test_reviews_meet_the_listing_of_their_time(spark):
    at = lambda day, second=0: DAY + dt.timedelta(days=day, seconds=second)
    versions = [("a", at(10), at(20), 3.0, 5, 1), ("a", at(20), None, 4.0, 6, 0), ("b", at(0), at(5), None, None, None)]
    history = spark.createDataFrame(versions, "business_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, stars double, review_count long, is_open long")
    reviews = [("a", at(9)), ("a", at(10)), ("a", at(20, -1)), ("a", at(20)), ("a", at(900)), ("b", at(4)), ("b", at(5)), ("c", at(1)), ("a", None)]
    rows = [(str(i), b, str(t) if t else "2022-02-30 10:00:00") for i, (b, t) in enumerate(reviews)]
    got = {int(r.review_id): tuple(r)[1:] for r in reviews_with_listing_then(
        spark.createDataFrame(rows, "review_id string, business_id string, date string"), history).collect()}
    assert len(got) == len(reviews)
    for i, (business, written) in enumerate(reviews):
        valid = [(v[1], *v[3:]) for v in versions if v[0] == business and written and v[1] <= written and (v[2] is None or written < v[2])]
        assert got[i] == (business, written, *(valid[0] if valid else [None] * 4))


def plain_doubles(rows, least):
    pieces = {}
    for i, *parts in rows:
        label = re.sub(r"[\W_]+", " ", " ".join(p or "" for p in parts).lower()).strip()
        pieces[i] = {label[k: k + 3] for k in range(len(label) - 2)}
    share = lambda a, b: len(a & b) / len(a | b) if a and b else 0
    return {(a, b): share(pieces[a], pieces[b]) for a in pieces for b in pieces if a < b and share(pieces[a], pieces[b]) >= least}


def test_doubled_listings_match_all_pairs(spark):
    rng = random.Random(4)
    names = ["Café Ümit", "Blue Door Bakery", "Joe's", "ACME Tools & Hardware", "", None, "東京 ラーメン", "a", "Main St. Deli"]
    rows = []
    for i in range(400):
        name = rng.choice(names)
        if name and rng.random() < 0.5:
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice("xyz !") + name[at + rng.randrange(2):]
        rows.append((f"{i:03}", rng.choice([name, (name or "").upper()]), rng.choice(["12 Main St", "12, Main Street", "7 Oak Ave", None]),
                     rng.choice(["Reno", "RENO", "Tampa"])))
    rows += [("z1", "ab", None, None), ("z2", "AB", "", ""), ("z3", "!!", None, "")]
    df = spark.createDataFrame(rows, "business_id string, name string, address string, city string")
    for least in (0.6, 0.85):
        got = {(r.business_id, r.other_business_id): r.similarity for r in duplicate_listings(df, least).collect()}
        expected = plain_doubles(rows, least)
        assert len(expected) > 100 and got == expected


def test_similar_sets_meet_across_blocks(spark):
    """Sets of few common pieces, so that every piece is in many of them."""
    rng = random.Random(6)
    sets = {f"{i:03}": set(rng.sample("abcdefghijklmnop", rng.randint(0, 12))) for i in range(300)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id string, pieces array<string>")
    expected = {(a, b): len(s & t) / len(s | t) for a, s in sets.items() for b, t in sets.items() if a < b and len(s & t) >= 0.7 * len(s | t) > 0}
    found = similar_sets(df, 0.7, block_rows=25).collect()
    assert len(found) == len(expected) > 100 and {(r.a, r.b): r.similarity for r in found} == expected


def plain_competitors(rows, k):
    found = {}
    for a in rows:
        near = []
        for b in rows:
            if a[0] != b[0] and a[4] & b[4]:
                p, q, dl = math.radians(a[2]), math.radians(b[2]), math.radians(b[3] - a[3])
                h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(dl / 2) ** 2
                near.append((2 * 6371 * math.asin(math.sqrt(min(1, h))), b[0]))
        found |= {(a[0], i): n for i, n in enumerate(sorted(near)[:k], 1)}
    return found
