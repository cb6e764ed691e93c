"""The daily page job, against one pass over all records."""

import datetime as dt
import json
import os
import random

from recordflow.plans.pages import BusinessPages
from recordflow.sources.tables import Warehouse

DAYS = [dt.date(2022, 1, d) for d in (3, 4, 6)]


def write_files(folder, rng):
    """Made-up listings and reviews over three days; returns the latest of each, and how many lines were bad."""
    listings, reviews, bad = {}, {}, 0
    for day in DAYS:
        for kind, latest in (("business", listings), ("review", reviews)):
            for name in ("a.json", "_b.json"):
                lines = []
                for _ in range(rng.randrange(12)):
                    business, number = f"b{rng.randrange(6)}", rng.choice([1.0, 3.0, 5.0, None])
                    record = {"business_id": business, "stars": number} | (
                        dict.fromkeys(("address", "postal_code", "latitude", "longitude", "review_count", "categories", "hours"))
                        | {"name": f"n{rng.random()}", "city": "c", "state": None, "is_open": rng.randrange(2)} if kind == "business" else
                        {"review_id": f"r{rng.randrange(15)}", "user_id": "u", "date": "", "text": "", "useful": 0, "funny": 0, "cool": 0})
                    broken = rng.random() < 0.1
                    bad += broken
                    lines.append("{" if broken else json.dumps(record))
                    if not broken:
                        key = record["review_id" if kind == "review" else "business_id"]
                        latest[key] = max(latest.get(key, ((dt.date.min,), {})), ((day, name, len(lines)), record), key=lambda x: x[0])
                path = os.path.join(folder, kind, str(day), name)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(path, "w") as f:
                    f.write("\n".join(lines))
                at = dt.datetime.combine(day, dt.time(12), dt.timezone.utc).timestamp()
                os.utime(path, (at, at))
    return {k: r for k, (_, r) in listings.items()}, [r for _, r in reviews.values()], bad


def test_pages_equal_one_pass_over_everything(spark, tmp_path):
    listings, reviews, bad = write_files(str(tmp_path), random.Random(14))
    status = [(1, 5, "b1", "old"), (2, 9, "b1", "newest"), (3, 7, "b1", "late"), (4, 1, "b9", "unlisted"), (5, 1, "b2", None)]
    keys = ("highlights", "Grubhub enabled", "Call To Action enabled", "Request a Quote Enabled", "Covid Banner", "Virtual Services Offered")
    records = spark.createDataFrame(
        [(i, dt.datetime(2022, 1, 9, hour), bytearray(json.dumps(dict.fromkeys(keys) | {
            "business_id": b, "delivery or takeout": text, "Temporary Closed Until": "FALSE"}).encode())) for i, hour, b, text in status],
        "record_id long, timestamp timestamp_ntz, value binary")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pages = BusinessPages(wh)
    run = lambda day: pages.run_day(day, f"{tmp_path}/review/*/*", f"{tmp_path}/business/*/*")
    for day in DAYS:
        run(day)
    pages.run_status(records, "1")
    expected = set()
    for business, listed in listings.items():
        own = [r["stars"] for r in reviews if r["business_id"] == business]
        rated = [s for s in own if s is not None]
        news = {"b1": ("newest", "FALSE"), "b2": (None, "FALSE")}.get(business, (None, None))
        expected.add((business, listed["name"], "c", None, listed["is_open"], listed["stars"], len(own),
                      sum(rated) / len(rated) if rated else None, *news))
    found = lambda: [tuple(r) for r in pages.read().collect()]
    assert len(found()) == len(expected) and set(found()) == expected
    assert wh.read("test.error").count() == bad
    run(DAYS[1])  # repeating a finished day changes nothing
    assert set(found()) == expected and wh.read("test.error").count() == bad


def test_days_taken_together_store_what_single_runs_do(spark, tmp_path):
    write_files(str(tmp_path), random.Random(3))
    globs = f"{tmp_path}/review/*/*", f"{tmp_path}/business/*/*"
    stored, jobs = {}, {}
    for name, batches in (("single", [[day] for day in DAYS]), ("together", [DAYS]), ("late", [DAYS[:1], DAYS[1:], DAYS[:2]])):
        wh = Warehouse(spark, str(tmp_path / name))
        pages = BusinessPages(wh)
        spark.sparkContext.setJobGroup(name, name)
        for days in batches:
            pages.run_days(days, *globs)
        jobs[name] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        tables = [t.loads() for t in (pages.reviews, pages.listings, pages.pages)] + [
            spark.read.parquet(pages.totals), wh.read("test.error", with_load_id=True)]
        stored[name] = [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(stored["single"]) and stored["single"] == stored["together"] == stored["late"]
    assert jobs["together"] < jobs["single"] / 2  # one pass, not one per day
