"""Trusted ratings, rate changes and active reviewers, against plain-Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

from recordflow.plans.trends import active_reviewers, daily_reviewers, review_rate_changes
from recordflow.plans.trust import trusted_ratings


def test_trusted_ratings_match_plain_python(spark):
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(40)}", "hot" if rng.random() < 0.3 else f"b{rng.randrange(30)}", rng.choice([1.0, 2.0, 3.5, 5.0, 5.0, None, 0.0, 9.0]))
            for _ in range(600)] + [("u0", "alone", 4.0)]
    ratings, weights = trusted_ratings(spark.createDataFrame(rows, "user_id string, business_id string, stars double"), rounds=20)
    known = [r for r in rows if r[2] and r[2] <= 5]
    of_user, of_business = defaultdict(list), defaultdict(list)
    for u, b, s in known:
        of_user[u].append((b, s))
        of_business[b].append((u, s))
    weight = dict.fromkeys(of_user, 1.0)
    for _ in range(20):
        rating = {b: sum(weight[u] * s for u, s in r) / sum(weight[u] for u, _ in r) for b, r in of_business.items()}
        weight = {u: 1 / (1 + sum((s - rating[b]) ** 2 for b, s in r) / len(r)) for u, r in of_user.items()}
    got = {r.business_id: r for r in ratings.collect()}
    assert got.keys() == rating.keys() and got["alone"].trusted_stars == 4.0
    for b, r in got.items():
        stars = [s for _, s in of_business[b]]
        assert r.reviews == len(stars) and math.isclose(r.avg_stars, sum(stars) / len(stars)) and math.isclose(r.trusted_stars, rating[b], abs_tol=1e-9)
    found = {r.user_id: r.weight for r in weights.collect()}
    assert found.keys() == weight.keys() and all(math.isclose(found[u], w, abs_tol=1e-9) for u, w in weight.items())


def dated(spark, rows):
    return spark.createDataFrame(
        [(key, f"{dt.date(2021, 1, 1) + dt.timedelta(days=day)} 10:00:00") for key, day in rows], "business_id string, date string")


def plain_change(days):
    first, last = min(days), max(days)
    splits = []
    for split in range(first + 1, last + 1):
        a, p, q = sum(d < split for d in days), split - first, last - split + 1
        c = len(days) - a
        splits.append((a * math.log(a / p) + c * math.log(c / q) - len(days) * math.log(len(days) / (p + q)), split, a / p, c / q))
    best = max(splits)[0] if splits else 0
    return min(s[1:] for s in splits if best - s[0] < 1e-9) if best >= 10 else None


def test_rate_changes_match_every_split(spark):
    rng = random.Random(7)
    history = {f"b{i}": [rng.randrange(300) for _ in range(rng.randrange(1, 40))] + [rng.randrange(200, 215) for _ in range(rng.choice([0, 5, 60]))]
               for i in range(60)} | {"even": [0, 0, 0, 100, 100, 100] * 9, "day": [5] * 99}
    rows = [(b, d) for b, days in history.items() for d in days]
    df = dated(spark, rows).union(spark.createDataFrame([("even", "soon"), ("bad", "2021-02-30 10:00:00")], "business_id string, date string"))
    got = {r.business_id: ((r.change_day - dt.date(2021, 1, 1)).days, r.rate_before, r.rate_after) for r in review_rate_changes(df).collect()}
    expected = {b: plain_change(days) for b, days in history.items()}
    assert got == {b: change for b, change in expected.items() if change} and len(got) > 10


def test_active_reviewers_are_close_to_exact(spark):
    rng = random.Random(8)
    rows = [(f"u{int(rng.paretovariate(0.4)) % 20000}", day) for day in [*range(0, 60), *range(75, 80), 200] for _ in range(rng.randrange(400))]
    daily = daily_reviewers(dated(spark, rows).withColumnRenamed("business_id", "user_id"))
    got = {(r.day - dt.date(2021, 1, 1)).days: r for r in active_reviewers(daily).collect()}
    assert got.keys() == {d for _, d in rows}
    for day, r in got.items():
        assert r.reviews == sum(d == day for _, d in rows)
        for period in (1, 7, 28):
            exact = len({u for u, d in rows if day - period < d <= day})
            assert abs(r[f"active_{period}"] - exact) <= max(1, 0.05 * exact)
