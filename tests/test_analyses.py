"""Review, business and COVID analyses against straightforward Python versions."""

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rules_model as M
from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.operators.running import running_max
from recordflow.operators.topk import top_k_per_group
from recordflow.plans import business as B
from recordflow.plans import covid as C
from recordflow.plans import joined as J
from recordflow.plans import reviews as R
from recordflow.specs import BUSINESS, COVID, REVIEW


@pytest.fixture(scope="module")
def model(sf001):
    """Valid reviews, current businesses and current COVID status computed in plain Python."""
    rows = pq.read_table(os.path.join(sf001, "review_lines.parquet")).to_pylist()
    latest = {}
    for r in rows:
        kind, _, row = M.classify(M.strip_cr(r["value"]), REVIEW)
        if kind is None:
            order = (r["file_ts"], r["path"], r["line_no"])
            if row["review_id"] not in latest or latest[row["review_id"]][0] < order:
                latest[row["review_id"]] = (order, row)
    biz = {}
    for r in pq.read_table(os.path.join(sf001, "business_lines.parquet")).to_pylist():
        kind, _, row = M.classify(M.strip_cr(r["value"]), BUSINESS)
        if kind is None:
            order = (r["file_ts"], r["path"], r["line_no"])
            if row["business_id"] not in biz or biz[row["business_id"]][0] < order:
                biz[row["business_id"]] = (order, row)
    covid = {}
    for r in pq.read_table(os.path.join(sf001, "covid_messages.parquet")).to_pylist():
        kind, _, row = M.classify(M.decode(r["value"]), COVID)
        if kind is None and row["business_id"] is not None:
            order = (r["publish_ts"], r["msg_offset"])
            if row["business_id"] not in covid or covid[row["business_id"]][0] < order:
                covid[row["business_id"]] = (order, row)
    return {
        "reviews": {k: v[1] for k, v in latest.items()},
        "business": {k: v[1] for k, v in biz.items()},
        "covid": {k: (v[0][0], v[1]) for k, v in covid.items()},
    }


@pytest.fixture(scope="module")
def valid(spark, sf001):
    data = classify_lines(spark.read.parquet(os.path.join(sf001, "review_lines.parquet")), REVIEW)
    return R.dedupe_reviews(data.where("error_kind is null")).cache()


@pytest.fixture(scope="module")
def latest(spark, sf001):
    data = classify_lines(spark.read.parquet(os.path.join(sf001, "business_lines.parquet")), BUSINESS)
    return B.business_latest_state(data.where("error_kind is null")).cache()


def test_dedupe_reviews(valid, model):
    got = {r["review_id"]: r.asDict() for r in valid.collect()}
    assert got == model["reviews"]


def test_reviews_per_business(valid, model):
    per = defaultdict(list)
    for r in model["reviews"].values():
        per[r["business_id"]].append(r)
    got = {r["business_id"]: r for r in R.reviews_per_business(valid).collect()}
    assert set(got) == set(per)
    for b, rs in per.items():
        stars = [x["stars"] for x in rs if x["stars"] is not None]
        assert got[b]["reviews"] == len(rs)
        assert got[b]["rated"] == len(stars)
        assert got[b]["users"] == len({x["user_id"] for x in rs})
        if stars:
            assert math.isclose(got[b]["avg_stars"], sum(stars) / len(stars))
        else:
            assert got[b]["avg_stars"] is None


def test_top_useful_reviews(valid, model):
    per = defaultdict(list)
    for r in model["reviews"].values():
        if r["useful"] is not None:
            per[r["business_id"]].append(r)
    expected = set()
    for b, rs in per.items():
        rs.sort(key=lambda x: (-x["useful"], x["review_id"].encode()))
        expected |= {(b, i + 1, x["review_id"]) for i, x in enumerate(rs[:3])}
    got = {(r["business_id"], r["rank"], r["review_id"]) for r in R.top_useful_reviews(valid).collect()}
    assert got == expected


def test_also_reviewed_businesses(valid, model):
    reviewers = defaultdict(set)
    for r in model["reviews"].values():
        reviewers[r["business_id"]].add(r["user_id"])
    expected = {}
    for b, users in reviewers.items():
        shared = sorted((-len(users & theirs), o) for o, theirs in reviewers.items() if o != b and users & theirs)
        expected |= {(b, rank): (o, -n) for rank, (n, o) in enumerate(shared[:3], 1)}
    got = {(r[0], r[1]): tuple(r)[2:] for r in R.also_reviewed_businesses(valid).collect()}
    assert got == expected


def test_busy_reviewers_change_no_recommendation(spark):
    rng = random.Random(8)
    places = [f"b{i:02}" for i in range(40)]
    rows = {("everywhere", b) for b in places} | {("nearly", b) for b in places[5:]} | {("alone", "far away")}
    rows |= {(f"u{rng.randrange(30)}", rng.choice(places)) for _ in range(150)}
    reviewers = defaultdict(set)
    for user, b in rows:
        reviewers[b].add(user)
    expected = set()
    for b, users in reviewers.items():
        shared = sorted((-len(users & theirs), o) for o, theirs in reviewers.items() if o != b and users & theirs)
        expected |= {(b, rank, o, -n) for rank, (n, o) in enumerate(shared[:3], 1)}
    reviews = spark.createDataFrame([*rows, *rows, (None, "b01"), ("u1", None)], "user_id string, business_id string")
    for busy in (1000, 30, 6, 0):
        got = R.also_reviewed_businesses(reviews, busy=busy).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_top_k_shuffles_only_the_best_rows_of_each_task(spark, capsys):
    rng = random.Random(4)
    # One group holds most rows; a missing group is a group too, and missing values come last.
    rows = [(None if i % 50 == 0 else "hot" if i % 5 else f"g{i % 7}", rng.choice([None, 1, 2, 3]), i) for i in range(2000)]
    expected = set()
    for group in {g for g, _, _ in rows}:
        best = sorted(((-(v or 0), i) for g, v, i in rows if g == group))[:3]
        expected |= {(group, i, rank) for rank, (_, i) in enumerate(best, 1)}
    top = top_k_per_group(spark.createDataFrame(rows, "g string, v int, i int").repartition(5), ["g"], [F.desc("v"), F.asc("i")], 3)
    top.explain()
    ranking, *before = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "Window" in ranking and len(before) == 1 and "WindowGroupLimit" in before[0]
    got = [(r.g, r.i, r["rank"]) for r in top.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_running_max_matches_a_sequential_scan(spark):
    rng = random.Random(2)
    # One key holds most rows.
    rows = [(0 if i % 5 else rng.randrange(6), i, rng.choice([None, rng.randrange(i + 1)])) for i in range(400)]
    expected, top = {}, {}
    for key, i, value in rows:
        top[key] = max((v for v in (top.get(key), value) if v is not None), default=None)
        expected[i] = top[key]
    df = spark.createDataFrame(rows, "k int, i long, v long")
    for partitions in (1, 5, 40):
        got = running_max(df, "k", ["i"], "v", "top", partitions)
        assert got.columns == ["k", "i", "v", "top"] and {r.i: r.top for r in got.collect()} == expected


def test_business_latest_state(latest, model):
    got = {r["business_id"]: r for r in latest.collect()}
    assert set(got) == set(model["business"])
    for b, row in model["business"].items():
        for c in BUSINESS.columns:
            v = got[b][c].asDict() if c == "hours" and got[b][c] is not None else got[b][c]
            assert v == row[c], (b, c)


def test_orphan_reviews(valid, latest, model):
    expected = {k for k, r in model["reviews"].items() if r["business_id"] not in model["business"]}
    assert {r["review_id"] for r in J.orphan_reviews(valid, latest).collect()} == expected


def test_covid_latest_status(spark, sf001, model):
    data = classify_messages(spark.read.parquet(os.path.join(sf001, "covid_messages.parquet")), COVID)
    got = {r["business_id"]: r for r in C.covid_latest_status(data.where("error_kind is null")).collect()}
    assert set(got) == set(model["covid"])
    for b, (ts, row) in model["covid"].items():
        assert got[b]["updated_ts"] == ts
        assert all(got[b][c] == row[c] for c in COVID.columns)


def test_term_frequencies_counts(valid, model):
    import re

    stars = 5.0
    occ, docs = defaultdict(int), defaultdict(int)
    for r in model["reviews"].values():
        if r["text"] is None or r["stars"] != stars:
            continue
        words = [w.lower() for w in re.findall(r"[^\W_]+", r["text"])]
        for w in words:
            occ[w] += 1
        for w in set(words):
            docs[w] += 1
    top = sorted(occ, key=lambda w: (-occ[w], w))[:20]
    got = R.review_term_frequencies(valid).where(f"stars = {stars}").orderBy("rank").collect()
    assert [r["word"] for r in got] == top
    assert all(r["occurrences"] == occ[r["word"]] and r["reviews"] == docs[r["word"]] for r in got)


def test_weekly_hours_usable_text(spark):
    from pyspark.sql import functions as F

    # Made-up opening hours covering usable, overnight, out-of-range and odd texts.
    rows = [("a", "8:0-17:30"), ("b", "22:0-2:0"), ("c", "9:0-9:0"), ("d", "25:0-3:0"), ("e", "closed"), ("f", None)]
    df = spark.createDataFrame(rows, "business_id string, Monday string").select(
        "business_id", F.struct(*[(F.col("Monday") if d == "Monday" else F.lit(None).cast("string")).alias(d)
                                  for d in ("Monday", "Tuesday", "Friday", "Wednesday", "Thursday", "Sunday", "Saturday")]).alias("hours"))
    got = {r["business_id"]: (r["days_open"], r["weekly_minutes"], r["bad_days"]) for r in B.business_weekly_hours(df).collect()}
    assert got == {"a": (1, 570, 0), "b": (1, 240, 0), "c": (1, 1440, 0), "d": (0, 0, 1), "e": (0, 0, 1), "f": (0, 0, 0)}


def test_status_changes_match_sequential_scan(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "covid_messages.parquet")).to_pylist()
    seq = defaultdict(list)
    for r in rows:
        kind, _, row = M.classify(M.decode(r["value"]), COVID)
        if kind is None and row["business_id"] is not None:
            seq[row["business_id"]].append((r["publish_ts"], r["msg_offset"], row["delivery_or_takeout"]))
    expected = set()
    for b, items in seq.items():
        items.sort()
        for prev, cur in zip(items, items[1:]):
            if prev[2] != cur[2]:
                expected.add((cur[1], b, prev[2], cur[2]))
    data = classify_messages(spark.read.parquet(os.path.join(sf001, "covid_messages.parquet")), COVID)
    for parts in (1, 5, 40):
        got = C.covid_status_changes(data.where("error_kind is null"))
        from recordflow.operators import sequence

        marked = sequence.previous_in_order(
            data.where("error_kind is null and business_id is not null"), "business_id",
            ["publish_ts", "msg_offset"], "delivery_or_takeout", partitions=parts)
        changed = {(r["msg_offset"], r["business_id"], r["_prev"], r["delivery_or_takeout"])
                   for r in marked.where("not _first and not (_prev <=> delivery_or_takeout)").collect()}
        assert changed == expected, parts
    assert {(r["msg_offset"], r["business_id"], r["previous"], r["current"]) for r in got.collect()} == expected


def test_conflicting_review_ids(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "review_lines.parquet")).to_pylist()
    per = defaultdict(list)
    for r in rows:
        kind, _, row = M.classify(M.strip_cr(r["value"]), REVIEW)
        if kind is None:
            per[row["review_id"]].append((r["file_ts"], tuple(row[c] for c in REVIEW.columns)))
    expected = {k: (len(v), len({x[1] for x in v})) for k, v in per.items() if len({x[1] for x in v}) > 1}
    data = classify_lines(spark.read.parquet(os.path.join(sf001, "review_lines.parquet")), REVIEW)
    got = {r["review_id"]: (r["rows"], r["versions"]) for r in R.conflicting_review_ids(data.where("error_kind is null")).collect()}
    assert got == expected


def test_snapshot_merges_equal_one_pass(spark, sf001, scratch):
    from recordflow.plans.snapshots import BusinessHistory, BusinessState, apply_snapshots

    lines = spark.read.parquet(os.path.join(sf001, "business_lines.parquet"))
    data = classify_lines(lines, BUSINESS)
    rows = data.where("error_kind is null").select(*BUSINESS.columns, "file_ts", "path", "line_no").cache()
    state = BusinessState(spark, os.path.join(scratch, "state"))
    history = BusinessHistory(spark, os.path.join(scratch, "history"))
    apply_snapshots(lines, state)
    apply_snapshots(lines, history)
    bag = lambda df: sorted(tuple(r) for r in df.collect())
    assert bag(state.read()) == bag(B.business_latest_state(rows))
    cols = ["business_id", "valid_from", "valid_to", "is_current", *B.HISTORY_COLUMNS]
    one_pass = B.business_history(rows)
    assert bag(history.read().select(*cols)) == bag(one_pass.select(*cols))
    apply_snapshots(lines, state)
    apply_snapshots(lines, history)
    assert bag(state.read()) == bag(B.business_latest_state(rows))
    assert bag(history.read().select(*cols)) == bag(one_pass.select(*cols))


def test_many_snapshots_take_no_more_jobs_than_few(spark, scratch):
    """Made-up listings whose stars change now and then; the later snapshots are merged in a second run."""
    import datetime as dt
    import json

    from recordflow.plans.snapshots import BusinessHistory, BusinessState, apply_snapshots

    def lines(snapshots):
        blank = dict.fromkeys(c for c in BUSINESS.source_keys)
        return spark.createDataFrame(
            [(dt.datetime(2022, 1, 1 + day), f"p{day}", n, json.dumps(blank | {"business_id": f"b{n}", "stars": day // (n + 2)}))
             for day in snapshots for n in range(4) if (day + n) % 5],
            "file_ts timestamp_ntz, path string, line_no long, value string")

    tables = [BusinessState(spark, f"{scratch}/state"), BusinessHistory(spark, f"{scratch}/history")]
    jobs = []
    for run, snapshots in enumerate([range(2), range(1, 20)]):
        for table in tables:
            spark.sparkContext.setJobGroup(f"{scratch}-{run}", "merge")
            apply_snapshots(lines(snapshots), table)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{run}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] < 2 * jobs[0]
    rows = classify_lines(lines(range(20)), BUSINESS).where("error_kind is null")
    bag = lambda df: sorted(map(str, df.collect()))
    assert bag(tables[0].read()) == bag(B.business_latest_state(rows))
    one_pass = B.business_history(rows)
    assert bag(tables[1].read().select(*one_pass.columns)) == bag(one_pass)


def test_components_match_union_find(spark):
    from recordflow.operators.components import component_table, connected_components

    # Made-up review graph: a chain, a star around one hot business, and a lone pair.
    edges = [("u:1", "b:1"), ("u:2", "b:1"), ("u:2", "b:2"), ("u:3", "b:2"), ("u:3", "b:3")]
    edges += [(f"u:h{i}", "b:hot") for i in range(50)] + [("u:h0", "b:z")]
    edges += [("u:x", "b:y"), ("u:x", "b:y")]
    edges += [(f"u:chain{i:04}", f"b:chain{i + d:04}") for i in range(500) for d in (0, 1)]
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for u, b in edges:
        ra, rb = find(u), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in {x for e in edges for x in e}:
        groups[find(n)].add(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "u string, b string")
    got = {r["node"]: (r["component"], r["size"]) for r in component_table(connected_components(df, "u", "b")).collect()}
    assert got == expected


def test_approx_distinct_reviewers_within_bound(valid, model):
    per = defaultdict(set)
    count = defaultdict(int)
    for r in model["reviews"].values():
        per[r["business_id"]].add(r["user_id"])
        count[r["business_id"]] += 1
    got = {r["business_id"]: r for r in R.approx_distinct_reviewers(valid).collect()}
    assert set(got) == set(per)
    for b, users in per.items():
        assert got[b]["reviews"] == count[b]
        assert abs(got[b]["reviewers"] - len(users)) <= 0.05 * len(users)
        if len(users) == 1:
            assert got[b]["reviewers"] == 1.0


def test_length_quantiles_within_rank_bound(valid, model):
    lengths = defaultdict(list)
    for r in model["reviews"].values():
        if r["text"] is not None and r["stars"] in (1.0, 2.0, 3.0, 4.0, 5.0):
            lengths[r["stars"]].append(len(r["text"]))
    got = {r["stars"]: r for r in R.approx_review_length_quantiles(valid).collect()}
    assert set(got) == set(lengths)
    for s, xs in lengths.items():
        xs.sort()
        n = len(xs)
        assert got[s]["reviews"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[s][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_star_model_beats_mean_on_later_reviews(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from recordflow.plans.ml import predict_review_stars, rated_reviews

    data = classify_lines(spark.read.parquet(os.path.join(sf001, "review_lines.parquet")), REVIEW)
    valid = R.dedupe_reviews(data.where("error_kind is null"), keep_origin=True)
    rated = rated_reviews(valid)
    cut = F.lit("2022-03-15 00:00:00").cast("timestamp_ntz")
    mean = rated.where(F.col("file_ts") < cut).agg(F.avg("stars")).first()[0]
    pred = predict_review_stars(valid, model_path=os.path.join(scratch, "model"))
    scored = rated.where(F.col("file_ts") >= cut).join(pred, "review_id")
    assert scored.count() == rated.where(F.col("file_ts") >= cut).count() == pred.count()
    mae, base = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("stars"))),
                           F.avg(F.abs(F.lit(mean) - F.col("stars")))).first()
    assert mae <= 0.8 * base
    assert pred.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).isEmpty()
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_star_model_is_fitted_on_terms_and_takes_texts(spark, scratch):
    """Made-up reviews: their words are hashed once, and the saved model gives the same predictions from the texts."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from recordflow.plans.ml import median_class, predict_review_stars, with_terms

    words = {1.0: "awful cold", 3.0: "plain fine", 5.0: "lovely warm"}
    rows = [(f"r{i}", f"{words[s]} food {i % 7}", s, 1 + i % 4) for i, s in enumerate([1.0, 3.0, 5.0] * 40)]
    reviews = spark.createDataFrame(rows, "review_id string, text string, stars double, month int").select(
        "review_id", "text", "stars", F.expr("cast(make_date(2022, month, 1) as timestamp_ntz)").alias("file_ts"))
    assert with_terms(reviews).columns == ["review_id", "stars", "file_ts", "_tf"]
    got = {r.review_id: r.predicted for r in predict_review_stars(reviews, model_path=f"{scratch}/model").collect()}
    assert got == {i: s for i, _, s, month in rows if month == 4}
    scored = PipelineModel.load(f"{scratch}/model").transform(reviews.where("month(file_ts) = 4"))
    assert got == {r.review_id: r.p for r in scored.select("review_id", median_class(F.col("_prob")).alias("p")).collect()}


def test_business_snapshot_changes(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "business_lines.parquet")).to_pylist()
    per = {}
    for r in rows:
        kind, _, row = M.classify(M.strip_cr(r["value"]), BUSINESS)
        if kind is None:
            k = (row["business_id"], r["file_ts"])
            if k not in per or per[k][0] < (r["path"], r["line_no"]):
                per[k] = ((r["path"], r["line_no"]), tuple(str(row[c]) for c in BUSINESS.columns))
    snaps = sorted({ts for _, ts in per})
    expected = {}
    for i, ts in enumerate(snaps):
        listed = {b for b, t in per if t == ts}
        prev_listed = {b for b, t in per if t == snaps[i - 1]} if i else set()
        new = changed = unchanged = 0
        for b in listed:
            earlier = [t for bb, t in per if bb == b and t < ts]
            if not earlier:
                new += 1
            elif per[(b, max(earlier))][1] != per[(b, ts)][1]:
                changed += 1
            else:
                unchanged += 1
        expected[ts] = (len(listed), new, changed, unchanged, len(prev_listed - listed))
    data = classify_lines(spark.read.parquet(os.path.join(sf001, "business_lines.parquet")), BUSINESS)
    got = {r["snapshot_ts"]: (r["listed"], r["new"], r["changed"], r["unchanged"], r["dropped"])
           for r in B.business_snapshot_changes(data.where("error_kind is null")).collect()}
    assert got == expected


def test_keyed_table_replay_and_compaction(spark, scratch):
    from pyspark.sql import types as T

    from recordflow.sources.tables import KeyedTable

    schema = T.StructType().add("k", "string").add("n", "long").add("v", "string")
    table = KeyedTable(spark, os.path.join(scratch, "keyed"), schema, "k", ["n"])
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    got = lambda: sorted(tuple(r) for r in table.read().collect())
    assert got() == []
    table.merge(rows(), "empty")
    assert got() == []
    table.merge(rows(("a", 1, "old"), ("a", 2, "new"), ("b", 5, None)), "one")
    for _ in range(2):
        table.merge(rows(("a", 1, "late"), ("c", 1, "x")), "two")
    assert got() == [("a", 2, "new"), ("b", 5, None), ("c", 1, "x")]
    os.makedirs(os.path.join(scratch, "keyed", "version-7"))  # a compaction that never finished
    table.compact()
    assert spark.read.parquet(os.path.join(scratch, "keyed", "version-8")).count() == 3
    assert got() == [("a", 2, "new"), ("b", 5, None), ("c", 1, "x")]
    table.merge(rows(("b", 6, "y")), "three")
    assert got() == [("a", 2, "new"), ("b", 6, "y"), ("c", 1, "x")]
    assert spark.read.parquet(os.path.join(scratch, "keyed", "version-8")).count() == 4


def test_text_stays_out_of_shuffles_that_do_not_need_it(spark, sf001):
    from recordflow import jobs

    plan = jobs.reviews_per_business(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    kept = [line for line in plan.splitlines() if "max_by" in line]
    assert kept and not any("text" in line for line in kept)


def test_sentiment_words(spark):
    # Made-up reviews.
    rows = [(1.0, "Bad bad food"), (2.0, "bad, slow"), (4.0, "good food"), (5.0, "Good slow"), (3.0, "odd"), (1.0, None)]
    got = R.review_sentiment_words(spark.createDataFrame(rows, "stars double, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "bad", 1.0, 0.0)]
    one_sided = R.review_sentiment_words(spark.createDataFrame(rows[:2], "stars double, text string")).collect()
    assert [(r["word"], r["low_share"]) for r in one_sided] == [("bad", 1.0), ("food", 0.5), ("slow", 0.5)]
    assert R.review_sentiment_words(spark.createDataFrame([], "stars double, text string")).count() == 0


def test_landing_gaps(spark):
    import datetime as dt

    from recordflow.plans.quality import landing_gaps

    # Made-up paths: a missing day, a thin day, one at exactly half, and folders without a real date.
    per_day = {"2022-02-01": 4, "2022-02-02": 1, "2022-02-04": 2, "2022-02-05": 4, "2022-02-06": 4, "2022-02-31": 9, "x": 3}
    lines = spark.createDataFrame([(f"in/dt={d}/a.json",) for d, n in per_day.items() for _ in range(n)], "path string")
    got = sorted(tuple(r) for r in landing_gaps(lines, "review", "dt", "day").collect())
    assert got == [("review", dt.date(2022, 2, 2), 1, 4.0), ("review", dt.date(2022, 2, 3), 0, 4.0)]
    months = spark.createDataFrame([("s/snapshot=2021-12-05/b",)] * 3 + [("s/snapshot=2022-02-01/b",)] * 3, "path string")
    assert [tuple(r) for r in landing_gaps(months, "business", "snapshot", "month").collect()] == [
        ("business", dt.date(2022, 1, 1), 0, 3.0)]
