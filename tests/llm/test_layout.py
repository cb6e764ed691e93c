import math
import random

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import neighbours, sharding


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.indices((1 << bits,) * dims).reshape(dims, -1)
        place = sharding.hilbert_index(grid, bits)
        assert sorted(place) == list(range(grid.shape[1]))
        path = grid[:, np.argsort(place)]
        assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark):
    rng = random.Random(2)
    rows = [(i, "hot" if i % 3 == 0 else f"s{rng.randrange(20):02}", rng.randrange(1000), None if i % 50 == 0 else i, i)
            for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, position bigint, label int")
    got = sharding.hilbert_shards(df, ["source", "size"], 7, tie="doc_id").collect()
    assert {(r.doc_id, r.position) for r in got} == {(i, p) for i, _, _, p, _ in rows}
    assert sorted(r.doc_id for r in got) == list(range(1003))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    spread = [max(r.size for r in got if r.shard == s) - min(r.size for r in got if r.shard == s) for s in range(7)]
    assert sum(spread) / 7 < 800


def test_values_with_a_long_common_beginning_are_kept_apart(spark):
    df = spark.range(5000).selectExpr("id", "concat('https://example.org/source_', id % 10) shard", "id slot")
    got = sharding.hilbert_shards(df, ["shard"], 10, tie="id").groupBy("shard").agg(F.collect_set("input_shard").alias("s")).collect()
    assert sorted(r.s for r in got) == [[f"https://example.org/source_{i}"] for i in range(10)]


def test_text_borders_are_quantiles(spark):
    rng = random.Random(9)
    values = [None if rng.random() < 0.1 else "hot" if rng.random() < 0.3 else f"é{rng.randrange(300)}" for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    known = sorted(filter(None, values), key=str.encode)
    assert sharding._text_borders(df, "v", 16) == [known[-(-i * len(known) // 16) - 1] for i in range(1, 16)]


def test_shards_of_odd_rows(spark, odd_docs, no_docs, tmp_path):
    got = sharding.hilbert_shards(odd_docs, ["lang", "id"], 16, tie="doc_id")
    assert sorted(r.slot for r in got.collect()) == [0] * odd_docs.count()
    assert sharding.hilbert_shards(no_docs, ["lang", "id"], 16, tie="doc_id").count() == 0
    sharding.write_shards(odd_docs, f"{tmp_path}/shards", ["lang", "id"], 2, tie="doc_id")
    assert spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().count() == 2


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[50:120] = vectors[7]  # a third of a query's best candidates tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [5.0] * 3]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    exact = vectors.astype(np.float64)
    for block in (4096, 64):
        got = {}
        for r in neighbours.nearest_neighbours(df.where("vec_id % 5 = 0"), df, k=9, block=block).collect():
            got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
        assert set(got) == set(range(0, 400, 5))
        for q, found in got.items():
            scores = (exact[q] * exact).sum(axis=1)
            best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:9]
            assert [(k, i) for k, i, _ in sorted(found)] == [(k, i) for k, (_, i) in enumerate(best, 1)]
            assert all(s == scores[i] for _, i, s in found)


def test_neighbours_of_repeated_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 6)).astype(np.float32))]
    larger = [(i, [v[0] + 1.0, *v[1:]]) for i, v in rows[:20]] + [(i, v + [9.0]) for i, v in rows[20:30]]
    schema = "vec_id bigint, embedding array<float>"
    once, often = spark.createDataFrame(rows, schema), spark.createDataFrame(rows * 12 + larger, schema)
    found = lambda df, block: sorted(neighbours.nearest_neighbours(df.where("vec_id % 5 = 0"), df, k=9, block=block).collect())
    expected = found(once, 4096)
    assert len(expected) == 12 * 9
    assert found(often, 4096) == found(often, 64) == expected


def test_neighbours_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_neighbours(none, none).count() == 0
