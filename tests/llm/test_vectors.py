import math

import numpy as np

from recordflow.llm import vectors


def made_up_clusters(rng, sizes, dims, noise):
    """Unit vectors in clusters, each ``noise`` away from its centre; in 64 dimensions 0.2 gives cosines about 0.96."""
    centres = rng.normal(size=(len(sizes), dims))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    away = rng.normal(size=(sum(sizes), dims))
    away *= noise / np.linalg.norm(away, axis=1)[:, None]
    return np.repeat(centres, sizes, axis=0) + away


def plain_groups(rows, least_cosine):
    """{id: (links, component)} by comparing all pairs."""
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= least_cosine
    np.fill_diagonal(near, False)
    least = np.array(ids)
    while True:
        lower = np.minimum(least, np.where(near, least, np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}
        least = lower


def found_groups(df, **options):
    return {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(df, **options).collect()}


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = made_up_clusters(rng, [700, 60, 9, 2] + [1] * 1500, 64, 0.15).astype(np.float32)
    x[900:1000] = x[3]
    x[1000:1010] = 2 * x[3]
    order = rng.permutation(len(x))
    rows = [(int(i), v.tolist()) for i, v in zip(order, x)]
    got = found_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert got == plain_groups(rows, 0.95)


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(6)
    x = made_up_clusters(rng, [2] * 3000, 64, 0.225)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    expected = plain_groups(rows, 0.95)
    got = found_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    links, found = (sum(n for n, _ in g.values()) for g in (expected, got))
    assert 1000 < links and 0.98 * links <= found <= links


def test_crowded_buckets_are_split(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(made_up_clusters(rng, [300, 40, 1, 1], 16, 0.14))]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>").selectExpr("id", "vector", "1L weight")
    counts = {i: n for i, (n, _) in plain_groups(rows, 0.95).items() if n}
    for block in (2048, 50, 7):
        found = {}
        for r in vectors.vector_links(df, 0.95, block).collect():
            found[r.id] = found.get(r.id, 0) + r.links
        assert found == counts


def test_odd_vectors(spark):
    good = [1.0, 2.0, 3.0]
    rows = [(1, good), (2, None), (3, []), (4, [0.0] * 3), (5, [1.0, None, 2.0]), (6, [math.nan] * 3), (7, [math.inf, 1.0, 1.0]),
            (8, [2.0, 4.0, 6.0]), (9, [1.0, 2.0, 3.0, 0.0]), (None, good), (10, good), (10, None), (10, [9.0, 0.0, 0.0]), (11, [1e30] * 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, id string")
    assert found_groups(df) == {1: (2, 1), 8: (2, 1), 10: (2, 1)} | {i: (0, i) for i in (2, 3, 4, 5, 6, 7, 9, 11)}
    assert found_groups(df.where("false")) == {}
