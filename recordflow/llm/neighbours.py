"""Exact nearest neighbours by inner product, in blocks of quantised vectors.

Queries and candidates are gathered into blocks, and every query block meets
every candidate block as one tile.  Within a tile all products are
first taken between vectors rounded to 8-bit integers.  The rounding errors'
norms bound how far such a product can be from the true one, so candidates whose
upper bound lies below the best lower bounds can be left out safely.  The pairs
that survive are computed in double precision from the original vectors, and a
heap per query merges the tiles' results.

Copies of a vector tie with each other, and ties go to the smaller id, so of
each distinct vector only the ``k + 1`` smallest ids can ever be returned; the
others are dropped before any product is taken.

Defined cases: vectors that are null, empty, all zero, or hold null or
non-finite components take no part.  Vectors are only compared with others of
the same length.  Rows with a null id take no part.  Of several usable rows with
one id, on either side, the one with the smallest vector counts (shorter first,
then by its components in order).  With fewer than ``k`` candidates a query gets
all of them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIRS_AT_ONCE = 1 << 16


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as floats for fast products), their scale, and norms of what they stand for and miss."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None])
    stands = whole * scale[:, None]
    return whole.astype(np.float32), scale, np.linalg.norm(stands, axis=1), np.linalg.norm(x - stands, axis=1)


def tile_survivors(q: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, candidate) of all pairs that may belong to a query's best ``k`` products."""
    (qi, qs, qn, qe), (ci, cs, cn, ce) = _rounded(q), _rounded(c)
    # Products of 8-bit integers are exact in single precision over 1,024 dimensions.
    near = np.zeros((len(q), len(c)))
    for at in range(0, q.shape[1], 1024):
        near += qi[:, at: at + 1024] @ ci[:, at: at + 1024].T
    near *= qs[:, None] * cs
    error = qe[:, None] * (cn + ce) + qn[:, None] * ce
    error += 1e-9 * (qn + qe)[:, None] * (cn + ce)
    if len(c) <= k:
        return np.nonzero(np.ones_like(near, bool))
    reached = -np.partition(error - near, k - 1, axis=1)[:, k - 1]
    return np.nonzero(near + error >= reached[:, None])


def _search(k: int):
    """Each query's best ``k`` within one tile."""

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q_ids, c_ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        q, c = (np.stack(x["vector"].to_list()).astype(np.float64) for x in (queries, candidates))
        # One candidate more, since the query's own row may be among them.
        left, right = tile_survivors(q, c, k + 1)
        other = q_ids[left] != c_ids[right]
        left, right = left[other], right[other]
        score = np.concatenate([np.zeros(0)] + [
            (q[left[i: i + _PAIRS_AT_ONCE]] * c[right[i: i + _PAIRS_AT_ONCE]]).sum(axis=1)
            for i in range(0, len(left), _PAIRS_AT_ONCE)])
        order = np.lexsort((c_ids[right], -score, left))
        left, right, score = left[order], right[order], score[order]
        best = np.arange(len(left)) - np.searchsorted(left, left) < k
        return pd.DataFrame({"query_id": q_ids[left[best]], "vec_id": c_ids[right[best]], "score": score[best]})

    return run


def _merge(k: int):
    """Per query, a heap of the best ``k`` results of all tiles."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = defaultdict(list)
        for frame in frames:
            for query, vec, score in frame.itertuples(index=False):
                (heapq.heappush if len(heaps[query]) < k else heapq.heappushpop)(heaps[query], (score, -vec))
        rows = [(query, rank, -vec, score) for query, heap in heaps.items()
                for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)]
        yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, block: int = 4096,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` candidates of largest inner product.

    A candidate with the query's own id is left out.  A tile holds about
    ``block`` x ``block`` vectors.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
        return rows.groupBy("id").agg(F.min(F.struct(F.size("vector").alias("width"), "vector"))["vector"].alias("vector"))

    copies = Window.partitionBy("vector").orderBy("id")
    useful = clean(candidates).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    q, c = clean(queries), useful.select("id", "vector")
    q_blocks, c_blocks = (-(-max(1, x.count()) // block) for x in (queries, candidates))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row with its own block, once for every block of the other side."""
        return rows.select(
            F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other), "id", "vector")

    tile = ["width", "q_block", "c_block"]
    found = (
        dealt(q, "q_block", q_blocks, "c_block", c_blocks).groupBy(*tile)
        .cogroup(dealt(c, "c_block", c_blocks, "q_block", q_blocks).groupBy(*tile))
        .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score double")
    )
    return found.repartition("query_id").mapInPandas(_merge(k), "query_id bigint, rank int, vec_id bigint, score double")
