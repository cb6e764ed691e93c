"""Near-duplicate vectors by cosine, found with random projections.

Vectors are scaled to length one and projected on random directions; each
projection, shifted and cut into steps of one width, gives a whole number.  For
normally distributed directions, close vectors fall into the same step far more
often than distant ones.  Several such numbers together name a bucket, and
several tables of buckets make it unlikely that a close pair never meets.
Whatever meets is compared exactly.

The layout follows from the input: as many numbers per bucket as keep chance
company in a bucket small for the number of vectors, and as many tables as a pair at the
very threshold needs to meet with a probability of 99.5%.  Closer pairs are missed
more rarely still.  So recall does not depend on the size of the input.

Links are counted, not listed.  Copies of a vector are one entry with a weight.  A
bucket's vectors are compared as blocks of a matrix, a bucket with more than ``block``
vectors as several blocks in tasks of their own, and a pair counts only in the first
table in which it meets.  Each block hands on one row per vector: its links, and one
other member of its group, from which the groups are joined up.

Defined cases: vectors that are null, empty, all zero, or hold null or
non-finite components link with nothing.  Vectors of different lengths do not link.
Rows that repeat an id count once, with the smallest of their usable vectors; rows
without an id are left out.  An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.neighbours import usable
from recordflow.llm.storage import saved
from recordflow.operators.components import connected_components

#: Width of a projection's steps, for vectors of length one.
_STEP = 2.0
#: The chance that a pair at the threshold meets in no table.
_MISSED = 0.005
#: Unrelated vectors that may share a bucket; comparing that many at once is cheaper than keeping more tables.
_COMPANY = 1000
_SEED = 17


def same_step(distance: float, step: float = _STEP) -> float:
    """How likely two points at this Euclidean distance fall into the same step of a random projection."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def layout(vectors: int, least_cosine: float) -> tuple[int, int]:
    """Numbers per bucket and number of tables for so many vectors; unrelated ones are taken to be at right angles."""
    near, far = same_step(math.sqrt(max(2 - 2 * least_cosine, 1e-6))), same_step(math.sqrt(2))
    width = max(1, math.ceil(math.log(max(vectors, 1) / _COMPANY) / -math.log(far)))
    return width, math.ceil(math.log(_MISSED) / math.log1p(-near**width))


def bucket_numbers(rows: np.ndarray, width: int, tables: int) -> np.ndarray:
    """One bucket number per vector and table (vectors x tables); equal vectors get equal numbers."""
    rng = np.random.default_rng([_SEED, rows.shape[1]])
    directions = rng.normal(size=(rows.shape[1], width * tables))
    shifts = rng.uniform(0, _STEP, width * tables)
    mix = rng.integers(1, 1 << 62, width * tables, dtype=np.int64) | 1
    steps = np.floor((rows @ directions + shifts) / _STEP).astype(np.int64)
    return (steps * mix).reshape(len(rows), tables, width).sum(axis=2)  # wraps around like any hash


def _unit(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1)[:, None]  # keeps squares finite
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows and columns that ``near`` links; returns each one's group's first row, or -1."""
    of_row, of_column = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for start in np.flatnonzero(near.any(axis=1)):
        if of_row[start] >= 0:
            continue
        rows = np.array([start])
        of_row[start] = start
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & (of_column < 0))
            of_column[columns] = start
            rows = np.flatnonzero(near[:, columns].any(axis=1) & (of_row < 0))
            of_row[rows] = start
    return of_row, of_column


def _compare(least_cosine: float):
    """Counts the links of one tile: rows of one block against rows of another, or of one block among themselves."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        number, own = tile["table"][0].as_py(), tile["own"].to_numpy()
        ids, weight = tile["id"].to_numpy(), tile["weight"].to_numpy()
        vectors = _unit(tile["vector"].chunk(0))
        buckets = tile["buckets"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)[:, :number]
        left = np.flatnonzero(own == own.min())
        right = np.flatnonzero(own == own.max())
        alone = tile["first"][0].as_py() == tile["second"][0].as_py()
        if not alone and own.min() == own.max():  # the other block is empty
            left = left[:0]
        near = vectors[left] @ vectors[right].T >= least_cosine
        if alone:
            np.fill_diagonal(near, False)
        for i in np.flatnonzero(near.any(axis=1)):  # pairs that met in an earlier table are counted there
            with_i = np.flatnonzero(near[i])
            near[i, with_i] = ~(buckets[right[with_i]] == buckets[left[i]]).any(axis=1)
        links = np.zeros(len(ids), np.int64)
        links[left] = near @ weight[right]
        if not alone:
            links[right] = weight[left] @ near
        group = np.full(len(ids), -1)
        of_row, of_column = _spanning(near)
        group[right] = of_column
        other = np.concatenate((left[of_row[of_row >= 0]], left[of_column[of_column >= 0]]))
        member = np.concatenate((left[of_row >= 0], right[of_column >= 0]))
        if alone:  # rows and columns are the same vectors, and both sides' links are needed
            count = np.concatenate((links[left[of_row >= 0]], np.zeros((of_column >= 0).sum(), np.int64)))
        else:
            count = links[member]
        return pa.table({"id": ids[member], "other": ids[other], "links": count})

    return run


def vector_links(vectors: DataFrame, least_cosine: float, block: int = 2048) -> DataFrame:
    """(id, other, links) for distinct ``vectors`` (id, weight, vector): partial counts, and ids of one group.

    The counts of an id add up to the weights of all vectors close to it.
    """
    width, tables = layout(vectors.count(), least_cosine)

    @F.arrow_udf("array<bigint>")
    def buckets(column: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(column).to_numpy()
        found = np.zeros((len(column), tables), np.int64)
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            found[same] = bucket_numbers(_unit(column.take(pa.array(same))), width, tables)
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * tables)
        return pa.ListArray.from_arrays(ends, pa.array(found.ravel()))

    filed = saved(vectors.withColumn("buckets", buckets("vector")), "vector-buckets")
    met = filed.select("*", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    place = ["size", "table", "bucket"]
    crowded = saved(met.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select(
        *place, F.ceil(F.col("n") / block).alias("blocks")), "vector-crowds")
    # A row of a crowded bucket goes to the tiles of its block with every block, others to one tile.
    last = F.coalesce("blocks", F.lit(1)) - 1
    dealt = met.join(crowded, place, "left").withColumn("own", F.pmod(F.xxhash64("id"), last + 1)).withColumn(
        "facing", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    tile = [*place, "first", "second"]
    dealt = dealt.withColumn("first", F.least("own", "facing")).withColumn("second", F.greatest("own", "facing"))
    return dealt.select(*tile, "own", "id", "weight", "vector", "buckets").groupBy(*tile).applyInArrow(
        _compare(least_cosine), "id bigint, other bigint, links bigint")


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) per id: its close vectors, and its group's smallest id, which is kept."""
    vector = F.when(usable(F.col(vector_col)), F.col(vector_col))
    once = saved(
        rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
        .groupBy("id").agg(F.min(F.when(F.col("vector").isNotNull(), F.struct(F.size("vector"), "vector")))["vector"].alias("vector")),
        "vectors",
    )
    distinct = saved(once.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    links = saved(vector_links(distinct, least_cosine), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    verdicts = saved(distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-verdicts")
    met = once.join(verdicts, F.col("vector") == F.col("_vector"), "left")
    group = F.coalesce("component_id", "id")
    return met.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      group.alias("component_id"), (F.col("id") == group).alias("kept"))
