"""Connected components of a large graph with DataFrame joins.

Alternates two rewrites of the edge list until it no longer changes.  In a
*large star* every node links its larger neighbours to the least node of its
neighbourhood; in a *small star* it links its smaller neighbours and itself
to that node.  Both keep the components intact, and the edges end up as one
star per component around its least node.  The number of rounds grows with
the logarithm of the longest chain, not with its length, and has no limit.

Every rewrite is a grouped minimum, which combines on the map side, and one
equi-join.  The minima are written before the join: a side that comes
straight from a grouping keeps its partitioning, and adaptive execution could
not split a hot key.  The edges are written after each rewrite too, in the
shared checkpoint folder, so a lost executor recomputes one step, the plan
stays small and its size estimates stay true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import stored


def _written(rows: DataFrame) -> DataFrame:
    return stored(rows, "components")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) of every node that ``edges`` names; the component is its least node.

    Edges have no direction.  Loops name their node; edges with a null end
    are ignored.  Both columns must have the same, ordered type.
    """
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    pairs = _written(pairs.distinct())
    links = pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    state = None
    while True:
        links = _written(_small_star(_large_star(links)).distinct())
        now = links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v")),
        ).first()
        if now == state:
            break
        state = now
    loops = pairs.where("u = v").select("u", "v")
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).unionByName(
        loops.select(F.col("u").alias("node"), F.col("v").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    least = _written(least)
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them; ``u`` is the larger end."""
    links = _written(links)
    least = _written(links.groupBy("u").agg(F.min("v").alias("m")))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def component_table(labels: DataFrame) -> DataFrame:
    """(node, component, size) from (node, component) rows of all nodes."""
    sizes = _written(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labels.join(sizes, "component").select("node", "component", "size")
