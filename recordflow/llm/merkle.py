"""A manifest that proves each row's content against one digest of the whole table.

Every row is a leaf, the SHA-256 of its columns.  Within each tree (one per
value of a chosen column) the leaves follow each other by id; every eight
consecutive nodes become their digest until one node remains, and the trees'
last nodes become the root in the same way.  The manifest stores each inner node
as a record from its digest to the digests of its children.

To prove leaves, requests descend from the root: the octal digits of a leaf's
place in its tree say which child to take at each level, and the digests of the
children not taken are collected on the way.  Requests below one node travel as
one row until their ways part, so no record is looked up twice and the root is
no hot key.  The collected digests, reversed, are the proof: they are what a
reader who holds the leaf needs to compute the root.

Defined cases: a null tree value is a tree of its own, the first one.  Null ids come
first in their tree; rows that repeat an id are ordered by their digests, and each is
a leaf.  An empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import saved

_TASK = 33  # a generated row number holds the task's number from this bit up


def digest(*texts: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, concatenated."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Manifest:
    """The stored leaves and nodes of one table.  Records are (tree, place, digest, children), one table per height."""

    leaves: DataFrame  # tree, place, row: the row's own columns
    tops: DataFrame  # tree, digest, height: the last node of each tree
    records: list[DataFrame]
    root: DataFrame  # tree, digest, height; no row for an empty table
    root_records: list[DataFrame]

    def prove(self, requests: DataFrame | None = None) -> DataFrame:
        """``requests`` (rows of ``leaves``, by default all) with ``subroot``, ``root`` and ``path``.

        ``path`` lists, from the leaf's level up to the root's, the digests to
        the left and to the right of the way.
        """
        start = F.array().cast("array<struct<left:string,right:string>>")
        trees = self.tops.select(F.lit(0).alias("tree"), F.col("tree").cast("bigint").alias("place"),
                                 F.struct("tree", "digest", "height").alias("row"))
        met = _descend(self.root_records, self.root.select("*", F.col("digest").alias("root"), start.alias("path")),
                       trees, ["root", "path"])
        subroots = saved(met.select("row.*", F.col("row.digest").alias("subroot"), "root", "path"), "manifest-subroots")
        found = _descend(self.records, subroots, self.leaves if requests is None else requests, ["subroot", "root", "path"])
        return found.withColumn("path", F.reverse("path"))


def _placed(rows: DataFrame, id_col: str, tree_col: str, leaf_col: str) -> DataFrame:
    """Each row with the number of its tree, its place there and the tree's ``width``, the number of its leaves."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [tree_col, id_col, leaf_col]
    kept = saved(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")), "manifest-order")
    task, value = F.shiftright("at", _TASK), F.col("row")[tree_col]
    # One row per task and tree value says where that task's part of the tree begins.
    parts = kept.groupBy(task.alias("task"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("value")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "task", "value", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("width"), (F.dense_rank().over(Window.orderBy("value")) - 1).alias("tree"))
    return kept.join(starts, (task == F.col("task")) & value.eqNullSafe(F.col("value"))).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "width", "row")


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Join every eight nodes of a tree (tree, place, width, digest) until one remains.

    Returns each tree's last node with its height, and the records of each height.
    """
    levels, tops = [], nodes.where("width = 1").select("tree", "digest", F.lit(0).alias("height"))
    while not nodes.where("width > 1").isEmpty():
        joined = nodes.where("width > 1").groupBy("tree", F.expr("place div 8").alias("place"), "width").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))  # eight at most
        nodes = saved(joined.select("tree", "place", F.expr("(width + 7) div 8").alias("width"),
                                    digest(F.array_join("children", "")).alias("digest"), "children"), "manifest-records")
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("width = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return saved(tops, "manifest-tops"), levels


def _descend(levels: list[DataFrame], tops: DataFrame, requests: DataFrame, keep: list[str]) -> DataFrame:
    """``requests`` (tree, place, row) with the ``keep`` columns of their tree's top, the path grown on the way down."""
    asked = [requests]
    for _ in levels:
        asked.append(asked[-1].select("tree", F.expr("place div 8").alias("place")).distinct())
    found = tops.where("height = 0").select("tree", *keep).join(requests, "tree")
    here = None
    for height in range(len(levels), 0, -1):
        begun = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("above"), "digest", *keep)
        here = begun if here is None else here.unionByName(begun)
        nodes = here.join(levels[height - 1].select("digest", "children").distinct(), "digest").drop("digest")
        turn = (F.col("place") % 8).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), turn), "").alias("left"),
                          F.array_join(F.slice("children", turn + 2, F.lit(8)), "").alias("right"))
        met = asked[height - 1].withColumn("above", F.expr("place div 8")).join(nodes, ["tree", "above"]).withColumn(
            "path", F.concat("path", F.array(others)))
        here = met.select("tree", F.col("place").alias("above"), F.get("children", turn).alias("digest"), *keep)
    return found if here is None else found.unionByName(met.select(*found.columns))


def build_manifest(rows: DataFrame, id_col: str, tree_col: str, leaf_col: str = "leaf") -> Manifest:
    """Store the manifest of ``rows``, whose ``leaf_col`` holds their digests."""
    leaves = saved(_placed(rows, id_col, tree_col, leaf_col), "manifest-leaves")
    tops, records = _grow(leaves.select("tree", "place", "width", F.col("row")[leaf_col].alias("digest")))
    root, root_records = _grow(tops.select(
        F.lit(0).alias("tree"), F.col("tree").cast("bigint").alias("place"),
        F.lit(tops.count()).cast("bigint").alias("width"), "digest"))
    return Manifest(leaves.drop("width"), tops, records, root, root_records)


def proof_digest(path: Column | str) -> Column:
    """One digest for all digests of a proof, in the order of their levels and places."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))
