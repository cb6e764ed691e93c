"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, id of the document that stays), bucketed
and sorted by digest.  New documents are reduced to one row per digest, an
anti-join on the bucketed column finds the digests that the index lacks, and
those are appended.  Texts never move for this: only 32-byte digests do.

Two texts are equal when they are identical after lower-casing A-Z.  Among
equal texts of one batch the largest id stays; a text that an earlier batch
brought keeps that batch's document.  Running a batch again changes nothing.

Defined cases: a null text counts as empty, and empty texts equal each other.
A null id loses to any other id.  Rows that repeat id and text are one
document: ``deduplicate`` returns it once.  An empty table adds nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.storage import saved

_DIGEST = "_text_digest"
#: Every document with the one that stays of its equal texts, as DuckDB SQL over the table ``documents``.
EQUAL_TEXTS_SQL = """
WITH folded AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded WINDOW same AS (PARTITION BY text_sha256)
"""


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null gives the empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    """SHA-256 of the folded text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(folded(text), 256))


class DigestIndex:
    """Digests of all texts seen so far, in the catalog table ``table``.

    ``buckets`` sets the table's layout when it is created: about one bucket
    per 20 million documents keeps a bucket's digests under 1 GB.
    """

    def __init__(self, spark: SparkSession, table: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
        )

    def add(self, digests: DataFrame) -> DataFrame:
        """Add (id, digest) rows; returns (digest, keep_id, group_size) for each digest among them.

        ``group_size`` counts the rows given now.
        """
        groups = saved(
            digests.groupBy("digest").agg(F.max("id").alias("batch_id"), F.count(F.lit(1)).alias("group_size")),
            "digest-groups",
        )
        new = groups.hint("merge").join(self.spark.table(self.table), "digest", "left_anti")
        (
            new.select("digest", F.col("batch_id").alias("keep_id"))
            .repartition(self.buckets, "digest").sortWithinPartitions("digest")
            .write.insertInto(self.table)
        )
        self.spark.catalog.refreshTable(self.table)
        return saved(
            groups.hint("merge").join(self.spark.table(self.table), "digest").select("digest", "keep_id", "group_size"),
            "digest-verdicts",
        )


def duplicate_report(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the digest; adds the documents to ``index``."""
    digests = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    verdicts = index.add(digests)
    return digests.join(verdicts, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; adds them to ``index``."""
    marked = docs.withColumn(_DIGEST, text_digest(F.col(text_col)))
    verdicts = index.add(marked.select(F.col(id_col).alias("id"), F.col(_DIGEST).alias("digest")))
    stay = verdicts.select(F.col("digest").alias("_stay_digest"), F.col("keep_id").alias("_stay_id"))
    same_text = marked[_DIGEST] == stay["_stay_digest"]
    named = marked.join(stay, same_text & (marked[id_col] == stay["_stay_id"]), "left_semi")
    nameless = marked.where(F.col(id_col).isNull()).join(stay.where("_stay_id is null"), same_text, "left_semi")
    return (
        named.dropDuplicates([_DIGEST, id_col])
        .unionByName(nameless.dropDuplicates([_DIGEST])).select(*docs.columns)
    )
